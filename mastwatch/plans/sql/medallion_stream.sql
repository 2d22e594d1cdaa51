WITH deliveries AS ($deliveries), live AS ($live) SELECT * FROM ($live_layer_totals)

WITH deliveries AS ($deliveries) SELECT * FROM ($parsed)

SELECT $gold_columns FROM ($live)

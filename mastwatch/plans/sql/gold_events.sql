SELECT $gold_columns FROM ($history)

SELECT * FROM ($stored_rows) WHERE ($first_fault) IS NULL

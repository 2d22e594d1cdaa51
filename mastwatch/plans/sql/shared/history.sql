WITH typed AS ($stored_rows) SELECT * FROM ($enriched)

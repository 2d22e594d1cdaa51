"""Ready-to-run jobs over a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
that persist output write it to a new directory under ``spark.checkpoint.dir`` and read it back.
"""

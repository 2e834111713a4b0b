"""Ready-made jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads the Parquet tables
it needs from ``data_dir`` and returns a lazy DataFrame.  Jobs that also
persist reports write below the shared folder of ``spark.checkpoint.dir``.
SQL constants beside a job state the same result for DuckDB and serve as
test oracles.
"""

"""Entry points that run each job and report against a dataset directory.

Each public function takes `(spark, data_dir)` and returns a DataFrame. The directory contains the
Parquet tables described in `dataset`. Plans that write output use a new `Workspace` and return
the data read back from it.

Where a result can be specified exactly, a `*_SQL` constant next to the function holds a DuckDB
reference query, written independently of the Spark code. The tests compare the two results.
"""

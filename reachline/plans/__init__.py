"""Named end-to-end jobs. Each takes a SparkSession and the folder holding the
raw tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs that
publish or build tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote."""

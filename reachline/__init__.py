"""reachline: customer data and audience jobs on Spark.

Raw customer records, orders, events and consents go in as DataFrames; unified
profiles, marts, audiences, metrics, destination payloads and data-quality
reports come out. Every job is a DataFrame plan that Catalyst optimises and
executors run; only one-row summaries and small metadata reach the driver.

Layout:

* ``sources``    reading and writing tables (Parquet, CSV, JDBC), incremental scans
* ``functions``  Column expressions for cleaning, parsing and shaping values
* ``operators``  DataFrame -> DataFrame building blocks (gold layer, audiences,
                 metrics, profiles, activation, quality checks, reshaping, and
                 balanced per-key ordering for skewed keys)
* ``plans``      named end-to-end jobs that read a folder of tables
* ``streaming``  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"

"""strata: a layered sales warehouse on Apache Spark.

CRM and ERP feeds land in a raw layer, are cleansed into a cleansed layer,
and are published as a star schema (two dimensions and a sales fact).
Quality checks, reports, merges and streaming jobs work on those layers.

Modules:
  functions   Column -> Column cleansing rules
  operators   DataFrame -> DataFrame building blocks
  sources     feed parsing, raw table reading and the versioned table store
  plans       table builders, checks, reports and load jobs
  streaming   Structured Streaming jobs over the order-line feed
  queries     every job as a function of (spark, source_dir)
"""

__version__ = "0.1.0"

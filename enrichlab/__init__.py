"""enrichlab: business-record enrichment on Spark.

Given request files listing business tax ids and the fields each requester
chose on a form, the library normalizes the ids, derives sales features from
sale lines (top sellers, trailing volume and revenue, category baskets, last
purchase, lifecycle status), joins them to the business master and its lookup
tables, and writes one result per request file plus a notification outbox.

Layout:
  functions/  column expressions (key normalization, text formatting, dates)
  sources/    declared schemas and readers for the input tables
  operators/  DataFrame -> DataFrame building blocks (features, lookups, ...)
  plans/      runnable jobs taking (spark, data_dir) and the field catalog
  streaming/  Structured Streaming jobs (inbox drain, incremental features)
"""

__version__ = "0.1.0"

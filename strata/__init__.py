"""strata: a retail lakehouse on stock Apache Spark.

Raw feed files land in a *bronze* layer, are enriched into *silver* snapshots and are
modelled into a *gold* star schema: a customer dimension kept current by overwriting
(type 1), a product dimension that keeps its history (type 2) and an order fact merged
on its natural keys.  Every step is a DataFrame-to-DataFrame function or a Structured
Streaming query over Parquet, so Catalyst plans it and the cluster runs it.

Subpackages
-----------
functions  column expressions and catalog functions (mail domain, full name, time parsing, UDFs)
operators  reusable table operators (deduplication, ranking, quality rules, keys, merges, SCD)
sources    reading, writing and registering tables; landing-schema casting and rescue
streaming  incremental ingest and change streams
plans      the retail jobs: silver builders, gold loaders and reports
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

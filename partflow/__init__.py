"""partflow: folder-aware ingestion, audience analytics and per-customer export on Spark.

The library is a set of plain functions over DataFrames and Columns:

* ``partflow.sources``   -- read text trees, JSON line feeds and staged-file listings
* ``partflow.functions`` -- Column expressions (partition values, export lines, targets)
* ``partflow.operators`` -- reusable relational building blocks (filters, counts,
  newest-per-key merges, pair overlaps, sketches)
* ``partflow.sinks``     -- file writers and exact-name publishing
* ``partflow.plans``     -- end-to-end batch jobs over the feed tables
* ``partflow.streaming`` -- Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"

"""hackney: taxi and for-hire trip analytics on Apache Spark.

The package turns raw green, yellow and for-hire (FHV) trip feeds into
staged views, a zone dimension, enriched trip tables and marts; loads
monthly CSV deliveries into a day-partitioned history with an insert-only
merge; runs the declared data-quality checks; and decodes a JSON trip
topic into events and per-route sessions with Structured Streaming.

Layout:

* ``functions``  column expressions (casts, keys, fingerprints, labels)
* ``operators``  DataFrame-to-DataFrame building blocks (joins, dedup,
  percentiles, top-k, sketches, checks)
* ``sources``    readers and writers (Parquet feeds, CSV files and line
  tables, catalog tables, JDBC, topics)
* ``plans``      the jobs: staging, models, marts, reports, ingestion,
  quality
* ``streaming``  topic decoding, landing and route sessions
"""

__version__ = "0.1.0"

"""dugout: Spark-native curation of yearly sports-reference API snapshots.

The package turns landed API responses into raw tables, repairs and splits
them into curated entity and history tables, and enforces table and
cross-table contracts, either strictly or by quarantining failing rows.

Layout:

* ``dugout.functions``  column expressions (links, dates, JSON, text).
* ``dugout.sources``    response decoding, raw extraction, write-once landing.
* ``dugout.operators``  record repair, contracts, integrity filters, history,
  graph, sketch, similarity and model operators over DataFrames.
* ``dugout.plans``      the baseball jobs composed from those operators.
* ``dugout.streaming``  Structured Streaming versions of the response jobs.
"""

__version__ = "0.1.0"

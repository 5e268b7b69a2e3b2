"""Spark-native ingestion and analysis of bank activity feeds.

Two feeds arrive as broker messages: money *transfers* (plain text payloads of
comma-separated lines) and *account actions* (JSON envelopes holding base64
payloads).  The package turns both into a raw line archive, a typed table and
a rejects table, with the same DataFrame operators for batch backfills and
Structured Streaming, and adds analysis jobs over the resulting tables.

Layout:

- ``functions``  column expressions (line and field splitting, strict number,
  base64, JSON and time parsing) that stay inside Spark's code generation;
- ``sources``    readers for the two topics and for stored tables;
- ``operators``  DataFrame -> DataFrame steps: exploding, structuring,
  rejects, error policies, sinks, deduplication and analyses;
- ``streaming``  micro-batch writers and streaming aggregates;
- ``plans``      complete jobs of (spark, data_dir) over a folder of tables.
"""

__all__ = ["schemas"]

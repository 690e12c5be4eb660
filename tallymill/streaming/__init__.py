"""Structured Streaming jobs that keep a store up to date as data arrives.

Corrections can arrive days late and must never be dropped, so no job uses a watermark. State is
kept in one of two places:

- Spark's state store, for running aggregates and point lookups by key. State that grows with data
  volume uses RocksDB, so the cost of a micro-batch depends only on its own size.
- Tables partitioned by day, for joins. A micro-batch reads only the partitions it affects.

A replayed micro-batch overwrites its earlier output, giving exactly-once results across restarts.
"""

"""Continuous ingest and incremental maintenance of derived tables.

Streams are Structured Streaming file sources processed with
``foreachBatch``.  Each micro-batch is first staged (so a replayed batch sees
exactly the rows it saw the first time), then appended to a conformed table
partitioned by event day, de-duplicated against the touched days only; no
unbounded streaming state is kept.  Derived tables are rewritten as a new
version per batch, with only the rows whose values can change recomputed.
"""

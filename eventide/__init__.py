"""eventide: retail event-stream analytics on Spark DataFrames and Structured Streaming.

Purchase and item-view messages from a message hub are decoded from JSON, landed in
day-partitioned tables, aggregated into running and windowed totals, enriched from static
territory files, correlated with watermarked interval joins and merged into keyed tables with
replay-safe micro-batch upserts.  The same transformations run on batch tables.
"""

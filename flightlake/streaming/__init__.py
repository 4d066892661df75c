"""Structured Streaming: the keyed record stream, ingest into the raw and
error zones, and running cancellation rollups.

Streams are read from file sources (a folder or glob of Parquet or JSON
record files), so they work without a message broker; a Kafka topic drops
in through ``records_from_kafka``, which maps Spark's Kafka source columns
onto the record columns. Every sink keeps its own checkpoint:
file sinks commit through their metadata log, so a restart neither loses
nor repeats a record, and aggregate sinks rewrite their whole result per
micro-batch, which is idempotent.
"""

"""flightlake: flight-event ingestion and cancellation analytics on Apache Spark.

The package cuts date ranges out of flight CSV data, turns rows into keyed
JSON events, validates and lands them in a date-partitioned raw zone (with
rejected records quarantined), registers that zone as a catalog table and
writes daily and monthly cancellation statistics as partitioned Parquet.

Everything is a plain function from DataFrame to DataFrame or Column to
Column, built from Spark's own operators so Catalyst can prune, push down and
code-generate the work; batch and Structured Streaming share the same
functions.
"""

__version__ = "0.1.0"

"""Running cancellation rollups and error counts over a stream.

No watermark is set: late events (even months behind) must still count
toward their flight date, and the state is one small row per day or month,
which the calendar bounds. Results are emitted in complete mode, so a rerun
batch gives the same result again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flightlake.operators.rollups import rollup
from flightlake.streaming.ingest import trigger_options

FINISHED_SCHEMA = "result string, finished timestamp"


def start_complete_sink(
    aggregated: DataFrame, output_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the latest full result of a streaming aggregate as Parquet; :func:`read_latest_result` reads it.

    Each micro-batch writes its result into a folder of its own and then adds
    the folder's name to the list ``finished``. Readers follow the list, so
    they find one complete result at any time. Earlier results stay until the
    storage's own expiry removes them.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = f"result-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{output_path}/{result}")
        done = batch.sparkSession.range(1).select(F.lit(result).alias("result"), F.current_timestamp().alias("finished"))
        done.write.mode("append").parquet(f"{output_path}/finished")

    return (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def read_latest_result(spark: SparkSession, output_path: str, schema: StructType) -> DataFrame:
    """The latest complete result under ``output_path``; no rows before the first."""
    spark.createDataFrame([], FINISHED_SCHEMA).write.mode("append").parquet(f"{output_path}/finished")
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{output_path}/finished")
    latest = finished.agg(F.max_by("result", "finished")).first()[0]
    return spark.read.schema(schema).parquet(f"{output_path}/{latest}") if latest else spark.createDataFrame([], schema)


def streaming_rollup(events: DataFrame, grain: str) -> DataFrame:
    """Daily or monthly cancellation statistics over a stream of events."""
    return rollup(events, grain, sort=False)


def error_counts(classified: DataFrame) -> DataFrame:
    """Quarantined records per error type over a stream of classified records."""
    return (
        classified.where(F.col("error_type").isNotNull())
        .groupBy("error_type")
        .agg(F.count(F.lit(1)).alias("records"))
    )

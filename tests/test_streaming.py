"""Streaming ingest, restarts and running rollups over record files."""

from __future__ import annotations

import datetime as dt
import glob
from dataclasses import replace

from pyspark.sql import functions as F

from flightlake.functions import flight_label
from flightlake.operators import rollups
from flightlake.operators.validation import accepted_events, classify_records, parse_events
from flightlake.plans import streams
from flightlake.plans.jobs import Lake, read_error_zone, read_raw_zone, stream_ingest_job
from flightlake.sources.tables import stream_path, table_path
from flightlake.streaming.ingest import STREAM_RECORD_SCHEMA, land_batch, landed_batches, read_record_stream, records_from_kafka
from flightlake.streaming.rollups import read_latest_result, start_complete_sink, streaming_rollup

from tests.helpers import normalized, spark_rows


def _batch_accepted(spark, data_dir):
    recs = spark.read.parquet(table_path(data_dir, "stream_records"))
    return accepted_events(classify_records(recs))


def test_stream_ingest_lands_exactly_the_accepted_records(spark, odd_dir):
    landed = streams.stream_ingested_events(spark, odd_dir)
    assert normalized(spark_rows(landed)) == normalized(spark_rows(_batch_accepted(spark, odd_dir)))
    errors = streams.quarantined_records(spark, odd_dir)
    assert errors.columns == ["record_id", "raw_data", "processing_date", "error_type"]
    total = spark.read.parquet(table_path(odd_dir, "stream_records")).count()
    assert landed.count() + errors.count() == total
    assert {r[0] for r in errors.select("error_type").distinct().collect()} <= {
        "invalid_utf8", "invalid_json", "not_object"}


def test_restart_neither_loses_nor_repeats(spark, small_dir, workdir):
    records = spark.read.parquet(table_path(small_dir, "stream_records"))
    source, lake = f"{workdir}/source", Lake(f"{workdir}/lake")
    cutoff = F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    records.where(F.col("approximate_arrival_ts") < cutoff).write.parquet(source)
    runs = [stream_ingest_job(spark, source, lake.zones())]
    first = read_raw_zone(spark, lake.raw).count()
    records.where(F.col("approximate_arrival_ts") >= cutoff).write.mode("append").parquet(source)
    runs.append(stream_ingest_job(spark, source, lake.zones(), max_files_per_trigger=1))
    runs.append(stream_ingest_job(spark, source, lake.zones()))
    landed = read_raw_zone(spark, lake.raw)
    assert 0 < first < landed.count()
    assert normalized(spark_rows(landed)) == normalized(spark_rows(_batch_accepted(spark, small_dir)))
    errors = read_error_zone(spark, lake.errors)
    assert landed.count() + errors.count() == records.count()
    # Each run counts only what it landed itself; the last one found nothing new.
    assert runs[0].landed == first
    assert runs[2].landed == 0 and runs[2].rejected == 0
    assert sum(r.landed for r in runs) == landed.count()
    assert sum(r.rejected for r in runs) == errors.count()


def test_a_batch_that_broke_off_is_repeated_without_a_trace(spark, small_dir, workdir):
    records = classify_records(spark.read.parquet(table_path(small_dir, "stream_records")).limit(300))
    lake = Lake(workdir)
    land_batch(records, lake.zones(), "a-0")
    whole = normalized(spark_rows(read_raw_zone(spark, lake.raw))), normalized(spark_rows(read_error_zone(spark, lake.errors)))
    land_batch(records.limit(10), lake.zones(), "a-0")  # has its record, so nothing is written
    assert landed_batches(spark, lake.zones()).count() == 1
    # The same zones without the record, as after a crash just before it was written.
    without = replace(lake.zones(), checkpoints=f"{workdir}/other")
    land_batch(records, without, "a-0")
    assert (normalized(spark_rows(read_raw_zone(spark, lake.raw))), normalized(spark_rows(read_error_zone(spark, lake.errors)))) == whole
    land_batch(records, lake.zones(), "b-0")
    assert read_raw_zone(spark, lake.raw).count() == 2 * len(whole[0])


def test_values_of_another_kind_are_null(spark):
    # Made-up events: numbers as text, text as numbers, an object, NaN as text.
    texts = [
        '{"airline": 5, "origin": {"a": 1}, "flight_number": 1234.0, "distance": 7, "cancelled": "NaN"}',
        '{"airline": "5", "origin": "", "flight_number": "12", "distance": "7", "cancelled": 1.0}',
        '{"airline": null, "flight_number": 12.5, "Distance": 7, "cancelled": true}',
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(*parse_events(F.col("text")))
    got = rows.select("airline", "origin", "flight_number", "distance", "cancelled").collect()
    assert [tuple(r) for r in got] == [(None, None, 1234, 7.0, None), ("5", "", None, None, 1.0), (None, None, None, None, None)]


def test_ingest_with_a_transform_of_its_own(spark, small_dir, workdir):
    def without_text(records):
        return classify_records(records).withColumn("text", F.when(F.col("error_type").isNull(), F.lit('{"airline": "X"}')))

    lake = Lake(workdir)
    run = stream_ingest_job(spark, stream_path(table_path(small_dir, "stream_records")), lake.zones(), transform=without_text)
    landed = read_raw_zone(spark, lake.raw)
    assert run.landed == landed.where("airline = 'X' AND flight_date IS NULL").count() == _batch_accepted(spark, small_dir).count()


def test_feed_of_cancelled_flights(spark, odd_dir):
    feed = streams.cancelled_flight_feed(spark, odd_dir)
    events = _batch_accepted(spark, odd_dir).where("cancelled = 1")
    label = flight_label("airline_code", "flight_number", "origin", "destination")
    assert normalized(spark_rows(feed)) == normalized(spark_rows(events.select("flight_date", label, "cancellation_code", "processing_date")))


def test_continuous_ingest_lands_files_that_arrive_while_it_runs(spark, small_dir, workdir):
    records = spark.read.parquet(table_path(small_dir, "stream_records"))
    source, lake = f"{workdir}/source", Lake(f"{workdir}/lake")
    halves = records.randomSplit([0.5, 0.5], seed=1)
    halves[0].write.parquet(source)
    run = stream_ingest_job(spark, source, lake.zones(), available_now=False, interval="1 second")
    try:
        run.query.processAllAvailable()
        assert read_raw_zone(spark, lake.raw).count() == accepted_events(classify_records(halves[0])).count()
        halves[1].write.mode("append").parquet(source)
        run.query.processAllAvailable()
    finally:
        run.query.stop()
    assert not run.query.isActive and run.query.exception() is None
    assert normalized(spark_rows(read_raw_zone(spark, lake.raw))) == normalized(spark_rows(_batch_accepted(spark, small_dir)))


def test_streaming_rollups_equal_batch_rollups(spark, small_dir):
    batch = _batch_accepted(spark, small_dir)
    daily = streams.streaming_daily_cancellations(spark, small_dir)
    monthly = streams.streaming_monthly_cancellations(spark, small_dir)
    assert normalized(spark_rows(daily)) == normalized(spark_rows(rollups.daily_cancellations(batch)))
    assert normalized(spark_rows(monthly)) == normalized(spark_rows(rollups.monthly_cancellations(batch)))


def test_streaming_rollup_is_the_same_for_any_trigger_size(spark, small_dir, workdir):
    records = spark.read.parquet(table_path(small_dir, "stream_records"))
    source = f"{workdir}/source"
    records.repartition(5).write.parquet(source)
    events = accepted_events(classify_records(read_record_stream(spark, source, max_files_per_trigger=1)))
    daily = streaming_rollup(events, "daily")
    assert read_latest_result(spark, f"{workdir}/out", daily.schema).count() == 0
    start_complete_sink(daily, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    got = read_latest_result(spark, f"{workdir}/out", daily.schema)
    assert len(glob.glob(f"{workdir}/out/result-*")) == 5  # none is removed under a reader
    assert normalized(spark_rows(got)) == normalized(spark_rows(rollups.daily_cancellations(_batch_accepted(spark, small_dir))))


def test_byte_bounded_micro_batches_give_the_same_rollup(spark, small_dir, workdir):
    records = spark.read.parquet(table_path(small_dir, "stream_records"))
    source = f"{workdir}/source"
    records.repartition(4).write.parquet(source)
    events = accepted_events(classify_records(read_record_stream(spark, source, max_bytes_per_trigger=1)))
    monthly = streaming_rollup(events, "monthly")
    q = start_complete_sink(monthly, f"{workdir}/out", f"{workdir}/ck")
    q.awaitTermination()
    assert sum(1 for p in q.recentProgress if p.numInputRows > 0) == 4
    got = read_latest_result(spark, f"{workdir}/out", monthly.schema)
    expected = rollups.monthly_cancellations(_batch_accepted(spark, small_dir))
    assert normalized(spark_rows(got)) == normalized(spark_rows(expected))


def test_error_counts_and_event_stream(spark, small_dir):
    recs = spark.read.parquet(table_path(small_dir, "stream_records"))
    batch = classify_records(recs).where("error_type IS NOT NULL").groupBy("error_type").count()
    assert normalized(spark_rows(streams.streaming_error_counts(spark, small_dir))) == normalized(spark_rows(batch))
    view = streams.event_stream(spark, small_dir)
    assert view.count() == recs.count()
    assert view.where("value LIKE '%�%'").count() == 0


def test_stream_path_matches_one_file():
    assert stream_path("/data/stream_records.parquet") == "/data/stream_records.parque[t]"


def test_transform_stream_defaults_to_validation(spark, small_dir):
    from flightlake.streaming.ingest import read_event_stream, transform_stream

    stream = read_record_stream(spark, stream_path(table_path(small_dir, "stream_records")))
    assert {"text", "error_type", "processing_date"} <= set(transform_stream(stream).columns)
    assert read_event_stream(spark, stream_path(table_path(small_dir, "stream_records"))).columns == [
        "sequence_number", "key", "value", "arrival_ts"]


def test_envelope_delivery_accounts_for_every_record(spark, odd_dir):
    import json

    from tests.test_records import python_decode, python_verdict

    lines = streams.delivered_lines(spark, odd_dir).collect()
    batches = spark.read.parquet(table_path(odd_dir, "transform_batches")).collect()
    expected = []
    for inv in batches:
        day = inv.invoked_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
        for rec in inv.records:
            text, err = python_decode(rec.data)
            if err is None and python_verdict(text.encode("utf-8"))[0] is None:
                expected.append((day, text.replace("\r", " ").replace("\n", " ")))
    assert sorted((r.processing_date, r.line) for r in lines) == sorted(expected)
    for r in lines:
        assert isinstance(json.loads(r.line), dict)


def test_each_response_is_worked_out_once_for_both_zones(spark, workdir):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        calls.add(1)
        return text

    # Made-up responses: repeated ids, missing ids and data, an empty line.
    rows = [
        ("a", "{}", None), ("a", "{}", None), (None, '{"x": 1}', None), ("b", "", None),
        ("c", "[1]", "not_object"), (None, None, "invalid_json"), ("d", "%", "invalid_base64"),
    ]
    responses = spark.createDataFrame([("2025-01-02", *r) for r in rows], "processing_date string, recordId string, data_out string, delivery_error string")
    lake = Lake(f"{workdir}/lake")
    streams.deliver_responses(responses.withColumn("line", counted("data_out")), lake)
    assert calls.value == len(rows)
    assert sorted(r.value for r in spark.read.text(lake.raw).collect()) == ["", '{"x": 1}', "{}", "{}"]
    assert {tuple(r) for r in read_error_zone(spark, lake.errors).collect()} == {
        (record_id, data, "2025-01-02", error) for record_id, data, error in rows if error}


def test_stream_to_reports_equals_streaming_rollup(spark, small_dir):
    written = streams.stream_reports(spark, small_dir)
    running = streams.streaming_daily_cancellations(spark, small_dir)
    assert normalized(spark_rows(written)) == normalized(spark_rows(running))


def test_kafka_messages_map_onto_stream_records(spark):
    # Made-up messages in the layout of Spark's Kafka source.
    when = dt.datetime(2025, 1, 2, 23, 59, 59, tzinfo=dt.timezone.utc)
    messages = spark.createDataFrame(
        [
            (b"2020-04-01", b'{"flight_date": "2020-04-01", "cancelled": 0.0}', "flights", 3, 7, when, 0),
            (b"\xff", b"[1]", "flights", 0, 12345678901, when, 0),
            (None, b"\xff", "flights", 0, 12345678902, when, 0),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records = records_from_kafka(messages)
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in STREAM_RECORD_SCHEMA]
    got = classify_records(records).select(
        "sequence_number", "shard_id", "partition_key", "error_type", "processing_date"
    ).collect()
    assert [tuple(r) for r in got] == [
        ("00000000000000000007", "flights:3", "2020-04-01", None, "2025-01-02"),
        ("00000000012345678901", "flights:0", None, "not_object", "2025-01-02"),
        ("00000000012345678902", "flights:0", None, "invalid_utf8", "2025-01-02"),
    ]

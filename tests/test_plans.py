"""Physical plans: pruning, pushdown and no Python in the hot path."""

from __future__ import annotations

import re
from flightlake.operators.validation import delivery_split, transform_records
from flightlake.plans import files, records, reports
from flightlake.sources.catalog import key_kinds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollups_read_only_the_columns_they_need(spark, small_dir):
    plan = _plan(reports.daily_cancellations(spark, small_dir))
    assert "ReadSchema: struct<flight_date:string,cancelled:double>" in plan
    monthly = _plan(reports.monthly_cancellations(spark, small_dir))
    assert "ReadSchema: struct<flight_date:string,cancelled:double>" in monthly


def test_partial_aggregation_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.daily_cancellations(spark, small_dir))
    assert "partial_sum" in plan and "partial_avg" in plan and "partial_count" in plan


def test_range_filter_is_pushed_into_the_scan(spark, small_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(reports.daily_cancellations_in_range(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "GreaterThanOrEqual(flight_date,2020-04-01)" in plan
    assert "LessThanOrEqual(flight_date,2020-04-15)" in plan


def test_no_python_evaluation_in_any_query(spark, small_dir):
    queries = [
        reports.daily_cancellations, reports.monthly_cancellations, reports.flight_labels,
        reports.events_as_json, records.record_verdicts, records.transform_responses,
        records.decoded_records, records.framed_records, records.ingest_reconciliation,
        records.parsed_flight_dates, records.raw_field_kinds, records.record_kinds,
        files.extract_file_rows, files.invalid_extract_file_ids,
    ]
    for q in queries:
        plan = _plan(q(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_extract_files_are_parsed_once_and_not_shuffled(spark, small_dir):
    for query in (files.extract_file_rows, files.invalid_extract_file_ids):
        above_scan = _plan(query(spark, small_dir)).split("FileScan")[0]
        assert above_scan.count("from_json") == 1 and "Exchange" not in above_scan


def test_lines_are_parsed_once_for_their_keys(spark):
    plan = _plan(key_kinds(spark.createDataFrame([('{"a": 1}',)], "value string")))
    assert plan.lower().count("parsejson") == 1


def test_payloads_are_decoded_once_for_each_step_and_parsed_once(spark, small_dir, capsys):
    responses = transform_records(spark.read.parquet(f"{small_dir}/transform_batches.parquet"))
    for rows, decodings in ((responses, 1), (delivery_split(responses), 2)):
        rows.explain("codegen")
        code = capsys.readouterr().out.split("Generated code:")[1]
        assert code.count("getMimeDecoder") == decodings and code.count(".parseJson(") == 1

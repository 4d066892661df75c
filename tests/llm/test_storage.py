"""Stored results leave nothing else on disk."""

from __future__ import annotations

import time

from flightlake.llm.storage import stored


def _shuffle_files(spark) -> int:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return sum(manager.getAllFiles().apply(k).getName().startswith("shuffle_") for k in range(manager.getAllFiles().size()))


def test_shuffle_files_go_once_the_result_is_stored(spark):
    before = _shuffle_files(spark)
    found = stored(spark.range(1000).repartition(7, "id"), "numbers")
    deadline = time.monotonic() + 20
    while _shuffle_files(spark) > before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert _shuffle_files(spark) <= before
    assert found.count() == 1000

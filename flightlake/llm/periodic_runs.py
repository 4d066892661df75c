"""Find passages that repeat themselves at once, such as a phrase printed over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are identical) that is at least ``REPEATS`` periods and ``LEAST_WORDS`` words
long and that no neighbouring word extends. Runs are found online: each word
lengthens the matches, one for each lag, that lead from it to its earlier
occurrences, and a match that a word does not lengthen ends and gives its run.

Only occurrences that can belong to a run are followed. In a run, the nearest
earlier occurrence of any window of ``q`` words or more lies exactly ``q``
words back, so for lags of more than half of and up to ``2**k`` words only the
nearest earlier occurrence of the ``2**k`` words from here on counts. A text
has few of them, however often its words occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, REPEATS = 6, 4
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Run(NamedTuple):
    """Words ``start`` to ``start + length - 1`` repeat every ``period`` words."""

    start: int
    length: int
    period: int


def _window_words(lag: int) -> int:
    """Words that must match for a lag to count at a word: the power of two from ``lag`` on."""
    return 1 << (lag - 1).bit_length()


def _earlier_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and the lags to their earlier occurrences that can belong to a run, in order of the words."""
    n, size = len(ids), 1
    at = np.flatnonzero(ids[1:] == ids[:-1]) + 1
    words, lags = [at], [np.ones_like(at)]
    # `rank` tells the windows of `size` words apart, -1 for those that occur once.
    rank, at = ids, np.arange(n)
    while REPEATS * (size + 1) <= n and len(at):
        at = at[at + 2 * size <= n]
        at = at[rank[at + size] >= 0]
        key = rank[at] * (n + 1) + rank[at + size]
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        same = key[1:] == key[:-1]
        lag = at[1:] - at[:-1]
        near = same & (lag > size) & (lag <= 2 * size)
        words.append(at[1:][near])
        lags.append(lag[near])
        again = np.zeros(len(at) + 1, bool)
        again[1:-1] = same
        repeated = again[1:] | again[:-1]
        rank = np.full(n, -1)
        rank[at[repeated]] = np.cumsum(~again[:-1])[repeated]
        at, size = np.sort(at[repeated]), 2 * size
    word, lag = np.concatenate(words), np.concatenate(lags)
    order = np.argsort(word, kind="stable")
    return word[order], lag[order]


def _ended(matches: dict[int, int], last: int) -> Iterator[Run]:
    for lag, count in matches.items():
        length = count - 1 + _window_words(lag) + lag
        if length >= max(LEAST_WORDS, REPEATS * lag):
            yield Run(last - count + 1 - lag, length, lag)


def periodic_runs(ids: np.ndarray) -> list[Run]:
    """All runs of a text whose words are given as numbers from 0, by start, then period."""
    runs: list[Run] = []
    active: dict[int, int] = {}  # lag: how many words in a row matched, up to the word before
    grown: dict[int, int] = {}  # the same up to this word
    now = -1
    for word, lag in zip(*(found.tolist() for found in _earlier_occurrences(ids)), strict=True):
        if word != now:
            runs += _ended(active, now - 1)
            active, grown = grown, {}
            if word != now + 1:
                runs += _ended(active, now)
                active = {}
            now = word
        grown[lag] = active.pop(lag, 0) + 1
    runs += _ended(active, now - 1)
    runs += _ended(grown, now)
    return sorted(runs, key=lambda run: (run.start, run.period))


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words but those that repeat a run's first period, joined by one space."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run.start + run.period] += 1
        edges[run.start + run.length] -= 1
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, texts = [], []
        for text in batch.column("text").cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            number = {word: k for k, word in enumerate(dict.fromkeys(words))}
            runs = periodic_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
            found.append([run._asdict() for run in runs])
            texts.append(_collapsed(words, runs))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, RUN_TYPE), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"]
        )


def without_periodic_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of every whole text and keep only the first period of each.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``runs`` (structs of the word
    number ``start``, ``length`` and ``period`` in words, by start, then
    period) and ``text``, the remaining words joined by one space. Words are
    separated by ASCII white space and compared exactly.

    NULL, empty and blank texts have no runs and give an empty text; repeated
    rows and NULL ids are kept as they are. A text is held in memory whole,
    with about 100 bytes for each of its words.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_find, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods (exactly compared), the first of equals; NULL if there is none."""

    def stronger(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """One row per document: ``n_runs``, its strongest run and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times the
    number of periods, rounded down) are NULL for a document without runs.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    found = without_periodic_runs(documents).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

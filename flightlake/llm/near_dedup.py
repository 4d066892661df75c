"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch keeps, per
register, the smallest of the shingles' exponential values, rounded down to
a power of ``BASE`` and truncated to 16 bits. Two sets agree in a register
about as often as they share shingles, so sets that agree in a whole band of
registers are candidates; the likelihood of the registers' order gives an
estimate of their similarity, and full sets settle every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.components import connected_components
from flightlake.llm.storage import stored
from flightlake.llm.text_arrays import blocks, mix, shingles, words
from flightlake.sources.tables import read_table

#: Sketch parameters: registers, registers per band, base and rate of the exponential spacing, largest value.
REGISTERS, BAND_ROWS, BASE, RATE, LARGEST = 128, 4, 1.001, 20.0, 2**16 - 1
#: Candidates estimated this far below the threshold are not verified; six standard errors of an estimate.
SLACK = 6 * 0.5 / math.sqrt(REGISTERS)
_SALTS = np.random.default_rng(7).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "n_shingles bigint, set_high bigint, set_low bigint, registers binary, bands array<bigint>"


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of registers per set; ``bounds`` cuts ``hashes`` into non-empty sets.

    Registers of a union are the larger ones of its parts, so sketches merge.
    """
    least = np.empty((len(bounds) - 1, REGISTERS), np.uint64)
    for k, salt in enumerate(_SALTS):
        least[:, k] = np.minimum.reduceat(hashes * salt, bounds[:-1])
    uniform = (least.astype(np.float64) + 0.5) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, LARGEST).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes, given how their registers compare."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p, q = (-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE) for x in (u - v * j, v - u * j))
    likelihood = sum(n * np.log(np.maximum(x, 1e-12)) for n, x in ((above, p), (below, q), (same, 1 - p - q)))
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block: its range of rows, and the distinct shingles of its documents one after the other."""
    for block in blocks(texts):
        hashes, bounds = shingles(words(block, lower=True))
        distinct = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        sizes = np.cumsum([0, *map(len, distinct)])
        yield block.first, block.first + block.count, np.concatenate(distinct), sizes


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, hashes, bounds in _sets(batch.column("text")):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            rows, n_bands = len(sizes), REGISTERS // BAND_ROWS
            table = np.zeros((rows, REGISTERS), np.uint16)
            digest = np.zeros((2, rows), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                table[full] = registers(hashes, np.append(starts, len(hashes)))
                for k in range(2):
                    digest[k, full] = np.add.reduceat(mix(hashes + _SALTS[k]), starts)
            bands = mix(table.view(np.uint64).reshape(rows, n_bands) * _SALTS[:n_bands] + np.arange(n_bands, dtype=np.uint64))
            counts = np.where(sizes > 0, n_bands, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, stop - first),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(x.view(np.int64)) for x in digest),
                    pa.array([row.tobytes() for row in table], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(bands[full].ravel().view(np.int64))
                    ),
                ],
                ["doc_id", "n_shingles", "set_high", "set_low", "registers", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, hashes, bounds in _sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, stop - first),
                    pa.array([hashes[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    batch.column("registers").slice(first, stop - first),
                ],
                ["doc_id", "shingles", "registers"],
            )


def _pair_sets(pairs: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row in zip(pairs["shingles_a"], pairs["shingles_b"], strict=True):
        yield tuple(np.frombuffer(x, np.uint64) for x in row)


def _similar(one: np.ndarray, other: np.ndarray, shared: int, percent: int) -> bool:
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _compared(percent: int):
    """Compare bucket members with their centre and keep what sets them apart from it.

    ``reach`` is how many of a member's ``difference`` elements, taken in any
    fixed order, must include one shared with every set that it is similar to
    and that is not itself similar to the centre.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in frames:
            rows = []
            for one, other in _pair_sets(pairs):
                apart = np.setxor1d(one, other, assume_unique=True)
                shared = (len(one) + len(other) - len(apart)) // 2
                least = (100 + percent) * len(apart) + (100 - percent) * (len(one) - len(other))
                rows.append((_similar(one, other, shared, percent), len(apart) - least // (2 * (100 + percent)), apart.view(np.int64)))
            yield pairs[["a", "b"]].assign(**dict(zip(("similar", "reach", "difference"), zip(*rows, strict=True), strict=True))) if rows else (
                pairs[["a", "b"]].assign(similar=False, reach=0, difference=None)
            )

    return compare


def _confirmed(percent: int):
    """Keep the pairs whose estimate comes near the threshold and whose full sets reach it."""

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in frames:
            if pairs.empty:
                continue
            a, b = (np.frombuffer(b"".join(pairs[f"registers_{x}"]), np.uint16).reshape(-1, REGISTERS) for x in "ab")
            n, m = (pairs[f"shingles_{x}"].str.len().to_numpy() // 8 for x in "ab")
            close = pairs[estimated_similarity(a, b, n, m) >= percent / 100 - SLACK]
            same = [
                _similar(one, other, len(np.intersect1d(one, other, assume_unique=True)), percent) for one, other in _pair_sets(close)
            ]
            yield close.loc[np.array(same, bool), ["a", "b"]]

    return confirm


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in "ba":
        own = sets.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("shingles", "registers")))
        pairs = pairs.join(own, side)
    return pairs


def _buckets(in_bands: DataFrame) -> DataFrame:
    """Members ``b`` of all buckets with two or more, under their centre ``a``.

    The centre is the member that shares its bands with most others. In a
    group of edited copies that is the least edited one, so the others differ
    from it by their own edits and not all by the same ones.
    """
    crowded = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    placed = stored(in_bands.join(crowded, "band"), "crowded-bands")
    company = placed.groupBy("doc_id").agg(F.sum("n").alias("company"))
    ranked = placed.select("band", "doc_id").join(company, "doc_id")
    centres = ranked.groupBy("band").agg(F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("a"))
    return placed.join(centres, "band").select("a", F.col("doc_id").alias("b")).distinct()


def _pairs_within(stars: DataFrame) -> DataFrame:
    """Candidate pairs among the sets compared with one centre.

    Two sets that are similar to each other, but not both to the centre,
    differ from the centre in largely the same shingles. So it is enough to
    join the rarest of each set's differences, and ones that a single set has
    join nothing.
    """
    parts = stars.select("a", "b", "similar", "reach", F.explode("difference").alias("part"))
    common = parts.groupBy("a", "part").agg(F.count("*").alias("n"))
    ranked = parts.join(common, ["a", "part"]).withColumn("rank", F.row_number().over(Window.partitionBy("a", "b").orderBy("n", "part")))
    ranked = ranked.where("n > 1").withColumn("rare", F.col("rank") <= F.col("reach"))
    x = ranked.where("NOT similar").select("a", "part", F.col("b").alias("x"), F.col("rare").alias("rare_x"))
    y = ranked.where("rare").select("a", "part", F.col("b").alias("y"), "similar")
    return x.join(y, ["a", "part"]).where("(similar AND x <> y) OR (rare_x AND x < y)").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()


def near_duplicates(documents: DataFrame, *, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, its own included)
    and ``kept`` (whether that is its own).

    Texts with equal sets are one class and are sketched against others once.
    In each bucket of a band every class is compared with the most typical one;
    what sets the classes apart from it then tells which of them can be
    similar to each other. So no link between components is lost, and a group
    of thousands of near copies does not lead to comparing all its pairs.

    NULL or blank text has no shingles and is linked with nothing. Rows with
    a NULL id get a NULL component of their own and are kept. Rows that
    repeat an id share its result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signatures = stored(texts.mapInArrow(_signatures, f"doc_id bigint, {_SIGNATURE}"), "signatures")

    set_key = ["set_high", "set_low"]
    classes = stored(
        signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*set_key).agg(F.min("doc_id").alias("class_id")), "classes"
    )
    members = signatures.join(classes, [*set_key]).where("doc_id = class_id").dropDuplicates(["doc_id"])
    buckets = stored(_buckets(members.select("doc_id", F.explode("bands").alias("band"))), "buckets")

    wanted = members.select("doc_id", "registers").join(buckets.select(F.col("b").alias("doc_id")).distinct(), "doc_id")
    sets = stored(
        texts.join(wanted, "doc_id").mapInArrow(_shingle_sets, "doc_id bigint, shingles binary, registers binary").dropDuplicates(["doc_id"]),
        "shingle-sets",
    )
    to_centre = _with_sets(buckets.where("a <> b"), sets)
    stars = stored(
        to_centre.mapInPandas(_compared(percent), "a bigint, b bigint, similar boolean, reach bigint, difference array<bigint>"), "stars"
    )
    others = _with_sets(_pairs_within(stars), sets).mapInPandas(_confirmed(percent), "a bigint, b bigint")
    found = connected_components(stars.where("similar").select("a", "b").union(others))

    groups = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *set_key, F.coalesce("component", "class_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return signatures.join(groups, set_key, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents at a similarity of 85 percent or more; see ``near_duplicates``."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)

"""Find benchmark items in documents.

Where a document shares a five-word shingle with an item, the window of the
item's size around it is a suspect. Suspect windows get a SimHash; an index
over its blocks finds every item whose fingerprint is within ``RADIUS`` bits,
and the weighted shingles of window and item decide.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.storage import stored
from flightlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A fingerprint is ``BLOCKS`` blocks of ``BLOCK_BITS`` bits. Fingerprints within ``RADIUS`` bits differ in at
#: most ``2 * FLIPS`` bits of some block, so each side is indexed under the blocks that ``FLIPS`` flips lead to.
BLOCKS, BLOCK_BITS, FLIPS = 4, 16, 2
RADIUS = BLOCKS * (2 * FLIPS + 1) - 1
#: Item shingles held in memory at a time; a larger benchmark is searched in several passes.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "[ \\t-\\r]+"), "")


def _shingled(rows: DataFrame) -> DataFrame:
    """One row per shingle of the array column ``words``: its position ``at`` and hash ``shingle``.

    Fewer words than a shingle's are one shingle; no words are none.
    """
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), last))
    return rows.withColumn("at", F.explode(places)).withColumn("shingle", F.xxhash64(*(F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS))))


def _fingerprints(weights: DataFrame) -> DataFrame:
    """SimHash of each passage from its weighted shingles, as an array of blocks."""
    bits = BLOCKS * BLOCK_BITS
    signs = [F.sum(F.when(F.getbit("shingle", F.lit(k)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"bit_{k}") for k in range(bits)]
    blocks = [sum((F.when(F.col(f"bit_{b + k}") > 0, 1 << k).otherwise(0) for k in range(BLOCK_BITS)), F.lit(0)) for b in range(0, bits, BLOCK_BITS)]
    return weights.groupBy("passage").agg(*signs).select("passage", F.array(*blocks).alias("blocks"))


def _indexed(fingerprints: DataFrame) -> DataFrame:
    """Each passage under its size and every block value that at most ``FLIPS`` flipped bits lead to."""
    flips = [sum(1 << k for k in chosen) for n in range(FLIPS + 1) for chosen in combinations(range(BLOCK_BITS), n)]
    placed = fingerprints.select("*", F.posexplode("blocks").alias("block", "value"))
    return placed.withColumn("flip", F.explode(F.lit(flips))).select("passage", "n_words", "blocks", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))


def _similar_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a window's and an item's passage with their weighted Jaccard similarity.

    Both tables have a ``passage`` and ``n_words``, the size of the item that
    it is or that it was cut for. Only passages of equal size meet.
    """
    passages = windows.union(items).select("passage").distinct().withColumn("words", F.split("passage", " "))
    weights = stored(_shingled(passages).groupBy("passage", "shingle").agg(F.count("*").alias("weight")), "passage-shingles")
    fingerprints = stored(_fingerprints(weights), "fingerprints")

    def side(rows: DataFrame, name: str) -> DataFrame:
        indexed = _indexed(fingerprints.join(rows.distinct(), "passage"))
        return indexed.select(F.col("passage").alias(name), F.col("blocks").alias(f"{name}_blocks"), "n_words", "block", "value")

    def of(rows: DataFrame, name: str, value: str) -> DataFrame:
        return rows.withColumnRenamed("passage", name).withColumnRenamed(value, f"{name}_{value}")

    distance = F.aggregate(F.zip_with("window_blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    near = side(windows, "window").join(side(items, "item"), ["n_words", "block", "value"]).where(distance <= RADIUS).select("window", "item").distinct()

    total = weights.groupBy("passage").agg(F.sum("weight").alias("total"))
    shared = (
        near.join(of(weights, "window", "weight"), "window")
        .join(of(weights, "item", "weight"), ["item", "shingle"])
        .groupBy("window", "item")
        .agg(F.sum(F.least("window_weight", "item_weight")).alias("shared"))
    )
    scored = shared.join(of(total, "window", "total"), "window").join(of(total, "item", "total"), "item")
    similarity = F.col("shared") / (F.col("window_total") + F.col("item_total") - F.col("shared"))
    return scored.select("window", "item", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List the benchmark items that documents contain.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. A document contains
    an item if a window of as many words has a weighted Jaccard similarity of
    0.8 or more with it, on five-word shingles without regard to case. Returns
    ``doc_id``, ``item_id`` and, for the most similar window, ``similarity``,
    ``first_word`` (from 0) and ``n_words``; clean documents have no row.

    NULL and blank texts contain nothing and are contained in nothing. An item
    of fewer than five words is only found as the whole text of a document.
    Repeated items are found under each of their ids.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = stored(items.select("*", F.array_join("words", " ").alias("passage")), "items")
    shingles = _shingled(items).select("shingle", F.col("at").alias("item_at"), F.size("words").alias("n_words")).distinct()
    shingles = stored(shingles, "item-shingles")
    passes = 1 + shingles.count() // BROADCAST_ROWS

    texts = _shingled(documents.select("doc_id", _words(F.col("text")).alias("words")))
    first = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
    windows = None
    for k in range(passes):
        held = F.broadcast(shingles.where(F.pmod("shingle", F.lit(passes)) == k))
        found = texts.join(held, "shingle").select(
            "doc_id", first.alias("first_word"), "n_words", F.array_join(F.slice("words", first + 1, F.col("n_words")), " ").alias("passage")
        )
        windows = found if windows is None else windows.union(found)
    windows = stored(windows.distinct(), "windows")

    similar = _similar_items(windows.select("passage", "n_words"), items.select("passage", F.size("words").alias("n_words")))
    found = similar.join(items.select("item_id", F.col("passage").alias("item")), "item").select("item_id", F.col("window").alias("passage"), "similarity")
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return windows.join(found, "passage").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents; see ``benchmark_leaks``."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

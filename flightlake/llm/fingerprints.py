"""Fingerprints of texts: the smallest hashes of their five-word shingles.

The ``K`` smallest distinct hashes are an even sample of a text's shingles,
and the same one whatever order or parts the shingles come in. So fingerprints
of parts merge into that of the whole, and two of them estimate how alike
their texts are, how much of one lies in the other, and how many distinct
shingles each has. Fingerprints are arrays of ascending BIGINT hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's shingles, without regard to case.

    Fewer words than a shingle's are one shingle; NULL and blank texts have none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "[ \\t-\\r]+"), "")
    hashes = F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) > 0,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
                lambda at: F.xxhash64(*(F.get(w, at + k) for k in range(SHINGLE_WORDS))),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    return F.get(hashes, F.lit(0))


def fingerprint(hashes: Column, k: int = K) -> Column:
    """The ``k`` smallest distinct values of an array of hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together."""
    return fingerprint(F.concat(a, b), k)


def merged_fingerprints(parts: DataFrame, key: str, k: int = K) -> DataFrame:
    """Merge the column ``fingerprint`` of all rows with the same ``key``, such as all texts of a source.

    Equal hashes are removed and all but the ``k`` smallest dropped before the
    rows are shuffled, so a key may hold any share of the rows. A key whose
    fingerprints are all NULL or empty has an empty one; NULL is a key of its own.
    """
    hashes = parts.select(key, F.explode_outer("fingerprint").alias("hash")).distinct()
    smallest = Window.partitionBy(key).orderBy(F.asc_nulls_last("hash"))
    placed = hashes.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k)
    return placed.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias("fingerprint"))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """How many distinct shingles the text has: exact below ``k``, else estimated from the greatest hash."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; that of two texts without words is 1."""
    both = F.array_intersect(merged(a, b, k), F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.size(both) / F.greatest(F.size(merged(a, b, k)), F.lit(1)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none.

    Only hashes up to the second's greatest can be looked up, so a short text
    leaves few to judge by against a far longer one; NULL if it leaves none.
    """
    reach = F.when(F.size(b) < k, F.lit(2**63 - 1)).otherwise(F.element_at(b, -1))
    within = F.filter(a, lambda h: h <= reach)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.try_divide(F.size(F.array_intersect(within, b)), F.size(within)))


def as_text(a: Column) -> Column:
    """A fingerprint as hex digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def document_fingerprints(documents: DataFrame, k: int = K) -> DataFrame:
    """Fingerprint every whole text: ``doc_id``, ``fingerprint`` and ``n_shingles`` (see ``distinct_shingles``).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    NULL and blank texts have an empty fingerprint. Repeated rows and NULL ids
    are kept as they are. A text's words are held in memory at once.
    """
    found = documents.select("doc_id", fingerprint(shingle_hashes(F.col("text")), k).alias("fingerprint"))
    return found.withColumn("n_shingles", distinct_shingles(F.col("fingerprint"), k))

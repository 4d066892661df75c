"""Remove long byte strings that an earlier document already has.

Every string of ``SPAN_BYTES`` bytes has an anchor: the smallest hash among
the shorter strings inside it. Equal strings have equal anchors, and
neighbouring strings with one anchor form a piece. Documents first meet on
their pieces: a piece that an earlier document has too is a repeat as a whole.
Single strings are compared only where pieces with one anchor differ, but have
the same bytes on one side of it: a string holds at least ``SIDE_BYTES`` bytes
before or after its anchor, and common phrases alone are not that long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.storage import stored
from flightlake.llm.text_arrays import TextBlock, blocks, range_hashes
from flightlake.sources.tables import read_table

SPAN_BYTES = 50
ANCHOR_BYTES = 16
SIDE_BYTES = (SPAN_BYTES - ANCHOR_BYTES) // 2
#: Bits kept of the hash of each side. A chance match only means that strings are compared in vain.
SIDE_BITS = 20


def _anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all ``SPAN_BYTES`` strings that lie within a document, and the hash and place of each one's anchor."""
    n = len(block.data) - ANCHOR_BYTES + 1
    if n < SPAN_BYTES - ANCHOR_BYTES + 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    start = np.arange(n)
    hashes, low = range_hashes(block.data, start, start + ANCHOR_BYTES), np.uint64((1 << n.bit_length()) - 1)
    # The low bits hold the place, so that the first of equal hashes is the least.
    least, width, wanted = hashes & ~low | start.astype(np.uint64), 1, SPAN_BYTES - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    room = np.repeat(block.bounds[1:], np.diff(block.bounds))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + SPAN_BYTES <= room)
    place = (least[start] & low).astype(np.int64)
    return start, hashes[place], place


def _sides(block: TextBlock, at: np.ndarray, n: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the bytes before and after the anchor of each piece, both in one number.

    A side is 0 if no string of the piece has ``SIDE_BYTES`` there. Both are 0
    if the anchor occurs again, so that it moves from ``first`` to ``last``.
    """
    sides, fixed = np.zeros(len(at), np.int64), first == last
    for some, before, shift in ((fixed & (first - at >= SIDE_BYTES), SIDE_BYTES, SIDE_BITS), (fixed & (first - at - n + 1 < SIDE_BYTES), 0, 0)):
        start = first[some] - before
        side = range_hashes(block.data, start, start + SIDE_BYTES + ANCHOR_BYTES) % np.uint64((1 << SIDE_BITS) - 1) + np.uint64(1)
        sides[some] |= side.astype(np.int64) << shift
    return sides


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, hash, sides and place of each piece, and the number ``n`` of strings that start in it."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            start, anchor, place = _anchors(block)
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(start) > 1)
            first = np.flatnonzero(new)
            n, at = np.diff(np.append(first, len(start))), start[first]
            piece = range_hashes(block.data, at, at + n + SPAN_BYTES - 1)
            sides = _sides(block, at, n, place[first], place[first + n - 1])
            document = np.searchsorted(block.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[first].view(np.int64)),
                    pa.array(piece.view(np.int64)),
                    pa.array(sides),
                    *(batch.column(c).take(pa.array(document + block.first)) for c in ("doc_id", "text_hash")),
                    pa.array((at - block.bounds[document]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                ],
                ["anchor", "piece", "sides", "doc_id", "text_hash", "at", "n"],
            )


def _runs(pieces: pa.ListScalar, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places and string counts of a document's pieces that are repeats, or that are not."""
    at, n, known = (pieces.values.field(c).to_numpy(zero_copy_only=False) for c in ("at", "n", "repeated"))
    return at[known == repeated].astype(np.int64), n[known == repeated].astype(np.int64)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of the strings in pieces that are not known to be repeats."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            runs = [_runs(batch.column("pieces")[block.first + k], False) for k in range(block.count)]
            first = np.concatenate([at + start for (at, _), start in zip(runs, block.bounds[:-1], strict=True)])
            n = np.concatenate([n for _, n in runs])
            at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
            document = np.searchsorted(block.bounds, at, "right") - 1
            string = pa.array(range_hashes(block.data, at, at + SPAN_BYTES).view(np.int64))
            keys = [batch.column(c).take(pa.array(document + block.first)) for c in ("doc_id", "text_hash")]
            place = pa.array((at - block.bounds[document]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([string, *keys, place], ["string", "doc_id", "text_hash", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated pieces and the strings that start at ``starts``."""
    for batch in batches:
        rows = []
        for text, pieces, starts in zip(*(batch.column(c) for c in ("text", "pieces", "starts")), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            at, n = _runs(pieces, True)
            if starts.is_valid:
                own = starts.values.to_numpy()
                at, n = np.concatenate([at, own]), np.concatenate([n, np.ones(len(own), np.int64)])
            edges = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + n + SPAN_BYTES - 1, minlength=len(data) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
        removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), ())
        keys = [batch.column(c) for c in ("doc_id", "text_hash")]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "text_hash", "n_removed", "n_spans", "kept"],
        )


def without_repeated_spans(documents: DataFrame) -> DataFrame:
    """Cut every 50-byte string that also starts in a document with a smaller id.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are
    ignored. Overlapping strings are cut as one span, and all are judged on
    the whole input; whole copies are settled by their digest first. Returns only documents that lose something: ``doc_id``,
    ``text_hash`` (Spark's xxhash64 of the text), ``n_removed`` bytes,
    ``n_spans`` and the bytes ``kept``, which may end within a character.

    NULL counts as empty text. Rows with a NULL id lose nothing and take
    nothing from others; rows that share an id do not take from each other.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.where(f"doc_id IS NOT NULL AND octet_length(text) >= {SPAN_BYTES}").withColumn("text_hash", F.xxhash64("text"))
    key = ["doc_id", "text_hash"]

    original = texts.groupBy("text_hash").agg(F.min("doc_id").alias("original"))
    copies = texts.select(*key).join(original, "text_hash").where("doc_id > original").select(*key).distinct()
    copies = stored(copies, "copied-texts")
    lost = texts.join(copies, key).dropDuplicates(key).select(*key, F.octet_length("text").cast("bigint").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.lit(b"").alias("kept"))
    texts = texts.join(copies, key, "left_anti")

    pieces = texts.mapInArrow(_pieces, "anchor bigint, piece bigint, sides bigint, doc_id bigint, text_hash bigint, at int, n int")
    pieces = pieces.repartition("anchor")  # before the sides become columns, which would be shuffled too
    before, after = F.shiftright("sides", SIDE_BITS), F.col("sides").bitwiseAND((1 << SIDE_BITS) - 1)
    same_anchor, same_piece = Window.partitionBy("anchor"), Window.partitionBy("anchor", "piece")

    def shared(side: Column) -> Column:
        same_side = Window.partitionBy("anchor", side)
        return (side > 0) & (F.min("doc_id").over(same_side) < F.max("doc_id").over(same_side))

    pieces = pieces.select(
        *key,
        "at",
        "n",
        (F.col("doc_id") > F.min("doc_id").over(same_piece)).alias("repeated"),
        (F.min("piece").over(same_anchor) < F.max("piece").over(same_anchor)).alias("differs"),
        (shared(before) | shared(after) | (F.min("sides").over(same_anchor) == 0)).alias("shared"),
    )
    # Of equal pieces the first document's stands for all when strings are compared.
    pieces = pieces.where("repeated OR (differs AND shared)").groupBy(*key).agg(F.collect_list(F.struct("at", "n", "repeated")).alias("pieces"))
    pieces = stored(pieces, "meeting-pieces")
    meeting = stored(texts.join(pieces, key).dropDuplicates(key), "meeting-texts")

    strings = meeting.mapInArrow(_strings, "string bigint, doc_id bigint, text_hash bigint, at int")
    first = F.min("doc_id").over(Window.partitionBy("string"))
    repeats = strings.withColumn("first", first).where("first < doc_id").groupBy(*key).agg(F.collect_list("at").alias("starts"))
    repeats = stored(repeats, "repeated-strings")
    cut = meeting.join(repeats, key, "left").where("starts IS NOT NULL OR exists(pieces, piece -> piece.repeated)")
    cut = cut.select(*key, "text", "pieces", "starts").mapInArrow(_cut, "doc_id bigint, text_hash bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.union(lost)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents after ``without_repeated_spans``."""
    documents = read_table(spark, data_dir, "documents")
    cut = without_repeated_spans(documents).select("doc_id", "text_hash", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )

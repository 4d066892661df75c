"""Pack tokenized documents into training sequences with an even mixture of sources.

Every source is a queue of token blocks. Deficit round-robin serves each
queue in proportion to its share of all tokens: a queue's turn comes when its
credit has grown to a whole block, and what is left over carries on to the
next window. Block ``k`` of a queue of ``n`` is therefore due after the
fraction ``(k + phase) / n`` of the stream, whatever partition it lies in, so
the turns of all queues follow from counts, without a pass over the stream.
Each queue has a phase of its own, so small ones do not all come at once.

Where target proportions are given, a source's fractions are stretched by its
own share over its target: one with more than its target lasts longer.

What remains of a source's documents after their full blocks is lined up and
cut into blocks too, and what then remains of the sources once more. So short
documents and small sources have their turns all along the stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.encoders import ENCODED_BYTES, tokenizer_path, word_encoder
from flightlake.llm.storage import stored
from flightlake.llm.text_arrays import blocks
from flightlake.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Tokens that a source is served at a turn; divides a sequence.
BLOCK_TOKENS = 512
END_OF_DOCUMENT = 2
#: Different points of a turn at which queues can start.
PHASES = 1024
#: Rows whose order one task works out.
TASK_ROWS = 50_000

_SCHEMA = "doc_id bigint, source string, doc_tokens bigint, block_crcs array<bigint>, rest binary"
_PIECE = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def _tokenized(path: str):
    """Token ids of each document, kept as checksums of its full blocks and the ids of what remains."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for block in blocks(batch.column("text"), ENCODED_BYTES):
                own = batch.slice(block.first, block.count)
                encoded = encoder.encode(own.column("text"))
                sizes, crcs, rests = [], [], []
                for i, j in zip(encoded.bounds[:-1], encoded.bounds[1:], strict=True):
                    ids = np.append(encoded.ids[i:j], END_OF_DOCUMENT).astype("<u4")
                    full = len(ids) // BLOCK_TOKENS * BLOCK_TOKENS
                    sizes.append(len(ids))
                    crcs.append([zlib.crc32(ids[k : k + BLOCK_TOKENS]) for k in range(0, full, BLOCK_TOKENS)])
                    rests.append(ids[full:].tobytes())
                columns = [pa.array(sizes, pa.int64()), pa.array(crcs, pa.list_(pa.int64())), pa.array(rests, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("source"), *columns], ["doc_id", "source", "doc_tokens", "block_crcs", "rest"]
                )

    return tokenize


def _running(rows: DataFrame, group: list[str], part: Column, order: list[str], size: str, out: str) -> DataFrame:
    """Add the sum of ``size`` before each row of its group as ``out``, and the group's as ``{out}_total``.

    ``part`` cuts a group into numbered parts, in whose order rows count. Each
    part is one task's work; only the sums of parts are brought together.
    """
    rows = rows.withColumn("part", part)
    sums = rows.groupBy(*group, "part").agg(F.sum(size).alias("size"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *(F.col(c).alias(f"{c}_of") for c in group),
        F.col("part").alias("part_of"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy(*group)).alias(f"{out}_total"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in [*group, "part"]]
    within = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inner", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(sums, same)
        .withColumn(out, F.col("before") + F.col("inner"))
        .drop("part", "part_of", "before", "inner", *(f"{c}_of" for c in group))
    )


def _cut(rows: DataFrame) -> DataFrame:
    """Cut rows of less than a block where a block of their queue ends."""
    first = F.least(F.col("length"), BLOCK_TOKENS - F.col("place") % BLOCK_TOKENS)
    parts = F.array(F.struct(F.lit(0).cast("bigint").alias("at"), first.alias("n")), F.struct(first.alias("at"), (F.col("length") - first).alias("n")))
    return rows.withColumn("cut", F.explode(F.filter(parts, lambda x: x.n > 0))).select(
        *(c for c in rows.columns if c not in ("start", "length", "place", "rest")),
        (F.col("start") + F.col("cut.at")).alias("start"),
        F.col("cut.n").alias("length"),
        (F.col("place") + F.col("cut.at")).alias("place"),
        F.expr("substring(rest, cast(4 * cut.at + 1 AS int), cast(4 * cut.n AS int))").alias("rest"),
    )


def _stretches(tokenized: DataFrame, mixture: Mapping[str, float]) -> dict[str, tuple[float, float]]:
    """Share of all tokens of each source in ``mixture``, and by how much its turns are stretched."""
    if any(share <= 0 for share in mixture.values()):
        raise ValueError("the share of a source must be positive")
    named = F.when(F.col("source").isin(*mixture), F.col("source"))
    sizes = dict(tokenized.groupBy(named).agg(F.sum("doc_tokens")).collect())
    everything = sum(sizes.values())
    own = {source: n / everything for source, n in sizes.items() if source is not None}
    wanted = sum(mixture[source] for source in own)
    return {source: (share, share * wanted / (mixture[source] * sum(own.values()))) for source, share in own.items()}


def _place_in_stream(turn: Column, stretches: Mapping[str, tuple[float, float]]) -> Column:
    """The fraction of the stream before a turn, when sources run out at different turns."""
    if not stretches:
        return turn
    stretch = F.coalesce(*(F.when(F.col("source") == source, by) for source, (_, by) in stretches.items()), F.lit(1.0))
    others = max(0.0, 1 - sum(share for share, _ in stretches.values()))
    at = turn * stretch
    return sum((share * F.least(at / by, F.lit(1.0)) for share, by in stretches.values()), others * F.least(at, F.lit(1.0)))


def _due(queue: str, blocks_in_queue: Column, stretches: Mapping[str, tuple[float, float]]) -> list[Column]:
    """Columns of a piece that is ready for its turn; a last block that is not full comes after all others."""
    block = F.expr(f"place div {BLOCK_TOKENS}")
    phase = (F.pmod(F.xxhash64(F.lit(queue), "source"), F.lit(PHASES)) + 0.5) / PHASES
    turn = (block + phase) / F.greatest(blocks_in_queue, F.lit(1))
    due = F.when(block < blocks_in_queue, _place_in_stream(turn, stretches)).otherwise(2.0)
    return [*(F.col(c) for c in _PIECE), F.lit(queue).alias("queue"), "source", "place", due.alias("due")]


def packed_pieces(documents: DataFrame, tokenizer: str, mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Pack every document into sequences of ``SEQUENCE_TOKENS`` tokens.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``tokenizer`` is the path of a word-end BPE. A document is its
    token ids and an end token; NULL counts as empty text, a NULL source is a
    source of its own. Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` in the document, ``ids_crc32`` of its little-endian 32-bit ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Any stretch of the stream holds the sources in their shares of all tokens,
    up to a few blocks of each. Documents are cut where a block ends. Only the
    very last sequence is not full.

    ``mixture`` gives sources target proportions, of a configuration's size.
    The sources in it divide what they take of the stream in these proportions
    for as long as all of them last; then the others take the place of one
    that has run out, as every document is packed once. What is left of a
    source after its last full block, and sources not in ``mixture``, keep
    their own share.
    """
    columns = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("source").cast("string"))
    tokenized = stored(columns.mapInArrow(_tokenized(tokenizer), _SCHEMA), "tokenized")
    n_rows, n_blocks = tokenized.agg(F.count("*"), F.coalesce(F.sum(F.size("block_crcs")), F.lit(0))).first()
    parts = 1 + n_rows // TASK_ROWS

    rows = tokenized.withColumn("tie", F.xxhash64("block_crcs", "rest"))
    part = F.pmod(F.xxhash64("doc_id", "tie"), F.lit(parts))
    stretches = _stretches(tokenized, mixture) if mixture else {}

    full = rows.drop("rest").where(F.size("block_crcs") > 0).withColumn("size", F.size("block_crcs"))
    full = _running(full, ["source"], part, ["doc_id", "tie"], "size", "before_it")
    full = full.select("*", F.posexplode("block_crcs").alias("block", "ids_crc32")).withColumns(
        {
            "start": (F.col("block") * BLOCK_TOKENS).cast("bigint"),
            "length": F.lit(BLOCK_TOKENS).cast("bigint"),
            "place": (F.col("before_it") + F.col("block")) * BLOCK_TOKENS,
        }
    )

    ends = rows.drop("block_crcs").where(F.octet_length("rest") > 0)
    ends = ends.withColumn("length", (F.octet_length("rest") / 4).cast("bigint")).withColumn("start", F.col("doc_tokens") - F.col("length"))
    ends = _cut(_running(ends, ["source"], part, ["doc_id", "tie"], "length", "place")).withColumn("blocks", F.expr(f"place_total div {BLOCK_TOKENS}"))
    over = F.col("place") >= F.col("blocks") * BLOCK_TOKENS
    ends = stored(ends.withColumn("ids_crc32", F.crc32("rest")).withColumn("rest", F.when(over, F.col("rest"))).drop("place_total"), "document-ends")

    last = ends.where("rest IS NOT NULL").drop("place", "blocks", "ids_crc32")
    last = _cut(_running(last, [], part, ["doc_id", "tie", "start"], "length", "place")).withColumn("ids_crc32", F.crc32("rest"))

    pieces = full.select(_due("full", F.col("before_it_total"), stretches))
    pieces = pieces.union(ends.where("rest IS NULL").select(_due("ends", F.col("blocks"), stretches)))
    pieces = stored(pieces.union(last.withColumn("source", F.lit(None).cast("string")).select(_due("last", F.expr(f"place_total div {BLOCK_TOKENS}"), stretches))), "pieces")
    turns = F.floor(F.col("due") * (1 + (n_rows + n_blocks) // TASK_ROWS))
    return _running(pieces, [], turns, ["due", "queue", "source", "place"], "length", "position").select(
        *_PIECE, F.expr(f"position div {SEQUENCE_TOKENS}").alias("sequence_id"), (F.col("position") % SEQUENCE_TOKENS).alias("offset")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents with the 49,000-token vocabulary; see ``packed_pieces``."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))

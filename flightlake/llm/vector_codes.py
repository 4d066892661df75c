"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

A codebook's entries are searched with a GNAT (geometric near-neighbour
access tree). Each node holds a few split points; every other entry belongs to
the split point nearest to it, and the node stores the least and greatest
distance from each split point to each child's entries. By the triangle
inequality, a query's distances to the split points then rule out whole
children. Distances are roots and so rounded; a child is ruled out only if it
is farther than the best entry by more than any rounding, and the entries that
are left are compared by their exact squared distances in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.storage import stored
from flightlake.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Scaled components are held within this, so that squared distances and their sums over a vector fit 64 bits.
GREATEST = 1 << 26
SPLITS = 8
#: Greater than the relative error of a rounded root and of a sum of two.
ROUNDING = 1e-12
#: Labels whose errors every task may hold in memory; more are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


class Node(NamedTuple):
    """Split points (entry numbers), the subtree of each, and the distance ranges from split point (row) to child (column)."""

    splits: np.ndarray
    children: list[Node | None]
    least: np.ndarray
    greatest: np.ndarray


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


class EntryTree:
    """A GNAT over the rows of an integer matrix that finds each query's nearest row."""

    def __init__(self, entries: np.ndarray, splits: int = SPLITS):
        self.entries, self.n_splits = entries, splits
        self.root = self._node(np.arange(len(entries)))

    def _node(self, members: np.ndarray) -> Node | None:
        if not len(members):
            return None
        points = self.entries[members]
        chosen, gap = [0], _squares(points, points[:1])[:, 0]
        while len(chosen) < min(self.n_splits, len(members)):
            gap[chosen] = -1
            chosen.append(int(np.argmax(gap)))
            gap = np.minimum(gap, _squares(points, points[chosen[-1:]])[:, 0])
        squares = _squares(points, points[chosen])
        rest = np.ones(len(members), bool)
        rest[chosen] = False
        owner = np.where(rest, np.argmin(squares, axis=1), -1)
        distances = np.sqrt(squares.astype(float))
        groups = [owner == k for k in range(len(chosen))]
        least = np.array([distances[g].min(axis=0, initial=np.inf) for g in groups]).T
        greatest = np.array([distances[g].max(axis=0, initial=-np.inf) for g in groups]).T
        return Node(members[chosen], [self._node(members[g]) for g in groups], least, greatest)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each query and its squared distance; the lowest number of equally near ones."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        entry = np.zeros(len(queries), np.int64)
        self._search(self.root, queries, np.arange(len(queries)), entry, best)
        return entry, best

    def _search(self, node: Node, queries: np.ndarray, rows: np.ndarray, entry: np.ndarray, best: np.ndarray) -> None:
        squares = _squares(queries[rows], self.entries[node.splits])
        for k, number in enumerate(node.splits):
            found = squares[:, k]
            better = (found < best[rows]) | ((found == best[rows]) & (number < entry[rows]))
            best[rows[better]], entry[rows[better]] = found[better], number
        distances = np.sqrt(squares.astype(float))
        for k, child in enumerate(node.children):
            if child is None:
                continue
            reach = np.sqrt(best[rows].astype(float))[:, None]
            slack = ROUNDING * (distances + reach + node.greatest[:, k])
            near = (distances - reach <= node.greatest[:, k] + slack) & (distances + reach >= node.least[:, k] - slack)
            left = rows[near.all(axis=1)]
            if len(left):
                self._search(child, queries, left, entry, best)


def _parts(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Integer components as an array of part, vector and position within the part."""
    flat = np.floor(np.asarray(vectors.flatten(), np.float64) * SCALE)
    whole = np.clip(flat, -GREATEST, GREATEST).astype(np.int64)
    return whole.reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)


def _assigned(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]):
    """For each batch: its vectors' parts, the entry of each part and the squared distances."""
    trees = [EntryTree(entries) for entries in codebooks]
    for batch in batches:
        if batch.num_rows:
            parts = _parts(batch.column("embedding"), len(codebooks))
            found = [tree.nearest(points) for tree, points in zip(trees, parts, strict=True)]
            yield batch, parts, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _summed(codebooks: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, _ = codebooks.shape
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((n_parts, n_entries), np.int64)
        for _, parts, entries, _ in _assigned(codebooks, batches):
            for part in range(n_parts):
                np.add.at(sums[part], entries[part], parts[part])
                counts[part] += np.bincount(entries[part], minlength=n_entries)
        part, entry = np.nonzero(counts)
        totals = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals], ["part", "entry", "n", "totals"])

    return add_up


def _coded(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, entries, squares in _assigned(codebooks, batches):
            codes = [bytes(row).hex() for row in entries.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(squares.sum(axis=0))], ["vec_id", "label", "code", "error"]
            )

    return code


def whole_vectors(embeddings: DataFrame, n_parts: int = PARTS) -> DataFrame:
    """Rows whose vector has only finite components and can be cut into ``n_parts`` equal parts."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % n_parts == 0))


def fit_codebooks(vectors: DataFrame, *, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of part, entry and position, or an array without parts if there are no vectors.

    They start as the parts of the vectors with the smallest ids. Each round
    assigns every part to its nearest entry and moves each entry to the mean of
    its parts, rounded down; an entry without parts stays. Sums are added up in
    the tasks, so a round brings ``n_parts * n_entries`` rows to the driver,
    whatever the number of vectors.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(n_entries).toArrow()
    if not first.num_rows:
        return np.zeros((0, 0, 0), np.int64)
    codebooks = _parts(first.column("embedding").combine_chunks(), n_parts)
    width = codebooks.shape[2]
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_summed(codebooks), "part bigint, entry bigint, n bigint, totals array<bigint>")
        totals = (F.sum(F.get("totals", F.lit(k))).alias(f"total_{k}") for k in range(width))
        codebooks = codebooks.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
            codebooks[part, entry] = np.array(total) // n
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(embeddings: DataFrame, *, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code every vector with codebooks fitted to all of them.

    ``embeddings`` needs ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored. Returns ``vec_id``, ``label``,
    ``code`` (two hex digits for each part: the number of its entry),
    ``error`` (squared distance between the vector and its code, in units of
    1/256) and ``codebooks_sha256``.

    Left out are vectors that are NULL, empty or hold NULL or non-finite
    components, and those that cannot be cut into ``n_parts`` equal parts or
    are not as long as the one with the smallest id. Repeated rows are coded
    each; of equally near entries the lowest number counts. Components beyond
    262,144 in size count as that much. ``n_entries`` is at most 256.
    """
    if not 0 < n_entries <= 256:
        raise ValueError(f"a code has one byte for each part, so n_entries must be 1 to 256, not {n_entries}")
    vectors = whole_vectors(embeddings, n_parts)
    length = vectors.select("vec_id", F.size("embedding").alias("length")).orderBy("vec_id", "length").limit(1).collect()
    vectors = vectors.where(F.size("embedding") == (length[0].length if length else 0))
    codebooks = fit_codebooks(vectors, n_parts=n_parts, n_entries=n_entries, rounds=rounds)
    types = {f.name: f.dataType.simpleString() for f in embeddings.schema.fields}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint"
    coded = vectors.select("vec_id", "label", "embedding").mapInArrow(_coded(codebooks), schema)
    return coded.withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, those without one together."""
    codes = stored(codes, "vector-codes")
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    held = F.broadcast(errors) if errors.count() <= BROADCAST_LABELS else errors
    return codes.join(held, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with the error of each vector and of its label."""
    found = with_label_errors(vector_codes(read_table(spark, data_dir, "embeddings")))
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")

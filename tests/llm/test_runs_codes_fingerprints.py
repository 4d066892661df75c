"""Periodic runs, vector codes and fingerprints against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from flightlake.llm import fingerprints, periodic_runs, vector_codes

TEXTS = "doc_id bigint, text string, runs string, fingerprint int, label string"


def _all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by its definition: try all stretches."""
    n, found = len(words), []
    for start in range(n):
        for end in range(start + periodic_runs.LEAST_WORDS, n + 1):
            q = next((q for q in range(1, end - start) if all(words[i] == words[i - q] for i in range(start + q, end))), end - start)
            whole = (start == 0 or words[start - 1] != words[start - 1 + q]) and (end == n or words[end] != words[end - q])
            if whole and end - start >= periodic_runs.REPEATS * q:
                found.append((start, end - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 30))]
    if words:
        p, start = rng.randint(1, 5), rng.randrange(len(words))
        for i in range(start + p, min(len(words), start + 5 * p)):
            words[i] = words[i - p]
    return words


def test_runs_equal_those_of_all_stretches():
    rng = random.Random(5)
    for _ in range(600):
        words = _repetitive(rng)
        ids = {word: k for k, word in enumerate(dict.fromkeys(words))}
        found = periodic_runs.periodic_runs(np.array([ids[w] for w in words], np.int64))
        assert [tuple(run) for run in found] == _all_runs(words), words


def test_runs_of_long_texts_take_few_steps():
    assert periodic_runs.periodic_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert periodic_runs.periodic_runs(np.arange(200_000) % 7_001) == [(0, 200_000, 7_001)]


def test_collapsed_texts_and_report(spark):
    rng = random.Random(7)
    texts = [" ".join(map(str, _repetitive(rng))) for _ in range(60)] + [None, "", " \n", "é é\té é é é é x", "a b a b a b a b c c c c c c", "go " * 50_000]
    documents = spark.createDataFrame([(k, t, "clashing", k, None) for k, t in enumerate(texts)] + [(3, texts[3], None, 0, None), (None, "u u u u u u", None, 0, None)], TEXTS)
    found = periodic_runs.periodic_run_report(documents.repartition(3)).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        words = ("u u u u u u" if r.doc_id is None else texts[r.doc_id] or "").split()
        runs = [(0, 50_000, 1)] if r.doc_id == len(texts) - 1 else _all_runs(words)
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in repeated).encode()).hexdigest()
    assert periodic_runs.periodic_run_report(documents.limit(0)).count() == 0


def test_tree_finds_the_first_nearest_entry():
    rng = np.random.default_rng(3)
    for _ in range(150):
        entries = rng.integers(-5, 6, (rng.integers(1, 70), rng.integers(1, 5)))
        queries = rng.integers(-8, 9, (40, entries.shape[1]))
        squares = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, square = vector_codes.EntryTree(entries).nearest(queries)
        assert (entry == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_tree_leaves_out_far_entries(monkeypatch):
    """Two far groups of entries: a query beside one is never compared with the other's subtrees."""
    entries = np.concatenate([np.arange(40) % 7, 10_000 + np.arange(40) % 7])[:, None] * np.array([1, 2])
    tree, compared = vector_codes.EntryTree(entries), []
    count = vector_codes._squares
    monkeypatch.setattr(vector_codes, "_squares", lambda points, among: compared.append(len(points) * len(among)) or count(points, among))
    tree.nearest(np.array([[1, 1]] * 10))
    assert sum(compared) < 10 * len(entries) / 2


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(11)
    vectors = [rng.normal(size=8).round(2).tolist() for _ in range(90)]
    rows = [(k, v, k % 3 if k % 7 else None, "clashing") for k, v in enumerate(vectors)]
    rows += [(5, vectors[5], 1, None), (200, vectors[5], 2, None), (201, [1e30] * 8, 2, None)]
    odd = [(-1, None, 1, None), (-2, [], 1, None), (-3, [1.0, None] * 4, 1, None), (-4, [math.nan] * 8, 1, None), (300, [math.inf] * 8, 1, None), (301, [1.0] * 4, 1, None), (302, [1.0] * 7, 1, None)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, code string").repartition(4)
    found = vector_codes.with_label_errors(vector_codes.vector_codes(table, n_parts=4, n_entries=16)).collect()

    rows.sort(key=lambda r: r[0])
    limit = vector_codes.GREATEST
    whole = np.array([[max(-limit, min(limit, math.floor(256 * x))) for x in r[1]] for r in rows]).reshape(len(rows), 4, 2)
    books = whole[:16].transpose(1, 0, 2).copy()
    for step in range(3):
        squares = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        entry = squares.argmin(axis=2)
        if step < 2:
            for part, number in np.ndindex(4, 16):
                own = whole[entry[:, part] == number, part]
                if len(own):
                    books[part, number] = [int(total) // len(own) for total in own.sum(axis=0)]
    error = squares.min(axis=2).sum(axis=1)
    of_label = Counter()
    for r, e in zip(rows, error, strict=True):
        of_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = Counter((r[0], bytes(n.tolist()).hex(), int(e), of_label[r[2]], digest) for r, n, e in zip(rows, entry, error, strict=True))
    assert Counter((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in found) == want
    assert vector_codes.vector_codes(table.limit(0)).count() == 0


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    base = [str(rng.randrange(10**6)) for _ in range(4_000)]
    texts = [None, "", " \t", "One two", "one TWO", " ".join(base[:90]), " ".join(base[:60]), " ".join(base[:3_000]), " ".join(base[1_000:]), " ".join(base), "la " * 100_000]
    documents = spark.createDataFrame([(k, t, None, k, None) for k, t in enumerate(texts)], TEXTS)
    prints = fingerprints.document_fingerprints(documents).cache()
    other = prints.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("b"))
    a, b = F.col("fingerprint"), F.col("b")
    pairs = prints.join(other, F.lit(True)).select("doc_id", "other", (a == b).alias("same"), fingerprints.resemblance(a, b).alias("alike"), fingerprints.containment(a, b).alias("held"))
    for r in pairs.collect():
        one, two = _shingles(texts[r.doc_id]), _shingles(texts[r.other])
        small = max(len(one), len(two)) < fingerprints.K
        assert r.same == (one == two)
        assert math.isclose(r.alike, len(one & two) / len(one | two) if one | two else 1, abs_tol=1e-9 if small else 0.15)
        if not small and len(one) * fingerprints.K < 20 * len(two):
            assert r.held is None or 0 <= r.held <= 1  # too few hashes to judge by
            continue
        assert math.isclose(r.held, len(one & two) / len(one) if one else 1, abs_tol=1e-9 if small else 0.2)
    for r in prints.collect():
        n = len(_shingles(texts[r.doc_id]))
        assert math.isclose(r.n_shingles, n, rel_tol=1e-9 if n < fingerprints.K else 0.3)


def test_fingerprints_of_parts_merge_into_the_whole(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(200)) for _ in range(12)]
    rows = [(k, t, None, 0, "hot" if k % 4 else None) for k, t in enumerate(texts + texts[:3])] + [(99, None, None, 0, "blank")]
    documents = spark.createDataFrame(rows, TEXTS)
    hashes = documents.select("label", fingerprints.shingle_hashes(F.col("text")).alias("hashes"))
    whole = {r.label: sorted(set(r.hashes))[: fingerprints.K] for r in hashes.groupBy("label").agg(F.flatten(F.collect_list("hashes")).alias("hashes")).collect()}
    parts = hashes.select("label", fingerprints.fingerprint(F.col("hashes")).alias("fingerprint"))
    assert {r.label: r.fingerprint for r in fingerprints.merged_fingerprints(parts, "label").collect()} == whole
    assert fingerprints.merged_fingerprints(parts.limit(0), "label").count() == 0

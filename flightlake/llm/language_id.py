"""Predict the language of a text: first its family, then the language within it.

Features are hashed byte trigrams of the text's letters. Linear support
vector machines decide between every two families, and within a family
between every two languages, so closely related languages are told apart by
what differs between just them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.text_arrays import TextBlock, blocks
from flightlake.sources.tables import read_table

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
FEATURES = 4096
#: Labelled texts that training takes of each language, about; all of them when there are fewer.
SAMPLE_PER_LANGUAGE = 1000
#: Labelled texts that training takes in all, about: with many languages there are fewer of each ...
SAMPLE_ROWS = 50_000
#: ... but not fewer than this.
LEAST_PER_LANGUAGE = 20

_LETTERS = np.full(256, 32, np.int64)
_LETTERS[97:123] = range(97, 123)
_LETTERS[65:91] = range(97, 123)
_LETTERS[128:] = range(128, 256)
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def trigram_features(block: TextBlock) -> np.ndarray:
    """One row per document: square roots of its trigram counts, scaled to length 1."""
    letters = _LETTERS[block.data]
    n = block.count
    out = np.zeros((n, FEATURES), np.float32)
    if len(letters) > 2:
        code = (letters[:-2] * 65536 + letters[1:-1] * 256 + letters[2:]) * 2654435761 >> 15
        document = np.searchsorted(block.bounds, np.arange(len(code)), "right") - 1
        inside = np.arange(len(code)) + 2 < block.bounds[document + 1]
        out += np.bincount((document * FEATURES + code % FEATURES)[inside], minlength=n * FEATURES).reshape(n, FEATURES)
    np.sqrt(out, out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class PairwiseMachines(NamedTuple):
    """A linear support vector machine for every two classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        classes = sorted(set(labels))
        pairs = list(combinations(range(len(classes)), 2))
        weights = [_separate(features[labels == classes[i]], features[labels == classes[j]]) for i, j in pairs]
        return cls(classes, pairs, np.array(weights, np.float32).reshape(len(pairs), FEATURES + 1))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class that wins most clearly over the others, and its mean probability against them."""
        votes = np.zeros((len(features), len(self.classes)))
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (i, j) in enumerate(self.pairs):
            share = 1 / (1 + np.exp(-2 * margins[:, k]))
            votes[:, i] += share
            votes[:, j] += 1 - share
        votes = votes / (len(self.classes) - 1) if self.pairs else votes + 1
        return votes.argmax(1), votes.max(1)


def _separate(ours: np.ndarray, theirs: np.ndarray, rate: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights and bias of the machine whose margin is positive for ``ours``: averaged subgradient steps on the hinge loss."""
    x = np.vstack([ours, theirs]).astype(np.float64)
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat([1.0, -1.0], [len(ours), len(theirs)])
    share = np.repeat([0.5 / len(ours), 0.5 / len(theirs)], [len(ours), len(theirs)])
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, rounds + 1):
        wrong = y * (x @ w) < 1
        w = (1 - 1 / (t + 1)) * w + (share * y * wrong) @ x / (rate * (t + 100) * 10)
        mean += w
    return mean / rounds


class LanguageModel(NamedTuple):
    """Machines between families, and between the languages of each family."""

    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(features)
        language = np.empty(len(features), object)
        for k, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == k)
            if len(own):
                machines = self.languages[name]
                index, within = machines.predict(features[own])
                language[own] = np.array(machines.classes, object)[index]
                score[own] *= within
        return language, np.clip(score, 0, 1)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = pa.array([row.tobytes() for row in trigram_features(block)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(block.first, block.count), rows], ["lang", "features"])


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Train on a bounded sample of ``labelled`` (``text`` and ``lang``); None if no row has both.

    Takes every language, with about ``SAMPLE_PER_LANGUAGE`` rows or an equal
    share of ``SAMPLE_ROWS``. Repeated texts of a language count once.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    picked = F.xxhash64("text", "lang")
    counts = labelled.select("lang", picked.alias("digest")).distinct().groupBy("lang").count().collect()
    if not counts:
        return None
    wanted = min(SAMPLE_PER_LANGUAGE, max(LEAST_PER_LANGUAGE, SAMPLE_ROWS / len(counts)))
    shares = {r["lang"]: min(1.0, wanted / r["count"]) for r in counts}
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    sample = labelled.where(F.abs(picked % 1_000_000) < share * 1_000_000).distinct()
    sample = sample.mapInArrow(_featured, "lang string, features binary").toPandas()
    features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, FEATURES)
    labels = sample["lang"].to_numpy(object)
    family = np.array([_FAMILY_OF.get(x, x) for x in labels], object)
    within = {name: PairwiseMachines.fit(features[family == name], labels[family == name]) for name in set(family)}
    return LanguageModel(PairwiseMachines.fit(features, family), within)


def _predicted(model: LanguageModel | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own = batch.slice(block.first, block.count)
                known = pc.match_substring_regex(own.column("text").fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                language, score = np.full(block.count, UNKNOWN, object), np.zeros(block.count)
                if model:
                    found, sure = model.predict(trigram_features(block))
                    language, score = np.where(known, found, UNKNOWN), np.where(known, sure, 0.0)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return predict


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or have no letter, and all texts without a model, are
    ``und`` with score 0. Only ``doc_id`` and ``text`` are read.
    """
    columns = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(_predicted(model), "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them; ``held_out`` marks the others."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(documents.where(~held_out))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

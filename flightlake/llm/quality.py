"""Quality rules: counts of words, symbols and repeats, and how well a public tokenizer fits a text.

Natural text gives a tokenizer few, varied tokens. Markup, encoded data and
damaged encodings give short tokens, byte tokens or a flat or narrow spread
of tokens. What is usual depends on the language and on a text's length, so
each document is held against the documents of its own language and size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.encoders import ENCODED_BYTES, Encoded, piece_encoder, tokenizer_path
from flightlake.llm.storage import stored
from flightlake.llm.text_arrays import IS_SEPARATOR, SHINGLE_WORDS, TextBlock, blocks, mix, range_hashes, shingles, words
from flightlake.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
#: A measure is unusual when it lies this many interquartile ranges outside the quartiles of its band ...
FENCE = 3.0
#: ... where the range counts as at least this share of the band's median.
LEAST_RANGE = 0.1
#: Documents that a band needs for its quartiles to tell what is usual.
LEAST_DOCUMENTS = 20

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_SCHEMA = f"doc_id bigint, lang string, {', '.join(f'{c} bigint' for c in _COUNTS)}, n_tokens bigint, {', '.join(f'{c} double' for c in _MEASURES)}"


def _per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeats(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are found before in the same document, and which more than once."""
    own = keys ^ mix(np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, often = np.zeros(len(own), bool), np.zeros(len(own), bool)
    again[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return again, often


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, block.bounds[1:]]), kind="stable")
    filled = np.concatenate([[0], np.cumsum(~IS_SEPARATOR[block.data])])
    used = filled[end] > filled[start]
    start, end = start[used], end[used]
    bounds = np.searchsorted(start, block.bounds)
    return _per_document(_repeats(range_hashes(block.data, start, end), bounds)[0], bounds)


def text_counts(block: TextBlock) -> list[np.ndarray]:
    """Per document: words, code points in words, symbols, repeated lines, words in repeated word windows."""
    found = words(block)
    n = np.diff(found.bounds)
    windows, bounds = shingles(found)
    often = _repeats(windows, bounds)[1] & np.repeat(n > SHINGLE_WORDS, np.diff(bounds))
    at = np.flatnonzero(often)
    at = at + (found.bounds[:-1] - bounds[:-1])[np.searchsorted(bounds, at, "right") - 1]
    covers = np.zeros(len(found.start) + 1, np.int64)
    covers[at] += 1
    covers[at + SHINGLE_WORDS] -= 1
    letters = ~IS_SEPARATOR[block.data] & (block.data & 0xC0 != 0x80)
    return [
        n,
        _per_document(letters, block.bounds),
        _per_document(_IS_SYMBOL[block.data], block.bounds),
        _repeated_lines(block),
        _per_document(np.cumsum(covers[:-1]) > 0, found.bounds),
    ]


def token_measures(encoded: Encoded, chars: np.ndarray, is_byte: np.ndarray) -> list[np.ndarray]:
    """Per document: tokens, characters per token, share of byte tokens, and entropy of the tokens.

    The entropy is relative to that of as many different tokens: 1 when no
    token comes twice. Documents without tokens have 0 everywhere, those of a
    single token have entropy 1.
    """
    n = np.diff(encoded.bounds)
    entropy = np.zeros(len(n))
    for k, (i, j) in enumerate(zip(encoded.bounds[:-1], encoded.bounds[1:], strict=True)):
        if j - i > 1:
            count = np.bincount(encoded.ids[i:j])
            count = count[count > 0]
            entropy[k] = 1 - (count * np.log(count)).sum() / (j - i) / np.log(j - i)
        else:
            entropy[k] = j - i
    some = np.maximum(n, 1)
    return [n, chars / some, _per_document(is_byte[encoded.ids], encoded.bounds) / some, entropy]


def _measured(path: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        is_byte = np.array([encoder.model.is_byte(k) for k in range(encoder.model.get_piece_size())])
        is_byte[encoder.model.piece_to_id("<0x0A>")] = False  # line feeds have no other piece
        for batch in batches:
            for block in blocks(batch.column("text"), ENCODED_BYTES):
                own = batch.slice(block.first, block.count)
                counts = text_counts(block)
                chars = _per_document(block.data & 0xC0 != 0x80, block.bounds)
                values = [*counts, *token_measures(encoder.encode(own.column("text")), chars, is_byte)]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("lang"), *map(pa.array, values)], ["doc_id", "lang", *_COUNTS, "n_tokens", *_MEASURES]
                )

    return measure


def _inside(measure: str) -> Column:
    low, middle, high = (F.col(f"{measure}_quartiles")[k] for k in range(3))
    spread = FENCE * F.greatest(high - low, LEAST_RANGE * middle)
    return F.col(measure).between(low - spread, high + spread)


def _bands(judged: DataFrame) -> DataFrame:
    """Quartiles to hold the documents of each ``language`` and ``size`` against.

    They are those of the nearest size with enough documents in the language,
    else in all languages together, else those of all documents.
    """
    passed = judged.where("NOT base_failed")
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_quartiles") for c in _MEASURES]
    enough = F.count("*") >= LEAST_DOCUMENTS
    sets = [[F.col("language"), F.col("size")], [F.col("size")], []]
    found = passed.groupingSets(sets, "language", "size").agg(enough.alias("enough"), F.struct(*quartiles).alias("quartiles"))
    found = stored(found.where("enough OR size IS NULL").select(F.col("language").alias("of"), F.col("size").alias("near"), "quartiles"), "bands")

    wanted = passed.select("language", "size").distinct()
    own = wanted.join(found.where("of IS NOT NULL"), F.col("language") == F.col("of"))
    options = own.union(wanted.crossJoin(F.broadcast(found.where("of IS NULL"))))
    rank = F.struct(F.col("of").isNull(), F.col("near").isNull(), F.abs(F.col("near") - F.col("size")), "near")
    return options.groupBy("language", "size").agg(F.min_by("quartiles", rank).alias("quartiles")).select("language", "size", "quartiles.*")


def quality_verdicts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Judge every document by its counts and by how a tokenizer splits it.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored. ``tokenizer`` is the path of a SentencePiece model with byte
    fallback. Returns one row per input row with the counts, the token
    measures, ``base_failed`` (fewer than 10 words, or over 20 percent of the
    words in repeated five-word windows) and ``kept``.

    The bands come from all documents that pass the base rules, per language
    and power of four of the token count; a band of few documents is judged by
    the nearest size, or by all languages. NULL languages count as one.
    NULL, empty and blank texts have no words and fail the base rules.
    """
    columns = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string"))
    measured = stored(columns.mapInArrow(_measured(tokenizer), _SCHEMA), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = measured.select(
        "*",
        failed.alias("base_failed"),
        F.coalesce("lang", F.lit("")).alias("language"),
        F.floor(F.log(4.0, F.greatest("n_tokens", F.lit(1)))).alias("size"),
    )
    usual = _inside("chars_per_token") & _inside("token_entropy") & (_inside("byte_share") | (F.col("byte_share") < 0.05))
    return judged.join(_bands(judged), ["language", "size"], "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"), "n_tokens", *_MEASURES
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents with the 32,000-piece vocabulary; see ``quality_verdicts``."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))

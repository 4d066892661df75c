"""Token counts with a cache of counts by text digest.

Copies and unchanged documents of an earlier run need no tokenizing: a text's
digest together with the tokenizer's finds its stored count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.encoders import ENCODED_BYTES, piece_encoder, tokenizer_path
from flightlake.llm.storage import stored
from flightlake.llm.text_arrays import blocks
from flightlake.session import run_dir
from flightlake.sources.tables import read_table

CONTEXT_TOKENS = 4096
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _counted(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for block in blocks(batch.column("text"), ENCODED_BYTES):
                own = batch.slice(block.first, block.count)
                n = np.diff(encoder.encode(own.column("text")).bounds)
                yield pa.RecordBatch.from_arrays([own.column("digest"), pa.array(n)], ["digest", "n_tokens"])

    return count


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file, which tells its versions apart."""
    import hashlib

    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def token_counts(documents: DataFrame, tokenizer: str, cache: str, *, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of every whole text, encoding only texts that ``cache`` does not hold.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a SentencePiece model and ``cache`` a folder
    of Parquet files that this function creates and appends to. Returns one
    row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    NULL counts as empty text, with 0 bytes and 0 tokens. Nothing else is
    normalised, as that could change a count. Concurrent runs may append the
    same digest twice; that changes no result.
    """
    spark, version = documents.sparkSession, tokenizer_digest(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    digests = stored(texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"), "digests")

    misses = texts.select("digest", "text").join(known, "digest", "left_anti").dropDuplicates(["digest"])
    counted = misses.mapInArrow(_counted(tokenizer), "digest binary, n_tokens bigint")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    spark.catalog.refreshByPath(cache)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the 32,000-piece vocabulary and a cache of this run's own."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts(documents, tokenizer_path("piece_bpe_32k.model"), run_dir(spark, "token-counts"))

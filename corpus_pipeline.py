"""Turn a raw document table into training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps, with all their columns and a key of each
row's own; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.decontamination import benchmark_leaks
from flightlake.llm.encoders import tokenizer_path
from flightlake.llm.near_dedup import near_duplicates
from flightlake.llm.packing import packed_pieces
from flightlake.llm.pii import without_personal_data
from flightlake.llm.quality import quality_verdicts
from flightlake.llm.storage import stored
from flightlake.sources.tables import read_table

#: Column with a key of each row's own, as ids can be missing or repeated, and the mark that tells it from an input
#: column of that name, which it replaces.
ROW, MARK = "corpus_row", {"key": "corpus_pipeline"}


def _keyed(docs: DataFrame) -> DataFrame:
    """Give every row a key, written once so that it stays the same, unless an earlier stage has."""
    if ROW in docs.columns and docs.schema[ROW].metadata == MARK:
        return docs
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()).withMetadata(ROW, MARK), "keyed-documents")


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row's key for an id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose keys ``rejected`` lists as ``doc_id``."""
    rejected = stored(rejected.select(F.col("doc_id").alias(ROW)).distinct(), "rejected")
    return docs.join(rejected, ROW, "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    docs = _keyed(docs)
    return _without(docs, quality_verdicts(_by_row(docs), tokenizer_path("piece_bpe_32k.model")).where("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id come last."""
    docs = _keyed(docs)
    groups = near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    groups = stored(groups.join(docs.select(ROW, F.col("doc_id").cast("bigint").alias("doc_id")), ROW), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return _without(docs, groups.join(first, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    docs = _keyed(docs)
    return _without(docs, benchmark_leaks(_by_row(docs), read_table(spark, data_dir, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and bring their lengths up to date."""
    clean = without_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences with an even mixture of sources."""
    return packed_pieces(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result to the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to token sequences for training, in five stages.

Documents of poor quality go, one document of each group of near-duplicates stays, passages that
repeat across documents are cut out, documents that contain benchmark items go, and the rest is encoded.
Each stage is written to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, contamination, quality, queries, repeats, simhash
from strata.operators.materialize import materialize
from strata.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    weights = queries.quality_weights(docs, sf_dir)
    return docs.where(quality.score(docs, F.col("text"), weights) >= queries.GOOD_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    return simhash.first_of_each(docs, "doc_id", "text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once; a null text stays null."""
    found = repeats.without_repeats(docs, "doc_id", "text", characters=True)
    text = F.when(F.col("text").isNotNull(), F.decode("unique.kept", "UTF-8"))
    kept = found.withColumn("text", text).drop("unique")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't largely consist of benchmark items."""
    return contamination.without_contaminated(docs, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (packed, four bytes each), their number, and the text that they decode to."""
    found = docs.select("doc_id", "lang", "source", bpe.encode(docs, F.col("text")).alias("e"))
    return found.select("doc_id", "lang", "source", "e.token_ids", (F.octet_length("e.token_ids") / 4).cast("long").alias("n_tokens"), F.col("e.decoded").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs

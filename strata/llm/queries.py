"""The operators applied to the tables of a source folder.

Each function takes the session and the folder and returns one row for each
document, page or vector, with digests where the operator's own output is long.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, centroids, contamination, embeddings, hard_negatives, page_text, personal_data, quality, repeats, sharding, simhash, token_records, url_filter
from strata.llm.whole_numbers import whole_numbers
from strata.sources.tables import read_table


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every text with byte-pair encoding and decode it again: token count and checksums of both."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", bpe.encode(docs, F.col("text")).alias("e"))
    return found.select("doc_id", (F.octet_length("e.token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("e.token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("e.decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_record_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to record files, read them back, and locate each in the token stream."""
    folder = token_records.new_folder(spark)
    index = token_records.write_records(read_table(spark, source_dir, "documents"), "doc_id", "text", folder)
    records = token_records.read_records(token_records.with_token_starts(index), folder)
    return records.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("token_ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), "doc_id", "text")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the words of each document that repeat thirteen words or more of a benchmark item."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination.with_hits(docs, "text", read_table(spark, source_dir, "benchmark"), "item_id", "text")
    return found.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hits.items").cast("binary"), 256).alias("items_sha256"),
                        contamination.contaminated("hits").alias("contaminated"))


#: A document with at least this quality score is kept.
GOOD_SCORE = 0.3


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, takes no part in learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_weights(docs: DataFrame, source_dir: str) -> np.ndarray:
    """Quality weights learned from the labelled documents that aren't held out."""
    labels = read_table(docs.sparkSession, source_dir, "labels").where(~held_out())
    return quality.fit(docs, labels, "doc_id", "text", "quality")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier learned from labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(docs, F.col("text"), quality_weights(docs, source_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs more than once in all documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = repeats.without_repeats(docs, "doc_id", "text")
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "unique.n_removed", "unique.n_spans",
                        F.sha2("unique.kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near-equal bytes by source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 20))  # names have no order, but equal ones stay together
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        part("source").alias("source_part"), part("lang").alias("lang_part"), F.log1p(F.length(text)).alias("length"))
    found = sharding.kd_shards(docs, "size", {c: F.col(c) for c in ("source_part", "lang_part", "length")}, ["text_crc32", "doc_id"], shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Verdicts on hosts with their subdomains, by the start of the path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge(read_table(spark, source_dir, "pages"), "page_id", "url", URL_RULES)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article text of every page."""
    found = page_text.extract(read_table(spark, source_dir, "pages"), "page_id", "url", "html")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group vectors that links of cosine 0.95 or more join; the first of each group is kept."""
    found = embeddings.near_duplicates(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_clusters(spark: SparkSession, source_dir: str, count: int = 40, size: int = 64, rounds: int = 5) -> DataFrame:
    """Deal all vectors of ``size`` components into ``count`` clusters, with how far vectors are from their centroids."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where(F.size("vector") == size)
    chance = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(chance.asc_nulls_last(), "vector").limit(count).collect()
    found, ends = centroids.cluster(vectors, "vec_id", "vector", np.array([r.vector for r in first], np.int64).reshape(-1, size), rounds)
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # one row for each cluster
    rows = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, ends[c].tolist())).encode()).hexdigest()) for c, total in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Some labels are changed first, so that not all similar vectors share theirs."""
    changed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", changed.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives.hard_negatives(rows, "vec_id", "label", "vector", F.col("vec_id") % 100 == 0)


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find personal data in every document: spans of fixed patterns, counted and as a checksum, and all spans."""
    found = personal_data.personal_data(read_table(spark, source_dir, "documents"), "doc_id", "text")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in personal_data.PATTERNED],
                        F.sha2(listed(of_kind(*personal_data.PATTERNED)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

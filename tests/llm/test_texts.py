"""Operators on texts against brute-force versions, with odd rows that the tests make up."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, contamination, quality, repeats, sharding, simhash, token_records
from strata.llm.components import connected_components
from strata.llm.suffixes import suffix_order

DOCS = "doc_id long, text string, id string, core string, bits string"


def docs(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    random.seed(5)
    words = ["the", "of", "Ünit", "naïve", "x1", "--", "über"]
    line = " ".join(random.choice(words) + str(random.randint(0, 99)) for _ in range(60))
    longest = " ".join(random.choice(words) for _ in range(20_000))
    return [None, "", "   ", "a", line, line, "Start. " + line + " End.", "é" + line, "è" + line[:150], "Nd, " * 200, longest, "one two", "A<|endoftext|> b  \n c"]


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=40) | st.text("ab", max_size=40).map(str.encode))
def test_suffix_order(text):
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.fixture(scope="module")
def encoders():
    content = bpe.tokenizer_json()
    return bpe._encoder(content), Tokenizer.from_str(content), bpe.token_bytes(json.loads(content))


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text(" \n\taes'lt.,1é漢<|", max_size=60))
def test_encoding_equals_the_tokenizers_library(encoders, text):
    ours, theirs, bytes_of = encoders
    ids = theirs.encode(text, add_special_tokens=False).ids
    packed = ours.text(text)
    assert packed == b"".join(i.to_bytes(4, "little") for i in ids)
    assert bpe.decoded(packed, bytes_of) == text


def test_encode_and_decode_on_spark(spark, odd_texts):
    df = docs(spark, odd_texts)
    found = df.select("text", bpe.encode(df, F.col("text")).alias("e")).select("text", "e.*")
    for row in found.withColumn("again", bpe.decode(df, F.col("token_ids"))).collect():
        assert row.decoded == row.again == (row.text or "")


def test_token_records_round_trip(spark, odd_texts, tmp_dir):
    df = docs(spark, odd_texts).repartition(3)
    index = token_records.write_records(df, "doc_id", "text", tmp_dir)
    rows = token_records.read_records(token_records.with_token_starts(index), tmp_dir).orderBy("doc_id").collect()
    encoder = Tokenizer.from_str(bpe.tokenizer_json())
    start = 0
    for row, text in zip(rows, odd_texts, strict=True):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, bytes(row.token_ids)) == (start, len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_damaged_record_is_refused():
    record = token_records.frame([b"payload"])[0]
    assert token_records.unframe([record]) == [b"payload"]
    with pytest.raises(ValueError):
        token_records.unframe([record[:14] + b"?" + record[15:]])


def test_repeats_against_all_windows(spark, odd_texts, monkeypatch):
    data = [(t or "").encode() for t in odd_texts]
    windows = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    expected = {}
    for key, text in enumerate(data):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        expected[key] = (bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone))
    for crowd in (repeats.CROWD, 1):  # sorted in tasks, and counted by Spark
        monkeypatch.setattr(repeats, "CROWD", crowd)
        rows = repeats.without_repeats(docs(spark, odd_texts), "doc_id", "text").collect()
        assert {r.doc_id: (bytes(r.unique.kept), r.unique.n_removed) for r in rows} == expected
        assert rows[0].core == "y"


def test_simhash_groups_against_all_pairs(spark, odd_texts):
    texts = odd_texts + [odd_texts[10] + " more", odd_texts[10] + " and more"]
    rows = simhash.near_duplicates(docs(spark, texts), "doc_id", "text").collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert bits[0] == bits[1] == bits[2] == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcd"}
    rows = [(None, "a"), (1, "b"), (1, "b"), (None, "c"), (None, "c"), (7, "c"), (1, "d")]
    df = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string")
    found = simhash.first_of_each(df, "doc_id", "text")
    assert found.columns == df.columns
    assert sorted((r.text[0], r.doc_id) for r in found.collect()) == [("a", None), ("b", 1), ("c", 7), ("d", 1)]


def test_close_fingerprints_are_not_broadcast(spark, tmp_dir):
    spark.range(1000).selectExpr("id", "xxhash64(id) AS bits").write.parquet(f"{tmp_dir}/prints")
    pairs = simhash.close_pairs(spark.read.parquet(f"{tmp_dir}/prints"))
    pairs.count()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_large_ids_in_components(spark):
    top = (1 << 63) - 1
    links = spark.createDataFrame([(top, top - 1), (top - 2, top - 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {top: top - 1, top - 1: top - 1, top - 2: top - 3, top - 3: top - 3}


def test_contamination_against_all_windows(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, item), (2, "Two words"), (3, None), (4, "..."), (None, "lone")], "item_id long, text string")
    texts = ["x " + item.upper() + " y", " ".join(item.split()[:12]), " ".join(item.split()[3:16]), "some two, words here", None, "", "lone"]
    found = contamination.with_hits(docs(spark, texts), "text", items, "item_id", "text").orderBy("doc_id").select("hits.*").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [
        (22, 20, ["1"]), (12, 0, []), (13, 13, ["1"]), (4, 2, ["2"]), (0, 0, []), (0, 0, []), (1, 1, [])]


def test_many_items_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PART_BYTES", 10)
    items = spark.createDataFrame([(i, f"item number {i}") for i in range(3)], "item_id long, text string")
    found = contamination.with_hits(docs(spark, ["item number 2 item number 0", "item"]), "text", items, "item_id", "text").orderBy("doc_id").collect()
    assert [(r.hits.n_hit, r.hits["items"]) for r in found] == [(6, ["0", "2"]), (0, [])]


def test_quality_separates_made_up_classes(spark):
    random.seed(1)
    good = [" ".join(random.choices(["river", "stone", "walks", "home"], k=30)) for _ in range(60)]
    bad = [" ".join([random.choice(["buy", "win", "click"])] * 30) for _ in range(60)]
    df = docs(spark, [t for pair in zip(good, bad, strict=True) for t in pair])
    labels = df.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality")).where("doc_id < 80")
    weights = quality.fit(df, labels, "doc_id", "text", "quality")
    held = df.where("doc_id >= 80").select("doc_id", quality.score(df, F.col("text"), weights).alias("s")).collect()
    assert all((r.s > 0.5) == (r.doc_id % 2 == 0) for r in held)
    assert (quality.fit(df, labels.limit(0), "doc_id", "text", "quality") == 0).all()


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 7).alias("hot"), (F.col("id") % 50 + 1).alias("size"))
    found = sharding.kd_shards(rows, "size", {"hot": F.col("hot"), "id": F.col("id")}, ["id"], shards=5)
    sums = found.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect()
    total = sum(r.b for r in sums)
    assert len(sums) == 5 and all(abs(r.b - total / 5) <= 100 and r.n == r.d == r.m + 1 for r in sums)
    assert sharding.kd_shards(rows.limit(0), "size", {"id": F.col("id")}, ["id"], shards=5).count() == 0


def test_shards_with_nulls_before_negative_numbers(spark):
    rows = [(i, None if i < 50 else i - 500, 1, "n", "l") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, depth int, size long, node string, leaves string")  # names that a tree has too
    found = sharding.kd_shards(df, "size", {"depth": F.col("depth")}, ["id"], shards=2)
    assert found.columns == [*df.columns, "shard", "slot"]
    assert {r.id: r.shard for r in found.collect()} == {i: int(i >= 50) for i in range(100)}


def test_empty_tables(spark, tmp_dir):
    none = docs(spark, [])
    assert simhash.near_duplicates(none, "doc_id", "text").count() == 0
    assert repeats.without_repeats(none, "doc_id", "text").count() == 0
    assert token_records.with_token_starts(token_records.write_records(none, "doc_id", "text", os.path.join(tmp_dir, "none"))).count() == 0

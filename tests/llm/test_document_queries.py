"""The queries on documents and the corpus pipeline against plain versions written from what they promise.

All texts are random words that the tests make up.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from strata.llm import queries

GOOD, BAD = range(80), range(80, 120)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, the texts by doc_id, the benchmark items by item_id, and the passage that two documents share."""
    rng = random.Random(11)
    letters = lambda part: "".join(rng.choice(part) for _ in range(rng.randint(3, 9)))
    plain, spam = [letters("abcdefghij") for _ in range(400)], [letters("qrstuvwxyz") for _ in range(60)]
    words = lambda vocabulary, n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = {i: words(plain, 80) for i in GOOD} | {i: words(spam, 80) for i in BAD}
    passage, items = words(plain, 60), {7: words(plain, 30), 8: "Zebra, quartz!", 9: None, 10: ""}
    texts |= {200: texts[1], 201: texts[2] + " end", 202: f"{words(plain, 70)} {passage} {words(plain, 70)}", 203: f"{passage} {words(plain, 90)}",
              204: items[7].upper() + " " + words(plain, 20), 205: words(plain, 50) + " zebra quartz " + words(plain, 50), 206: None, 207: "", 208: "Ü é\n\n" + "ab " * 150}
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i in GOOD), 0) for i in (*GOOD, *BAD)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, items, passage


@pytest.fixture(scope="module")
def tokens(tables):
    """Token ids of every text by the tokenizers library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in tables[1].items()}


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_encoded_documents(spark, tables, tokens):
    expected = {i: (len(ids), sha(packed(ids)), sha((tables[1][i] or "").encode())) for i, ids in tokens.items()}
    assert rows_of(queries.encoded_documents(spark, tables[0])) == expected


def test_token_record_files(spark, tables, tokens):
    expected, start = {}, 0
    for i in sorted(tokens):
        ids = [*tokens[i], 0]
        expected[i] = (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)
    assert rows_of(queries.token_record_files(spark, tables[0])) == expected


def test_simhash_groups(spark, tables):
    prints = {}
    for i, text in tables[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxh64_intdigest(" ".join(words[at:at + 3]), 42) for at in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert rows_of(queries.simhash_groups(spark, tables[0])) == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_contaminated_documents(spark, tables):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in tables[2].items():
        words = words_of(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(item))
    expected = {}
    for i, text in tables[1].items():
        words, hit, items = words_of(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    items |= names
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit) and 20 * len(hit) >= len(words))
    assert expected[204][-1] and expected[205][1:3] == (2, 1)
    assert rows_of(queries.contaminated_documents(spark, tables[0])) == expected


def test_documents_without_repeats(spark, tables):
    texts = {i: (t or "").encode() for i, t in tables[1].items()}
    times = {}
    for text in texts.values():
        for at in range(len(text) - 199):
            times[text[at:at + 200]] = times.get(text[at:at + 200], 0) + 1
    expected = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 199):
            if times[text[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", gone))
        expected[i] = (len(text), sum(gone), runs, sha(bytes(b for b, g in zip(text, gone) if not g)))
    assert rows_of(queries.documents_without_repeats(spark, tables[0])) == expected


def test_quality_scores(spark, tables):
    found = queries.quality_scores(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in found) == sorted(tables[1])
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.doc_id not in (*GOOD, *BAD) or r.predicted == int(r.doc_id in GOOD)


def test_corpus_pipeline(spark, tables, tokens):
    folder, texts, _, passage = tables
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(GOOD) <= set(found)  # clean documents stay whole, but for the one that another repeats
    assert all(found[i].text == texts[i] and found[i].token_ids == packed(tokens[i]) and found[i].n_tokens == len(tokens[i]) for i in GOOD if i != 2)
    assert not set(found) & {*BAD, 200, 204}  # poor, a copy, a benchmark item
    for i in (202, 203):  # the passage goes, the rest stays; a letter beside the passage may agree by chance
        assert passage[:100] not in found[i].text and passage[-100:] not in found[i].text
        assert 0 <= len(texts[i]) - len(passage) - len(found[i].text) <= 5
    assert len(found[205].text) == len(texts[205])

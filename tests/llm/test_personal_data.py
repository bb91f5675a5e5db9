"""Personal data in texts. All addresses, numbers, names and secrets here are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from strata.llm import personal_data, queries


def _plain(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns as plain regular expressions."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])

    def luhn(m):
        found = [int(d) for d in digits(m)][::-1]
        return sum(found[::2]) + sum(sum(divmod(2 * d, 10)) for d in found[1::2])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(m) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m)]


def test_patterns_against_plain_expressions():
    rng = random.Random(3)
    parts = ["a", "é", "@", "@", ".", ".", "-", "+", " ", "(", ")", "%", "7", "0", "255", "256", "1.2.3.4", "00012", "4111 1111 1111 1111", "b@c.de", "+49 (30) 1234567", "_", "\n", "😀"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert personal_data.patterned_and_possible(text)[0] == _plain(text), text


def test_long_texts_take_linear_time():
    for part in ("a", "1", "1.", "@a", "+1 ", "a-", "Anna ", "@", "a@b.c_"):
        personal_data.patterned_and_possible(part * 300_000)


def test_agreement_finds_the_reliable_labelers():
    rng = np.random.default_rng(4)
    truth = rng.random(5000) < 0.3
    right = np.array([0.95, 0.9, 0.55])
    votes = np.where(rng.random((5000, 3)) < right, truth[:, None] * 2 - 1, 1 - truth[:, None] * 2)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely = personal_data.agreement(["x"] * len(patterns), patterns, counts)[place.ravel()]
    assert ((likely > 0.5) == truth).mean() > 0.94


def test_spans_of_documents(spark, tmp_dir):
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    secret = [f'We set token = "{key()}" here.' for _ in range(40)]
    number = [f"The count was {rng.randint(10 ** 6, 10 ** 7)}/{i} in all." for i in range(40)]
    texts = [*secret, *number, None, "", "😀 mail me@x.example.com or call +1 (017) 555-7713", "x " * 200_000 + "10.0.0.1"]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(None, "1.1.1.1", "a", "b"), (1, secret[1], "a", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, key string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = queries.personal_spans(spark, tmp_dir).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, *_ in rows:
        spans = _plain(text or "")
        base = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert by_id[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [by_id[i][f"n_{k}"] for k in personal_data.PATTERNED] == [sum(s[0] == k for s in spans) for k in personal_data.PATTERNED]
        learned = f"secret:{text.index(chr(34)) + 1}:{text.index(chr(34)) + 41}" if i is not None and i < 40 else ""
        assert by_id[i].spans == ",".join(filter(None, (base, learned)))


def test_documents_without_any_span(spark):
    df = spark.createDataFrame([(1, "Nothing here."), (2, None)], "k long, t string")
    assert [r.spans for r in personal_data.personal_data(df, "k", "t").collect()] == [[], []]
    assert personal_data.personal_data(df.where("false"), "k", "t").count() == 0

"""Personal data in texts: fixed patterns, and spans that weak labelers agree on.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns. Names, numbers (of accounts, passports and the like)
and secrets (passwords, access tokens) don't. For these, possible spans are collected first. Simple labelers then vote on each: patterns,
word lists and rules on the words around it. No labeler is right all the time, so expectation-maximisation estimates from all votes how
far each one can be relied on, and with that how likely each span is personal. A classifier learns these probabilities from the spans'
form, surroundings and votes, and decides.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import bound_batches
from strata.llm.quality import BITS, Learner
from strata.operators.materialize import materialize

PATTERNED, LEARNED = ("email", "ip", "card", "phone"), ("name", "number", "secret")
#: Spans that the classifier learns from, at most. They are few enough for one task.
SAMPLE = 20_000
#: A span this likely to be personal is reported.
SURE = 0.5
#: Letters before and after a span that labelers see.
AROUND = 60

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CAPITALS = re.compile(r"\b[A-ZÀ-Þ][a-zß-ÿ]+(?: [A-ZÀ-Þ][a-zß-ÿ]+){1,2}\b")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}")
_NOT_DIGIT = re.compile(r"[^0-9]")

GIVEN_NAMES = frozenset("""
Ahmed Alexander Alice Ana Andrea Andreas Anna Anne Antonio Barbara Ben Carlos Carmen Charles Christian Claire Claudia Daniel David Elena Elizabeth
Emily Emma Eric Fatima Francisco Frank George Hans Hannah Helen Ivan Jack James Jan Jane Javier Jean Jennifer John Jonas Jorge Jose Joseph Juan Julia
Karen Karl Kevin Laura Lisa Louis Lucas Luis Manuel Marco Maria Marie Mark Martin Mary Michael Miguel Mohammed Nicolas Nina Olivia Paul Pedro Peter
Philippe Pierre Rachel Richard Robert Sarah Sofia Sophie Stefan Susan Thomas William
""".split())
#: Words before a span that speak for personal data of its kind.
TELLING = {
    "name": frozenset("mr mrs ms dr prof herr frau monsieur madame señor señora name contact signed dear author".split()),
    "number": frozenset("phone tel mobile fax account iban ssn passport licence license card telefon konto téléphone compte teléfono cuenta".split()),
    "secret": frozenset("token secret password passwd key apikey api_key credential auth bearer passwort".split()),
}
#: Words before a span that speak against it.
HARMLESS = frozenset("isbn issn doi version page article order invoice commit revision build figure table chapter sha hash checksum model part".split())


def emails(text: str) -> Iterator[Span]:
    """Addresses; each begins after the last one, at the first letter that can belong to it."""
    end = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        before = text[max(end, text.rfind("@", end, at) + 1):at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            end = found.end()
            yield at - local, end


def addresses(text: str) -> Iterator[Span]:
    """IP addresses: four numbers up to 255. A longer row of numbers is cut into fours from its start."""
    for found in _DOTTED.finditer(text):
        parts, start = found[0].split("."), found.start()
        for at in range(0, len(parts) - 3, 4):
            four = parts[at:at + 4]
            end = start + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            yield found.span()


def patterned_and_possible(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans that follow a fixed pattern, and spans outside them that may be personal; both by kind, then start."""
    cards, numbers = [], []
    for found in _DIGITS.finditer(text):
        digits = _NOT_DIGIT.sub("", found[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            cards.append(found.span())
        elif 7 <= len(digits) <= 19:
            numbers.append(found.span())
    certain = [(kind, *span) for kind, spans in zip(PATTERNED, (emails(text), addresses(text), cards, phones(text)), strict=True) for span in spans]
    names = [m.span() for m in _CAPITALS.finditer(text) if m[0].split(" ")[0] in GIVEN_NAMES or _word_before(text, m.start()) in TELLING["name"]]
    keys = [m.span() for m in _KEY.finditer(text) if not m[0].isdigit()]
    taken = sorted((s, e) for _, s, e in certain)
    return certain, [(kind, *span) for kind, spans in zip(LEARNED, (names, numbers, keys), strict=True) for span in _outside(spans, taken)]


def _word_before(text: str, start: int) -> str:
    words = re.findall(r"\w+", text[max(0, start - 20):start])
    return words[-1].lower() if words else ""


def _outside(spans: list[Span], taken: list[Span]) -> Iterator[Span]:
    """``spans`` that overlap none of ``taken``; both are sorted."""
    at = reached = 0
    for start, end in spans:
        while at < len(taken) and taken[at][0] < end:
            reached = max(reached, taken[at][1])
            at += 1
        if start >= reached:
            yield start, end


class Sight(NamedTuple):
    """What labelers see of a span."""

    kind: str
    span: str
    before: str
    after: str
    words: list[str]  # the last words before the span, in lower case, nearest first


def _form(s: Sight) -> int:
    """Common forms of personal numbers and of keys."""
    form = {"number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}", "secret": r"[0-9a-fA-F]{32,}|(AKIA|ghp_|sk-|xox)\S+"}.get(s.kind)
    return int(bool(form and re.fullmatch(form, s.span)))


def _wrong_form(s: Sight) -> int:
    """A number as long as a card's whose check digit is wrong, a date, one digit over and over, or words joined by hyphens."""
    digits = _NOT_DIGIT.sub("", s.span)
    harmless = {"number": len(digits) >= 13 or len(set(digits)) == 1 or bool(re.match(r"(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]", s.span)),
                "secret": bool(re.fullmatch(r"[A-Za-z]+([_-]([A-Za-z]+|[0-9]{1,4}))+", s.span))}
    return -int(harmless.get(s.kind, False))


#: Each votes 1 (personal), -1 (not personal) or 0 (can't tell).
LABELERS: tuple[Callable[[Sight], int], ...] = (
    _form,
    _wrong_form,
    lambda s: int(s.kind == "name" and s.span.split(" ")[0] in GIVEN_NAMES),
    lambda s: int(not TELLING[s.kind].isdisjoint(s.words[:2])),
    lambda s: -int(not HARMLESS.isdisjoint(s.words[:2])),
    lambda s: int(bool(re.search(r"[=:]\s*[\"']?$", s.before))),
    lambda s: -int(s.kind != "name" and bool(re.search(r"[/\\#.]$", s.before) or re.match(r"[/\\]", s.after))),
    lambda s: -int(s.kind == "number" and bool(re.search(r"[0-9][\s,;|]+$", s.before) or re.match(r"[\s,;|]+[0-9]", s.after))),
)


def sight(text: str, kind: str, start: int, end: int) -> Sight:
    before = text[max(0, start - AROUND):start]
    return Sight(kind, text[start:end], before, text[end:end + AROUND], [w.lower() for w in re.findall(r"\w+", before)[::-1]])


def features(s: Sight, votes: list[int]) -> list[int]:
    """Places of a span's features among the classifier's weights: its form, the words and signs around it, and the votes."""
    form = re.sub(r"(.)\1+", r"\1", re.sub(r"[a-zß-ÿ]", "a", re.sub(r"[A-ZÀ-Þ]", "A", re.sub(r"[0-9]", "9", s.span[:AROUND]))))
    after = re.match(r"\W*(\w*)", s.after)[1].lower()
    found = [f"form {form}", f"length {len(s.span).bit_length()}", f"next {after}", f"signs {s.before[-1:]} {s.after[:1]}", *(f"word {w}" for w in s.words[:2])]
    found += [f"vote {i} {v}" for i, v in enumerate(votes) if v]
    return [0, *sorted({crc32(f"{s.kind} {f}".encode()) % ((1 << BITS) - 1) + 1 for f in found})]


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_POSSIBLE = "array<struct<kind:string,start:int,end:int,votes:array<int>,features:array<int>>>"


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    possible = pa.struct([*span, ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))])
    kind = pa.struct([("certain", pa.list_(pa.struct(span))), ("possible", pa.list_(possible))])
    for texts in batches:
        rows = []
        for scalar in texts:
            text = scalar.as_py() or ""
            certain, others = patterned_and_possible(text)
            judged = []
            for kind_, start, end in others:
                seen = sight(text, kind_, start, end)
                votes = [vote(seen) for vote in LABELERS]
                judged.append({"kind": kind_, "start": start, "end": end, "votes": votes, "features": features(seen, votes)})
            rows.append({"certain": [dict(zip(("kind", "start", "end"), c, strict=True)) for c in certain], "possible": judged})
        yield pa.array(rows, kind)


def agreement(kinds: list[str], votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely spans are personal, for each pattern of votes (a row of ``votes``) on a kind, seen ``counts`` times.

    Expectation-maximisation: votes are taken as independent, given the truth. From the present probabilities follow each labeler's rates of
    voting for, against or not at all on personal and on other spans, and how common personal spans are among a kind; from these
    follow new probabilities. It starts from the majority of votes and from rates a little better than chance.
    """
    expected = np.array([1, 4, 4]), np.array([4, 4, 1])  # votes against, none and for, on personal and on other spans
    likely = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    kind = np.unique(kinds, return_inverse=True)[1]
    for _ in range(rounds):
        weights = counts * likely, counts * (1 - likely)
        personal, other = (np.bincount(kind, w) + 1 for w in weights)
        odds = np.log(personal / other)[kind]
        for column in votes.T:
            personal, other = (np.bincount(column + 1, w, minlength=3) + e for w, e in zip(weights, expected, strict=True))
            odds += np.log(personal / personal.sum() / (other / other.sum()))[column + 1]
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def _learned(spans: DataFrame, passes: int = 5) -> np.ndarray:
    """Weights of the classifier, learned from the votes on ``spans`` (kind, votes, features)."""
    spark = spans.sparkSession
    patterns = spans.groupBy("kind", "votes").count().orderBy("kind", "votes").toPandas()  # 3 ** len(LABELERS) rows for each kind, at most
    weights = np.zeros(1 << BITS)
    if patterns.empty:
        return weights
    likely = agreement(patterns["kind"].tolist(), np.stack(patterns["votes"]).astype(int), patterns["count"].to_numpy())
    known = spark.createDataFrame([(k, [int(x) for x in v], float(p)) for k, v, p in zip(patterns["kind"], patterns["votes"], likely, strict=True)], "kind string, votes array<int>, likely double")
    sample = spans.orderBy(F.xxhash64("features", "at"), "features").limit(SAMPLE).join(F.broadcast(known), ["kind", "votes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.array(f), p) for b in batches for f, p in zip(b["features"].to_pylist(), b["likely"].to_pylist(), strict=True)]
        learner = Learner()
        for order in range(passes):
            for row in np.random.default_rng(order).permutation(len(rows)):
                places, probability = rows[row]
                learner.learn(places, np.ones(len(places)), probability)
        found = learner.weights()
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(found[places])], ["place", "weight"])

    one_task = sample.select("features", "likely").repartition(1).sortWithinPartitions("features", "likely")
    learned = one_task.mapInArrow(learn, "place int, weight double").toPandas()
    weights[learned["place"]] = learned["weight"]
    return weights


def _decided(possible: Column, weights: np.ndarray, df: DataFrame) -> Column:
    """The spans among ``possible`` that the classifier takes for personal."""
    shared = df.sparkSession.sparkContext.broadcast(weights)  # 2**BITS numbers

    @F.arrow_udf("array<boolean>")
    def personal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        limit = np.log(SURE / (1 - SURE))
        for lists in batches:
            yield pa.array([[bool(shared.value[f].sum() > limit) for f in features_] for features_ in lists.to_pylist()], pa.list_(pa.bool_()))

    marked = F.arrays_zip(possible.alias("span"), personal(F.transform(possible, lambda s: s["features"])).alias("personal"))
    return F.transform(F.filter(marked, lambda m: m["personal"]), lambda m: F.struct(m["span"]["kind"].alias("kind"), m["span"]["start"].alias("start"), m["span"]["end"].alias("end")))


def personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Personal data in each document: its ``key`` and spans, an array of kind, start and end.

    Places count code points, and the end doesn't belong to the span. Spans are in the order of ``PATTERNED`` and ``LEARNED``, then by start.
    Spans of different kinds may overlap; learned ones never touch patterned ones. Every row is kept, also with a null or repeated key; a null or empty text has no spans.
    """
    bound_batches(docs.sparkSession)
    scan = F.arrow_udf(_scan, f"struct<certain:{_SPANS},possible:{_POSSIBLE}>")
    found = materialize(docs.select(F.col(key).alias("key"), scan(F.col(text)).alias("found")).select("key", "found.*"), "personal-data")
    spans = found.select(F.posexplode("possible").alias("at", "span")).select("at", "span.kind", "span.votes", "span.features")
    decided = _decided(F.col("possible"), _learned(spans), found)
    return found.select(F.col("key").alias(key), F.concat("certain", decided).alias("spans"))

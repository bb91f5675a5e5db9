"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that can end its
encoding. It is found among the vocabulary tokens that are suffixes of the
prefix (an automaton over the vocabulary lists them): the one that stays apart
from the last token of the shorter prefix it leaves. Following these last
tokens back from the end of the word gives the ids that merging pairs in rank
order would give, in time linear in the word's length, however long it is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack, unpack

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import PieceEncoder, bound_batches

#: How byte-level BPE cuts a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default that of the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter by which the vocabulary file writes each byte: printable
    bytes stand for themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of each token of a tokenizer file, special ones included."""
    letters = byte_letters()
    found = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
    return found | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.bytes_of = token_bytes(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        special_ids = set(self.special.values())
        self.id_of = {b: i for i, b in self.bytes_of.items() if i not in special_ids}
        self.merged: dict[tuple[int, int], int] = {}  # two neighbours -> the token they form
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(self.bytes_of, -1)  # when a token is formed; single bytes are there from the start
        vocab = spec["model"]["vocab"]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self.merged[pair], self.halves[token], self.rank[token] = token, pair, rank
        self.suffixes = ahocorasick.Automaton()
        for b, i in self.id_of.items():
            self.suffixes.add_word(b.decode("latin-1"), (i, len(b)))
        self.suffixes.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, side by side, are encoded as these two.

        Undo merges, latest first, and look at the two tokens that meet at the
        border in each state: they must not be a pair that merges before
        either of them is taken into its own token. Among equal merges the
        leftmost goes first.
        """
        a, b, before = left, right, float("inf")
        while True:
            token = self.merged.get((a, b))
            if token is not None and self.rank[token] < before:
                apart = False
                break
            if self.rank[a] < 0 and self.rank[b] < 0:
                apart = True
                break
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.halves[a][1]
            else:
                before, b = self.rank[b] + 1, self.halves[b][0]
        if len(self.apart) >= 250_000:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart

    def word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        whole = self.id_of.get(word)
        if whole is not None:
            return [whole]
        apart, stay_apart = self.apart, self.stay_apart
        last, lengths = [-1] * len(word), [0] * len(word)  # of the prefix that ends at each byte
        for end, (token, length) in self.suffixes.iter(word.decode("latin-1")):
            if last[end] < 0:
                if length <= end:
                    pair = last[end - length], token
                    if not (apart[pair] if pair in apart else stay_apart(*pair)):
                        continue
                last[end], lengths[end] = token, length
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= lengths[end]
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text; the strings of special tokens count as these tokens."""
        ids: list[int] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids += self.word(word.encode())
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _encoder(content: str) -> PieceEncoder:
    """One per worker process and tokenizer."""
    return PieceEncoder(Vocabulary(content).encode)


@lru_cache(maxsize=2)
def _token_bytes(content: str) -> dict[int, bytes]:
    return token_bytes(json.loads(content))


def decoded(ids: bytes, bytes_of: dict[int, bytes]) -> str:
    """Text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
    return b"".join(map(bytes_of.__getitem__, unpack(f"<{len(ids) // 4}I", ids))).decode("utf-8", "replace")


def encode(df: DataFrame, text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of ``text`` and the text that they decode to, as a struct of token_ids and decoded.

    Ids are packed bytes: four for each id, least significant first. ``tokenizer`` is the path of a byte-level BPE
    tokenizer file, read by the driver. No special tokens are added. A null text counts as empty and has no ids.
    Both come from one pass, so that a worker holds the vocabulary once.
    """
    bound_batches(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))  # one file, the same for any input

    @F.arrow_udf("struct<token_ids:binary,decoded:string>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, bytes_of = _encoder(content.value), _token_bytes(content.value)
        for texts in batches:
            ids = [pieces.text(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array((decoded(i, bytes_of) for i in ids), pa.string())], ["token_ids", "decoded"])

    return token_ids(text)


def decode(df: DataFrame, ids: Column, tokenizer: str | None = None) -> Column:
    """The text of packed token ids, special tokens included; null ids give an empty text."""
    bound_batches(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = _token_bytes(content.value)
        for packed in batches:
            yield pa.array((decoded(p.as_py() or b"", bytes_of) for p in packed), pa.string())

    return texts(ids)

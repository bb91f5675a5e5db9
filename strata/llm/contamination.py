"""Finding benchmark items inside training documents.

The words of all items form one generalised suffix automaton, which knows every run of words
that occurs in some item. A document's words are streamed through it once; at each
word the automaton gives the longest run that ends there and is part of an item. Where that run is at least
one window long, the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import bound_batches
from strata.operators.materialize import materialize

#: Bytes of item texts in one automaton, which every worker holds; more items take further passes.
PART_BYTES = 2 << 20
#: Lower case for A-Z, a space for all other ASCII characters but digits and letters.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, words) for name, text in items if (words := words_of(text))]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        own: dict[int, dict[int, set[str]]] = {}
        for name, words in sequences:
            size = min(window, len(words))
            for _, state, matched in self._runs(words):
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    own.setdefault(state, {}).setdefault(size, set()).update([name] if name is not None else [])
        #: By state: the windows (words, items) that its runs end with.
        self.windows: dict[int, list[tuple[int, set[str]]]] = {}
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            if found := [*self.windows.get(self.link[state], []), *own.get(state, {}).items()]:
                self.windows[state] = found

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run of ``last`` and ``word``, added if it is new."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        shorter = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each word that some item has: its place, the state and the length of the longest run that ends there."""
        state = matched = 0
        following = self.next
        for at, word in enumerate(words):
            found = following[state].get(word)
            while found is None and state:
                state = self.link[state]
                matched = self.length[state]
                found = following[state].get(word)
            if found is None:
                continue
            state, matched = found, matched + 1
            yield at, state, matched

    def hits(self, words: list[bytes], spans: list[int], items: set[str]) -> list[int]:
        """``spans`` (first word, word after the last, and so on) with those that the items' windows cover; the items are added to ``items``."""
        covered = None
        for at, state, matched in self._runs(words):
            for size, names in self.windows.get(state, ()):
                if size <= matched:
                    covered = covered or bytearray(len(words))
                    covered[at + 1 - size:at + 1] = b"\1" * size
                    items |= names
        if covered is None:
            return spans
        for first, end in zip(spans[::2], spans[1::2], strict=True):
            covered[first:end] = b"\1" * (end - first)
        padded = b"\0" + covered + b"\0"
        return [at for at in range(len(words) + 1) if padded[at] != padded[at + 1]]


#: The automaton that this worker built last, by the name of its part.
_built: dict[str, ItemAutomaton] = {}


def _automaton(name: str, part: Broadcast, window: int) -> ItemAutomaton:
    """The automaton of a part of the items, built once by each worker."""
    if name not in _built:
        _built.clear()
        _built[name] = ItemAutomaton(part.value, window)
    return _built[name]


def _parts(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    part, size = [], 0
    for row in items.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        part.append(tuple(row))
        size += len((row[1] or "").encode())
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    yield part


def with_hits(docs: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str, window: int = 13,
              into: str = "hits") -> DataFrame:
    """Add ``into``: n_words, n_hit, spans (the first word of each hit run and the word after its last, in turn) and
    items (ids as strings, sorted) for each document.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window, one without words none.
    Null texts have no words. An item without an id hits words but isn't listed. No items give no hits.
    The items are worked off in parts of bounded size, so they may be many.
    """
    bound_batches(docs.sparkSession)
    kind = "n_words long, n_hit long, spans array<int>, items array<string>"

    def scan(part: list[tuple[str | None, str | None]], before: Column | None) -> Column:
        # PART_BYTES of text and one item more at most; automata are many times larger, so workers build their own.
        name, shared = uuid4().hex, docs.sparkSession.sparkContext.broadcast(part)

        @F.arrow_udf(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")
        def hits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            automaton = _automaton(name, shared, window)
            for texts, earlier in batches:
                rows = []
                for value, known in zip(texts, earlier.to_pylist(), strict=True):
                    words, found = words_of(value.as_py()), set(known["items"] if known else ())
                    spans = automaton.hits(words, known["spans"] if known else [], found)
                    rows.append({"n_words": len(words), "n_hit": sum(spans[1::2]) - sum(spans[::2]), "spans": spans, "items": sorted(found)})
                yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

        return hits(F.col(text), F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>") if before is None else before)

    known = None
    for part in _parts(items, item_key, item_text):
        if known is not None:
            docs = materialize(docs, "scanned-documents")
        docs = docs.withColumn(into, scan(part, known))
        known = F.col(into)
    return docs


def contaminated(hits: str = "hits", share: int = 20) -> Column:
    """Whether at least one in ``share`` of a document's words is hit."""
    return (F.col(f"{hits}.n_hit") > 0) & (F.col(f"{hits}.n_hit") * share >= F.col(f"{hits}.n_words"))


def without_contaminated(docs: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str, window: int = 13, share: int = 20) -> DataFrame:
    """``docs`` without the contaminated ones; the others stay as they are."""
    return with_hits(docs, text, items, item_key, item_text, window, "_strata_hits").where(~contaminated("_strata_hits", share)).drop("_strata_hits")

"""Encoding whole texts piece by piece, with the pieces' token ids remembered.

Byte-level BPE never merges across a space that stands between two non-space
characters: the space always starts the next word. A text can therefore be cut
there, and since most words come back, a table of known pieces does nearly all
the work. Token ids are kept packed, four bytes each, least significant first.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

#: Bytes of text sent to a Python worker at once; a longer text travels alone.
BATCH_BYTES = 4 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches be cut by size as well as by rows, so that a run of
    very long texts doesn't fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class _DependsOnNeighbours(Exception):
    """A piece is empty or starts with white space, so more than one space separates two words."""


class PieceEncoder(dict):
    """Packed ids of pieces that follow a space, filled in as they are met.

    ``encode`` turns a string into packed ids. The table is emptied when it
    holds ``most`` pieces, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = 250_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _DependsOnNeighbours
        if len(self) >= self.most:
            self.clear()
        ids = self.encode(" " + piece)
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        try:
            first, *rest = text.split(" ")
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except _DependsOnNeighbours:
            first, *rest = _BETWEEN_WORDS.split(text)
            return self.encode(first) + b"".join(map(self.__getitem__, rest))

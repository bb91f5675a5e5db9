"""Token sequences in length-delimited binary record files.

A record is framed as in TFRecord files: the payload's length (eight bytes), a
masked CRC-32C of that length, the payload, and a masked CRC-32C of the
payload; numbers are little-endian. The payload is a document's token ids, two bytes
each where the vocabulary allows it, else four. A separate index (Parquet) says where each document's record
stands, so that records can be read in any order.

Every task writes a file with a name of its own, and only the index, which
Spark commits, makes a file count: what a lost or repeated task leaves behind
is never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from struct import pack, unpack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bpe import byte_letters, tokenizer_json
from strata.llm.chunks import PieceEncoder, bound_batches
from strata.session import scratch_dir

_BLOCK = 64  # bytes whose checksum is taken in one go
_MASK = 0xA282EAD8
#: A space and Latin letters, which byte-level BPE always takes for one word.
_WORD_OF_LETTERS = re.compile(" [A-Za-zÀ-ÖØ-öø-ɏ]+")


def _after_word(crc: np.ndarray) -> np.ndarray:
    """What CRC-32C states (reflected polynomial 0x82F63B78) become after four zero bytes."""
    for _ in range(32):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0x82F63B78), crc >> 1)
    return crc


def _after_zeros(table: tuple[np.ndarray, np.ndarray], crc: np.ndarray) -> np.ndarray:
    """What states become after the zeros that ``table`` stands for: the halves of a state add up."""
    return table[0][crc & 0xFFFF] ^ table[1][crc >> 16]


_HALVES = np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32) << 16
_WORD = _after_word(_HALVES[0]), _after_word(_HALVES[1])
#: Four bytes that lead to the state in which a checksum starts.
_START = (lambda low, high: int(low | high << 16).to_bytes(4, "little"))(*(int(i[0]) for i in np.intersect1d(_WORD[0], ~_WORD[1], return_indices=True)[1:]))


@lru_cache(maxsize=40)
def _zeros(power: int) -> tuple[np.ndarray, np.ndarray]:
    """Table for ``_BLOCK`` times 2**power zero bytes."""
    if power:
        half = _zeros(power - 1)
        return _after_zeros(half, half[0]), _after_zeros(half, half[1])
    table = _WORD
    for _ in range(_BLOCK // 4 - 1):
        table = _after_zeros(_WORD, table[0]), _after_zeros(_WORD, table[1])
    return table


def masked_crc32c(parts: list[bytes]) -> list[int]:
    """The checksums that record files store, of several byte strings.

    Each string is filled up to whole blocks with zeros in front, which change nothing. All blocks are
    worked on side by side; a block's checksum is then carried over the blocks behind it, and those
    of a string are combined by exclusive or.
    """
    counts = np.array([(len(p) + 3) // _BLOCK + 1 for p in parts])
    ends = np.cumsum(counts)
    filled = b"".join((_START + p).rjust(n * _BLOCK, b"\0") for p, n in zip(parts, counts.tolist(), strict=True))
    crc = np.zeros(ends[-1], np.uint32)
    for column in np.ascontiguousarray(np.frombuffer(filled, "<u4").reshape(-1, _BLOCK // 4).T):
        crc = _after_zeros(_WORD, crc ^ column)
    behind = np.repeat(ends, counts) - 1 - np.arange(ends[-1])
    for power in range(int(behind.max()).bit_length()):
        there = (behind >> power & 1).astype(bool)
        crc[there] = _after_zeros(_zeros(power), crc[there])
    value = ~np.bitwise_xor.reduceat(crc, ends - counts)
    return (((value >> 15) | (value << 17)) + np.uint32(_MASK)).tolist()


def frame(payloads: list[bytes]) -> list[bytes]:
    """One record for each payload."""
    lengths = [pack("<Q", len(p)) for p in payloads]
    return [b"".join((n, pack("<I", n_check), p, pack("<I", p_check))) for n, n_check, p, p_check
            in zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads), strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The payloads of records; damage raises ValueError."""
    payloads = [r[12:-4] for r in records]
    if any(len(r) < 16 or unpack("<Q", r[:8])[0] != len(p) for r, p in zip(records, payloads, strict=True)):
        raise ValueError("a record's length is damaged")
    stored = [unpack("<I", r[8:12]) + unpack("<I", r[-4:]) for r in records]
    if stored != list(zip(masked_crc32c([r[:8] for r in records]), masked_crc32c(payloads), strict=True)):
        raise ValueError("a record's content is damaged")
    return payloads


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=2)
def _pieces(content: str, end_id: int) -> tuple[PieceEncoder, str]:
    """Encoder to packed ids, and the format of an id."""
    tokenizer = Tokenizer.from_str(content)
    kind = "H" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "I"
    tokenizer.no_padding()
    tokenizer.no_truncation()

    spec, merge = json.loads(content), tokenizer.model.tokenize
    letter_of = {byte: letter for letter, byte in byte_letters().items()}
    # Such words need no cutting, only merging, unless the text is changed first or holds tokens of its own.
    quick = not spec.get("normalizer") and not any(t["content"].strip().isalpha() for t in spec["added_tokens"])

    def ids(text: str) -> bytes:
        if quick and _WORD_OF_LETTERS.fullmatch(text):
            found = [t.id for t in merge(text.encode().decode("latin-1").translate(letter_of))]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(found)}{kind}", *found)

    return PieceEncoder(ids, most=1_000_000), kind


def write_records(df: DataFrame, key: str, text: str, folder: str, end_id: int = 0,
                  tokenizer: str | None = None) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document and write record files in
    ascending order of ``key``; return the index.

    ``folder`` must be shared by all executors. Its ``data`` holds the record files
    and its ``index`` the returned table: key, file, position and size of
    the record in bytes, and n_tokens. File names sort as the keys do. A null text counts as empty
    (its record holds the end id alone), a null key comes first, and rows with equal keys keep a
    record each. An empty table gives an empty index.
    """
    spark = df.sparkSession
    bound_batches(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    data = f"{folder}/data"
    schema = pa.schema([("key", pa.int64()), ("file", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        (pieces, kind), out, at = _pieces(content.value, end_id), None, 0
        end = pack(f"<{kind}", end_id)
        store, path = _open_folder(data)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tfrecord"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            rows = []
            records = frame([pieces.text(t.as_py() or "") + end for t in batch["text"]])
            for k, record in zip(batch["key"].to_pylist(), records, strict=True):
                out.write(record)
                rows.append((k, name, at, len(record), (len(record) - 16) // len(end)))
                at += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        if out is not None:
            out.close()

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    index = ordered.mapInArrow(write, "key long, file string, position long, size long, n_tokens long")
    index.withColumnRenamed("key", key).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, into: str = "token_ids") -> DataFrame:
    """The rows of ``index`` with their token ids as packed bytes (four each), read from the record files.

    ``index`` may be any selection of the written index in any order; checksums are verified.
    """
    data = f"{folder}/data"

    @F.arrow_udf("binary")
    def payload(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        store, path = _open_folder(data)
        current, source = None, None
        for files, positions, sizes, tokens in batches:
            found = []
            for name, at, size in zip(files.to_pylist(), positions.to_pylist(), sizes.to_pylist(), strict=True):
                if name != current:
                    current, source = name, store.open_input_file(f"{path}/{name}")
                source.seek(at)
                found.append(source.read(size))
            ids = [np.frombuffer(p, f"<u{len(p) // n}").astype("<u4").tobytes() for p, n in zip(unframe(found) if found else [], tokens.to_pylist(), strict=True)]
            yield pa.array(ids, pa.binary())

    return index.withColumn(into, payload("file", "position", "size", "n_tokens"))


def token_starts(index: DataFrame) -> Column:
    """For each indexed document, the tokens of all documents before it in the same file."""
    from pyspark.sql import Window

    before = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n_tokens").over(before), F.lit(0))


def with_token_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all documents before this one, over all files.

    The running sum over files works on one row for each file, which one task and a broadcast can hold.
    """
    from pyspark.sql import Window

    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_offset"))
    return (index.withColumn("_within", token_starts(index)).join(F.broadcast(offsets), "file")
            .withColumn("start", F.col("_offset") + F.col("_within")).drop("_offset", "_within"))


def new_folder(spark: SparkSession) -> str:
    """A new shared folder for one set of record files."""
    return scratch_dir(spark, "token-records")

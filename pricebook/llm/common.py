"""Shared pieces: table reading, staged tables, and words of a whole Arrow batch as arrays.

The word arrays let the text operators work on every byte of a text with a few
NumPy passes instead of a Python step per word. Texts are taken in pieces of a
megabyte or so, so memory depends on the piece size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import pricebook
from pricebook.session import new_run_dir, ship_package

#: Separators of plain words: space, and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Text bytes and texts taken at once by the array code.
PIECE_BYTES, PIECE_TEXTS = 1 << 20, 4096


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of a folder; any file system that Spark reads will do."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def on_workers(spark: SparkSession) -> None:
    """Let the Python workers import this library."""
    ship_package(spark, pricebook)


#: Folders that staged tables were written to in this process.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    The rows survive lost executors, are computed once, and have a known size,
    from which Spark chooses how to join them.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _STAGED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete staged tables that everything reading them has been staged after."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def fold_of(column: str, folds: int) -> Column:
    """Fold number of an id: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, rows: int, value: int | None = None) -> DataFrame:
    """(doc_id, label) of at most ``rows`` labelled documents, in hash order.

    A bounded table for broadcasting to the documents, so that only sampled texts move.
    """
    chosen = F.col(label).isin(0, 1) if value is None else F.col(label) == value
    known = labels.where(chosen & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    return F.broadcast(known.orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id", label).limit(rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text array and its offsets; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """A text array cut into runs of whole texts with about ``size`` bytes each."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        stop = min(stop, start + PIECE_TEXTS)
        yield texts.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


#: A fixed 64-bit value for each byte, for word hashes.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class ByteClass:
    """Which bytes belong to words, and what each byte counts as."""

    in_word: np.ndarray
    values: np.ndarray


def byte_class(separators: bytes, lower: bool = False) -> ByteClass:
    """Words are the longest runs without ``separators``; ``lower`` folds A-Z."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
        in_word[65:91] = in_word[97:123]
    return ByteClass(in_word, values)


PLAIN = byte_class(b" \t\n\x0b\x0c\r")


@dataclass(frozen=True)
class Words:
    """All words of a run of texts: 64-bit hashes, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words_of(texts: pa.Array, kind: ByteClass = PLAIN) -> Words:
    """Split texts into words and hash each word."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = kind.in_word[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[filled[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    power, inverse = _powers(1 << max(20, (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(kind.values[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def runs_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the place of each run's first word."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + words.hashes[k : k + n] + np.uint64(k + 1))
    text = words.text_of
    first = np.flatnonzero(text[:n] == text[width - 1 :])
    return total[first], first

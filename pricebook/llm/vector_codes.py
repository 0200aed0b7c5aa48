"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of all entries,
nearest first. A vector starts at some entry and walks its list; when an entry on it is
nearer to the vector, the walk goes on in that entry's list. It ends at the first
entry farther from the current one than twice the vector's own distance, as no later
one can be nearer to the vector. Entries met before are marked and not measured again.

Components are whole numbers, so sums do not depend on their order and reruns agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import on_workers, read, staged
from pricebook.llm.vectors import matrix, usable

ENTRIES, PARTS, ROUNDS, SCALE = 256, 4, 4, 1024
#: Whole components end here, which keeps squared distances exact in doubles.
LIMIT = 1 << 20
#: Entries of a list looked at in one step, and vectors searched at once.
STRIDE, VECTORS = 16, 2048


def whole_parts(vectors: np.ndarray, parts: int = PARTS, scale: int = SCALE) -> np.ndarray:
    """Vectors as whole numbers floor(scale * x), cut into consecutive parts: (part, vector, component).

    Lengths that ``parts`` does not divide are filled up with zeros.
    """
    whole = np.clip(np.floor(vectors * scale), -LIMIT, LIMIT)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


class Codebook:
    """Entries for one part, each with the list of all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.gaps = np.stack([((entries - e) ** 2).sum(1) for e in entries]) if len(entries) else np.empty((0, 0))
        self.lists = np.argsort(self.gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(self.gaps, self.lists, 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry, the lower one of equals, and the squared distance."""
        found = [self._nearest(x[k : k + VECTORS]) for k in range(0, len(x), VECTORS)]
        if not found:
            return np.empty(0, np.int64), np.empty(0)
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def _nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        at = np.zeros(len(x), np.int64)
        least = ((x - self.entries[0]) ** 2).sum(1)
        marked = np.zeros((len(x), size), bool)
        marked[:, 0] = True
        place, live = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(live):
            columns = place[live, None] + np.arange(STRIDE)
            inside = columns < size
            columns = np.minimum(columns, size - 1)
            here = at[live, None]
            entry = self.lists[here, columns]
            # twice the distance is four times its square
            inside &= self.gaps[here, columns] <= 4 * least[live, None]
            row, column = np.nonzero(inside & ~marked[live[:, None], entry])
            new = entry[row, column]
            marked[live[row], new] = True
            distance = np.full(entry.shape, np.inf)
            distance[row, column] = ((x[live[row]] - self.entries[new]) ** 2).sum(1)
            nearest = distance.min(1)
            number = np.where(distance == nearest[:, None], entry, size).min(1)
            better = (nearest < least[live]) | ((nearest == least[live]) & (number < at[live]))
            moved = live[better]
            at[moved], least[moved], place[moved] = number[better], nearest[better], 0
            on = ~better & inside[:, -1]
            place[live[on]] += STRIDE
            live = live[better | on]
        return at, least


@dataclass(frozen=True)
class Codebooks:
    """One codebook for each part."""

    books: tuple[Codebook, ...]

    def numbers(self) -> list[int]:
        """All components by part, entry and place."""
        return [int(x) for book in self.books for x in book.entries.ravel()]


def _sums(rows: DataFrame, books: Codebooks) -> list:
    """(place, n, total): how many parts each component of an entry is the nearest for, and their sum."""
    size, width = books.books[0].entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(books.books), size), np.int64)
        total = np.zeros((len(books.books), size, width), np.int64)
        for batch in batches:
            for part, x in enumerate(whole_parts(matrix(batch["embedding"]), len(books.books)) if batch.num_rows else ()):
                entry, _ = books.books[part].nearest(x)
                count[part] += np.bincount(entry, minlength=size)
                np.add.at(total[part], entry, x.astype(np.int64))
        n = np.repeat(count.ravel(), width)
        used = np.flatnonzero(n)
        yield pa.record_batch({"place": used, "n": n[used], "total": total.ravel()[used]})

    sums = rows.select("embedding").mapInArrow(summed, "place long, n long, total long")
    return sums.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()


def fit(rows: DataFrame, entries: int = ENTRIES, parts: int = PARTS, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``rows`` (vec_id, embedding), all usable.

    They start as the parts of the smallest vec_ids. In each round every entry becomes
    the mean of the parts it is nearest to, rounded down; an entry without any stays.
    Only sums, one for each component of an entry, reach the driver.
    """
    first = rows.orderBy("vec_id").limit(entries).select("embedding").toArrow()
    if not first.num_rows:
        return Codebooks(())
    books = Codebooks(tuple(Codebook(x) for x in whole_parts(matrix(first["embedding"]), parts)))
    for _ in range(rounds):
        entries_now = np.stack([b.entries for b in books.books])
        flat = entries_now.reshape(-1)
        for row in _sums(rows, books):
            flat[row.place] = row.total // row.n
        books = Codebooks(tuple(Codebook(x) for x in flat.reshape(entries_now.shape)))
    return books


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` (vec_id, label, embedding), all usable, with ``codes``, an array of entry numbers, and ``error``."""

    @F.arrow_udf("codes array<int>, error long")
    def coded(lists: pa.Array) -> pa.Array:
        n, parts = len(lists), max(len(books.books), 1)
        codes, error = np.zeros((n, parts), np.int32), np.zeros(n)
        for part, x in enumerate(whole_parts(matrix(lists), parts) if n else ()):
            codes[:, part], distance = books.books[part].nearest(x)
            error += distance
        ends = np.arange(n + 1, dtype=np.int32) * parts
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, codes.ravel()), pa.array(error.astype(np.int64))], names=["codes", "error"])

    return rows.withColumn("_coded", coded("embedding")).select("vec_id", "label", "embedding", "_coded.codes", "_coded.error")


def compress(vectors: DataFrame, entries: int = ENTRIES, parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of every usable vector of ``vectors`` (vec_id, label, embedding), and the codebooks.

    Vectors that are null or not finite have no code; repeated rows count once, as
    :func:`~pricebook.llm.vectors.usable` says. With fewer vectors than entries there are fewer entries.
    """
    on_workers(vectors.sparkSession)
    rows = staged(usable(vectors), "vectors")
    books = fit(rows, entries, parts, rounds)
    return encode(rows, books), books


def embedding_codes(spark, tables_dir: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, with its label's total error and a digest of the codebooks."""
    coded, books = compress(read(spark, tables_dir, "embeddings"))
    coded = staged(coded.drop("embedding"), "codes")
    label = F.struct("label")  # never null itself, so null labels meet
    totals = coded.groupBy(label.alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.numbers())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label.label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

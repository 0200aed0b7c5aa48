"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words, or one shorter window if it has
fewer. A document can hold a window only if it holds all its shingles (runs of
three words), so it is enough to look for one of them: the rarest in the corpus.
Document shingles that match such a prefix give candidate places. A place must
leave room for the whole window at the prefix's position, and then all words are
compared. The share of a document's words inside matched windows decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import Words, byte_class, on_workers, pieces, read, runs_of, staged, words_of

WINDOW, SHINGLE = 13, 3
#: A document is contaminated from one hit word in this many.
SHARE = 20
#: Benchmark characters joined in one pass over the documents; a larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000

#: Words are runs of digits, letters and everything outside ASCII; A-Z count as a-z.
_KIND = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)
_FILTER_BITS = 22


def _filter(hashes: np.ndarray) -> np.ndarray:
    """A table that says at once of most hashes that they are not among ``hashes``."""
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return table


def _among(found: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.flatnonzero(table[found >> np.uint64(64 - _FILTER_BITS)])


@dataclass(frozen=True)
class Windows:
    """Windows of benchmark items: place of the first word, length, and item."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: np.ndarray


@dataclass(frozen=True)
class Prefixes:
    """For shingles of one width: the windows that have each as their rarest, sorted by shingle."""

    width: int
    shingle: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def windows_of(names: list[str], texts: pa.Array) -> Windows:
    """All windows of the items; an item without words has none."""
    words = words_of(texts, _KIND)
    counts = words.counts
    many = np.where(counts == 0, 0, np.maximum(counts - WINDOW + 1, 1))
    item = np.repeat(np.arange(len(counts)), many)
    step = np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many)
    return Windows(words.hashes, words.bounds[item] + step, np.minimum(counts[item], WINDOW), item, np.array(names, object))


def _shingles(windows: Windows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle of the windows that take this width: window, offset and hash."""
    mine = np.flatnonzero((windows.length >= SHINGLE) == (width == SHINGLE))
    many = windows.length[mine] - width + 1
    window = np.repeat(mine, many)
    offset = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
    hashes, first = runs_of(Words(windows.words, np.array([0, len(windows.words)])), width)
    return window, offset, hashes[windows.start[window] + offset] if len(first) else np.empty(0, np.uint64)


def _frequencies(docs: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the given distinct shingles occurs in all documents."""
    filters = {w: _filter(s) for w, s in shingles.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {w: np.zeros(len(s), np.int64) for w, s in shingles.items()}
        for batch in batches:
            for texts in pieces(batch.column(0)):
                words = words_of(texts, _KIND)
                for w, known in shingles.items():
                    if len(known):
                        got = runs_of(words, w)[0]
                        got = got[_among(got, filters[w])]
                        at = np.minimum(np.searchsorted(known, got), len(known) - 1)
                        sums[w] += np.bincount(at[known[at] == got], minlength=len(known))
        for w, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), w)), pa.array(at), pa.array(n[at])],
                                             names=["width", "at", "n"])

    rows = docs.select("text").mapInArrow(run, "width long, at long, n long")
    got = rows.groupBy("width", "at").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    width, at, n = (np.array(got[c], np.int64) for c in ("width", "at", "n"))
    return {w: np.bincount(at[width == w], n[width == w], len(s)) for w, s in shingles.items()}


def prefixes_of(windows: Windows, docs: DataFrame) -> list[Prefixes]:
    """The rarest shingle of each window, by its count over all documents."""
    parts = {w: _shingles(windows, w) for w in (SHINGLE, 1)}
    distinct = {w: np.unique(hashes) for w, (_, _, hashes) in parts.items()}
    counts = _frequencies(docs, distinct)
    out = []
    for width, (window, offset, hashes) in parts.items():
        if not len(window):
            continue
        order = np.lexsort((offset, hashes, counts[width][np.searchsorted(distinct[width], hashes)], window))
        rarest = order[np.concatenate([[True], np.diff(window[order]) > 0])]
        rarest = rarest[np.argsort(hashes[rarest], kind="stable")]
        out.append(Prefixes(width, hashes[rarest], window[rarest], offset[rarest]))
    return out


def _matches(words: Words, windows: Windows, prefixes: Prefixes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur, and the place of their first word."""
    got, place = runs_of(words, prefixes.width)
    maybe = _among(got, table)
    got, place = got[maybe], place[maybe]
    low = np.searchsorted(prefixes.shingle, got, "left")
    many = np.searchsorted(prefixes.shingle, got, "right") - low
    at = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    window, text = prefixes.window[at], np.repeat(words.text_of[place], many)
    start = np.repeat(place, many) - prefixes.offset[at]
    fits = (start >= words.bounds[text]) & (start + windows.length[window] <= words.bounds[text + 1])
    window, start = window[fits], start[fits]
    for k in range(WINDOW):
        length = windows.length[window]
        same = (k >= length) | (words.hashes[start + np.minimum(k, length - 1)]
                                == windows.words[windows.start[window] + np.minimum(k, length - 1)])
        window, start = window[same], start[same]
    return window, start


def _spans(texts: pa.Array, windows: Windows, parts: list[tuple[Prefixes, np.ndarray]]) -> list[tuple]:
    """For each text: number of words, hit places (from, to), and names of the items with an occurring window."""
    words = words_of(texts, _KIND)
    found = [_matches(words, windows, p, table) for p, table in parts]
    rows = [(int(n), [], []) for n in words.counts]
    if not sum(len(w) for w, _ in found):
        return rows
    window, start = (np.concatenate(x) for x in zip(*found, strict=True))
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + windows.length[window], -1)
    text_of = words.text_of
    hit = np.cumsum(depth[:-1]) > 0
    edge = np.diff(text_of, prepend=-1) != 0
    begins = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & np.concatenate([edge[1:] | ~hit[1:], [True]])) + 1
    for text, a, b in zip(text_of[begins].tolist(), begins, ends, strict=True):
        rows[text][1].append({"from": int(a - words.bounds[text]), "to": int(b - words.bounds[text])})
    pairs = np.unique(np.stack([text_of[start], windows.item[window]]), axis=1)
    for text, item in pairs.T.tolist():
        rows[text][2].append(windows.names[item])
    return rows


def mark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (sorted ids of items found) and ``contaminated``.

    ``benchmark`` has (item_id, text). Columns of these names are replaced. Null and
    empty texts have no words; items without words are never found, and a null
    item id reads as the text ``null``. All documents and items take part.
    """
    on_workers(docs.sparkSession)
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(size) // BLOCK_CHARS + 1
    added = ["n_words", "n_hit", "items", "contaminated"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    hits = F.array().cast("array<struct<from:int,to:int>>")
    marked = docs.select(*own, F.lit(0).cast("long").alias("n_words"), hits.alias("_hits"), F.array().cast("array<string>").alias("items"))
    for k in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        rows = part.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").toArrow()
        windows = windows_of(rows["item"].to_pylist(), rows["text"].combine_chunks())
        found = _finder(windows, prefixes_of(windows, docs))("text")
        marked = marked.withColumn("_found", found).select(
            *own, F.col("_found.n_words").alias("n_words"), F.concat("_hits", "_found.hits").alias("_hits"),
            F.array_union("items", "_found.items").alias("items"))
        if k + 1 < blocks:
            marked = staged(marked, f"marked-{k}")
    places = F.flatten(F.transform("_hits", lambda s: F.sequence(s["from"], s["to"] - 1)))
    n_hit = F.size(F.array_distinct(places)).cast("long")
    return marked.withColumn("n_hit", n_hit).select(
        *own, "n_words", "n_hit", F.array_sort("items").alias("items"),
        ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def _finder(windows: Windows, prefixes: list[Prefixes]):
    """A column function: words, hits and items of a text."""

    @F.arrow_udf("n_words long, hits array<struct<from int, to int>>, items array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = [(p, _filter(p.shingle)) for p in prefixes]
        span = pa.struct([("from", pa.int32()), ("to", pa.int32())])
        kinds = [pa.int64(), pa.list_(span), pa.list_(pa.string())]
        for texts in batches:
            rows = [row for piece in pieces(texts) for row in _spans(piece, windows, parts)]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["n_words", "hits", "items"])

    return find


def contamination(spark, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark(docs, read(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")

"""Rule statistics of a text, and an isolation forest that finds odd documents by them.

Each text yields a few counts (words, symbols, repeated lines and word runs). Two
plain rules fail a text at once. For the rest, an isolation forest grown on good
labelled documents measures how few random splits set a document's statistics
apart; documents apart from the good ones by more than a threshold are dropped.
The threshold comes from the labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import WORD, discard, on_workers, read, staged

#: Trees of the forest, and the documents each of them has at least, if need be by sharing.
TREES, SAMPLE = 200, 256
#: No tree splits further down than this; what is left together counts by its number.
DEEPEST = 10
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD = re.compile(WORD)
_SYMBOL = re.compile(r"[#*$%&|<>]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; null counts as empty.

    A repeated word lies in a run of three words that occurs at least twice in
    the text. A repeated line holds a word and equals an earlier line.
    """
    text = text or ""
    words = _WORD.findall(text)
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(runs)
    repeated, covered = 0, 0
    if len(times) < len(runs):
        for i, run in enumerate(runs):
            if times[run] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(str.isupper, words)),
        len(set(words)),
    )


def _features(counts: np.ndarray) -> np.ndarray:
    """Ratios that compare texts of any length."""
    words, chars, symbols, lines, repeated, capitals, distinct = np.asarray(counts, float).T
    n = np.maximum(words, 1)
    return np.stack([chars / n, symbols / n, np.log1p(lines), repeated / n, capitals / n,
                     np.log(np.maximum(distinct, 1)) / np.log(n + 1)], axis=1)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: split dimension (-1 at a leaf), split value, left child, and path length at leaves."""

    dimension: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    sample: int
    threshold: float = 1.0

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: the shorter the mean path, the higher."""
        total = np.zeros(len(points))
        rows = np.arange(len(points))
        for tree in range(len(self.dimension)):
            at = np.zeros(len(points), np.int64)
            while True:
                d = self.dimension[tree][at]
                if (d < 0).all():
                    break
                right = points[rows, np.maximum(d, 0)] > self.value[tree][at]
                at = np.where(d < 0, at, self.child[tree][at] + right)
            total += self.depth[tree][at]
        return 2.0 ** (-total / max(len(self.dimension), 1) / _mean_path(self.sample))


def _mean_path(n: int) -> float:
    """Mean depth at which a random tree over ``n`` points isolates one."""
    return 1.0 if n <= 2 else 2 * (log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_tree(points: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Random splits of ``points``, as one row of each array of a :class:`Forest`.

    A split value may lie a little outside the range of the points, so a statistic that
    is constant among them still sets apart documents that differ in it.
    """
    draw = np.random.default_rng(seed)
    margin = 0.1 * (points.max(0) - points.min(0)) + 0.02
    deepest = min(max(int(np.ceil(np.log2(max(len(points), 2)))), 1) + 2, DEEPEST)
    nodes = 2 ** (deepest + 1)
    dimension, value = np.full(nodes, -1), np.zeros(nodes)
    child, depth = np.zeros(nodes, int), np.zeros(nodes)
    todo, free = [(0, 0, points)], 1
    while todo:
        node, level, rows = todo.pop()
        if level == deepest or len(rows) <= 1:
            depth[node] = level + (_mean_path(len(rows)) if len(rows) > 1 else 0)
            continue
        d = draw.integers(points.shape[1])
        cut = draw.uniform(rows[:, d].min() - margin[d], rows[:, d].max() + margin[d])
        dimension[node], value[node], child[node] = d, cut, free
        right = rows[:, d] > cut
        todo += [(free, level + 1, rows[~right]), (free + 1, level + 1, rows[right])]
        free += 2
    return dimension[:free], value[:free], child[:free], depth[:free]


def _points(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(len(features), -1)


def _grown(key: tuple, rows: pa.Table) -> pa.Table:
    """The tree of one group of documents."""
    points = _points(rows["features"])
    tree = grow_tree(points[np.lexsort(points.T)], key[0].as_py())
    return pa.table({"tree": [key[0].as_py()]} | {n: pa.array([a], t) for (n, t), a in zip(_TREE.items(), tree, strict=True)})


_TREE = {"dimension": pa.list_(pa.int64()), "value": pa.list_(pa.float64()), "child": pa.list_(pa.int64()), "depth": pa.list_(pa.float64())}


def grow_forest(good: DataFrame) -> Forest | None:
    """A forest over all rows of ``good`` (doc_id, features), each tree grown where its documents are.

    Every document takes part in at least one tree, and in more while the trees
    would have fewer than SAMPLE documents each. None without rows.
    """
    rows = good.count()
    if not rows:
        return None
    turns = min(TREES, -(-SAMPLE * TREES // rows))
    first = F.pmod(F.xxhash64("doc_id", "features"), F.lit(TREES))
    dealt = good.select("features", first.alias("first"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    dealt = dealt.select("features", ((F.col("first") + F.col("turn")) % TREES).alias("tree"))
    trees = dealt.groupBy("tree").applyInArrow(
        _grown, "tree long, dimension array<long>, value array<double>, child array<long>, depth array<double>").collect()
    trees.sort(key=lambda t: t.tree)
    nodes = max(len(t.dimension) for t in trees)
    arrays = [np.array([t[n] + [0] * (nodes - len(t[n])) for t in trees]) for n in _TREE]
    return Forest(*arrays, sample=rows * turns // len(trees))


def _base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def _measured():
    """A column function: the features of a text, or null if it fails the plain rules."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.array([None if failed else list(f) for f, failed in zip(_features(rows), _base_failed(rows), strict=True)], pa.list_(pa.float64()))

    return measured


def fit(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """A forest over all good labelled documents, and the threshold that best parts good from bad.

    Documents that fail the plain rules take no part. None without a good labelled
    document: then only the rules count.
    """
    on_workers(docs.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    # measured before the join, so that no text is shuffled
    measured = staged(docs.select("doc_id", _measured()("text").alias("features")).join(known, "doc_id"), "measured")
    rows = measured.where("features is not null")
    forest = grow_forest(rows.where("quality = 1").select("doc_id", "features"))
    if forest:
        forest = replace(forest, threshold=_threshold(*_score_counts(rows, forest)))
    discard(measured)
    return forest


def _score_counts(rows: DataFrame, forest: Forest) -> np.ndarray:
    """Scores, to four digits, with their numbers of good and of bad documents."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(np.round(forest.scores(_points(features)), 4))

    scored = rows.select("quality", score("features").alias("score"))
    counts = scored.groupBy("score").agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).orderBy("score")
    return np.array(counts.collect(), float).T


def _threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, keep: float = 0.99) -> float:
    """The highest balanced accuracy among thresholds that keep nearly all good documents."""
    kept = np.cumsum(good) / good.sum()
    dropped = 1 - np.cumsum(bad) / max(bad.sum(), 1)
    best = int(np.argmax(np.where(kept >= keep, kept + dropped, -1)))
    above = scores[best + 1] if best + 1 < len(scores) else 1.0
    return float((scores[best] + above) / 2)


def judge(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``anomaly`` and ``kept``; columns of these names are replaced."""
    on_workers(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean")
    def verdict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
            failed = _base_failed(rows)
            odd = forest.scores(_features(rows)) if forest else np.zeros(len(rows))
            kept = ~failed & (odd <= (forest.threshold if forest else 1))
            yield pa.StructArray.from_arrays([*map(pa.array, rows.T), *map(pa.array, (failed, odd, kept))],
                                             names=[*COUNTS, "base_failed", "anomaly", "kept"])

    names = [*COUNTS, "base_failed", "anomaly", "kept"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*own, verdict("text").alias("_verdict")).select(
        *own, *[F.col(f"_verdict.{n}").alias(n) for n in names])


def rule_verdicts(spark, tables_dir: str) -> DataFrame:
    """Rule statistics and the verdict on every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    forest = fit(docs, read(spark, tables_dir, "labels"))
    columns = ["doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly"]
    return judge(docs, forest).select(*columns)

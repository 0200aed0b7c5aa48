"""Toxicity grades from a cumulative-link ordinal regression over words.

Grades run from 0 (harmless) to 3 (severe). The labels only say toxic or not, so
the training grades of toxic documents come from their share of telling words:
words far more common in toxic than in harmless documents. One weight per word
serves all grades; ordered thresholds cut the common scale. A document's severity
is its expected grade, and it is toxic where grade 1 or more is likely enough.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import discard, labelled_sample, on_workers, read, staged

#: Labelled documents to learn from, of each label.
TOXIC_ROWS, HARMLESS_ROWS = 4000, 8000
#: Bytes of text to learn from, of each label.
SAMPLE_BYTES = 32 << 20
#: A word needs this many labelled documents to become a feature.
MIN_DOCUMENTS = 8
GRADES = 3
#: A document is toxic from this probability of grade 1 or more.
TOXIC_FROM = 0.3

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]


def words_in(text: str | None) -> Counter:
    """Lower-case words of a text and how often each occurs; null counts as empty."""
    return Counter(_WORD.findall((text or "").lower()))


def _amount(times: float) -> float:
    """Repeated words count more, but ever less so."""
    return 1 + np.log(times)


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Proportional-odds regression on sparse features: P(grade >= k) = sigmoid(x.w - threshold k).

    Maximises the mean likelihood of the observed grades less a squared penalty,
    by gradient steps with adaptive sizes. Returns weights and ascending thresholds.
    """
    n, top = len(grades), int(grades.max())
    w = np.zeros(width)
    first, gaps = 0.0, np.zeros(max(top - 1, 0))
    moment, square = np.zeros(width + top), np.zeros(width + top)
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        x = np.bincount(rows, values * w[columns], n)
        above = np.concatenate([np.ones((n, 1)), _sigmoid(x[:, None] - cuts), np.zeros((n, 1))], axis=1)
        at = np.arange(n)
        low, high = above[at, grades], above[at, grades + 1]
        p = np.maximum(low - high, 1e-12)
        d_low, d_high = low * (1 - low) / p, high * (1 - high) / p
        slope = (d_low - d_high) / n
        d_cuts = np.bincount(grades, -d_low, top + 1)[1:] / n + np.bincount(grades + 1, d_high, top + 2)[1 : top + 1] / n
        tails = np.cumsum(d_cuts[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, values * slope[rows], width) - penalty * w,
                                   [tails[0]], tails[1:] * np.exp(gaps)])
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, first, gaps = w + move[:width], first + move[width], gaps + move[width + 1 :]
    return w, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def labelled_texts(docs: DataFrame, labels: DataFrame, longest: int = SAMPLE_BYTES // 100) -> DataFrame:
    """(doc_id, toxic, text) of at most TOXIC_ROWS and HARMLESS_ROWS labelled documents, in hash order.

    Texts of more than ``longest`` bytes are left out, so that none takes the place of many.
    """
    toxic, harmless = (labelled_sample(labels, "toxic", n, t) for t, n in ((1, TOXIC_ROWS), (0, HARMLESS_ROWS)))
    known = F.broadcast(toxic.unionAll(harmless))
    return docs.select("doc_id", "text").where(F.octet_length("text") <= longest).join(known, "doc_id")


def within_bytes(texts: DataFrame, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Rows of (doc_id, toxic, text) whose whole texts have at most ``most_bytes`` together for each label.

    Documents are dealt into 1,024 parts by hash; parts are taken in turn until one does not fit.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1024))
    sizes = texts.groupBy("toxic", part.alias("part")).agg(F.sum(F.octet_length("text")).alias("bytes"))
    room, end = {0: most_bytes, 1: most_bytes}, {0: 1024, 1: 1024}
    for row in sizes.orderBy("part").toArrow().to_pylist():
        room[row["toxic"]] -= row["bytes"]
        if room[row["toxic"]] < 0:
            end[row["toxic"]] = min(end[row["toxic"]], row["part"])
    return texts.where(part < F.when(F.col("toxic") == 1, end[1]).otherwise(end[0]))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    The sample is bounded in documents and in bytes (``labelled_texts``, ``within_bytes``), and
    only the numbers of its common words reach the driver. A repeated row counts as a document
    of its own. Without toxic or without harmless labelled rows no document is toxic.
    """
    on_workers(docs.sparkSession)
    drawn = staged(labelled_texts(docs, labels), "labelled")
    sample = within_bytes(drawn)

    @F.arrow_udf("array<string>")
    def different(texts: pa.Array) -> pa.Array:
        return pa.array([list(words_in(t.as_py())) for t in texts], pa.list_(pa.string()))

    common = (sample.select(F.explode(different("text")).alias("word")).groupBy("word").count()
              .where(F.col("count") >= MIN_DOCUMENTS).select("word"))
    vocabulary = sorted(common.toArrow()["word"].to_pylist())
    number = {word: k for k, word in enumerate(vocabulary)}

    @F.arrow_udf("array<struct<word int, times int>>")
    def numbered(texts: pa.Array) -> pa.Array:
        rows = [[{"word": number[w], "times": c} for w, c in words_in(t.as_py()).items() if w in number] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("word", pa.int32()), ("times", pa.int32())])))

    got = sample.select("toxic", numbered("text").alias("words")).where(F.size("words") > 0).toArrow()
    discard(drawn)
    lists = got["words"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    columns, times = (lists.flatten().field(k).to_numpy() for k in (0, 1))
    return _fit_words(got["toxic"].to_numpy().astype(int), rows, columns, times, vocabulary)


def _fit_words(label: np.ndarray, rows: np.ndarray, columns: np.ndarray, times: np.ndarray, vocabulary: list[str]) -> ToxicityModel:
    """Fit entries (document row, word column, times) of documents with these labels."""
    if not label.any() or label.all():
        return ToxicityModel({}, (35.0,) * GRADES)
    width = len(vocabulary)
    with_word = [np.bincount(columns[label[rows] == k], minlength=width) for k in (0, 1)]
    odds = np.log((with_word[1] + 0.5) / (label.sum() + 1)) - np.log((with_word[0] + 0.5) / ((1 - label).sum() + 1))
    telling = odds > np.log(8)
    strength = np.bincount(rows, times * telling[columns], len(label)) / np.sqrt(np.bincount(rows, times, len(label)) + 1)
    cuts = np.quantile(strength[label == 1], [k / GRADES for k in range(1, GRADES)])
    grades = np.where(label == 1, 1 + np.searchsorted(cuts, strength, "left"), 0)
    grades = np.unique(grades, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(rows, columns, _amount(times), grades, width)
    return ToxicityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def grade(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with ``severity`` (expected grade) and ``toxic``; columns of these names are replaced.

    A text is only toxic by its words: one without features, as null and empty texts, never is.
    """
    on_workers(docs.sparkSession)

    @F.arrow_udf("severity double, toxic boolean")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight, amount = model.weights.get, [0.0, *(_amount(k) for k in range(1, 1000))]
        for texts in batches:
            x = [sum(weight(w, 0.0) * (amount[k] if k < 1000 else _amount(k)) for w, k in words_in(t.as_py()).items())
                 for t in texts]
            x = np.array(x, float)
            above = _sigmoid(x[:, None] - np.array(model.thresholds))
            yield pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array((above[:, 0] >= toxic_from) & (x > 0))], names=["severity", "toxic"])

    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("severity", "toxic")]
    return docs.select(*own, graded("text").alias("_grade")).select(
        *own, F.col("_grade.severity").alias("severity"), F.col("_grade.toxic").alias("toxic"))


def toxicity_grades(spark, tables_dir: str) -> DataFrame:
    """Severity of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return grade(docs, fit(docs, read(spark, tables_dir, "labels"))).select("doc_id", "severity", "toxic")

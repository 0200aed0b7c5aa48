"""Quality scores from compression with two trained dictionaries.

Text compresses better with a dictionary of text like it. One Zstandard
dictionary is trained on passages of good labelled documents, one on passages of
bad ones. A document's pieces are compressed with both; the difference of the two
sizes, normalised by their sum, says which kind the text resembles. A logistic
curve over that difference, how far the text compresses at all, and its length
turns it into a probability.

Null and empty texts get the share of good documents among the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import fold_of, labelled_sample, on_workers, read

#: Labelled passages for each dictionary, and their length in characters.
PASSAGES, PASSAGE_CHARS = 2500, 2000
#: Labelled documents to fit the score curve on.
CURVE_ROWS = 6000
DICTIONARY_BYTES = 64 * 1024
#: Bytes compressed at once: short, so that the dictionary and not the text's own start decides.
CHUNK = 1024
LEVEL = 3
KEEP_FROM = 0.7


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    share_good: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _sizes(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[int, int, int]:
    chunks = [text[i : i + CHUNK] for i in range(0, len(text), CHUNK)]
    return len(text), sum(len(good.compress(c)) for c in chunks), sum(len(bad.compress(c)) for c in chunks)


def _features(sizes: np.ndarray) -> np.ndarray:
    """Inputs of the score curve from (bytes, size with good, size with bad)."""
    n, good, bad = np.asarray(sizes, float).reshape(-1, 3).T
    difference = 20 * (bad - good) / (bad + good + 1)
    ratio = 2.5 * (bad + good) / (n + 20)
    length = np.log1p(n) / 5
    return np.stack([np.ones_like(n), difference, ratio, difference * length, ratio**2, length], axis=1)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.01 * w)
    return tuple(w.tolist())


def _sized(good: bytes, bad: bytes):
    """A column function: a text's bytes and its compressed sizes with either dictionary."""

    @F.arrow_udf("n long, good long, bad long")
    def sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        a, b = _compressor(good), _compressor(bad)
        for texts in batches:
            rows = np.array([_sizes((t or "").encode(), a, b) for t in texts.to_pylist()], np.int64).reshape(-1, 3)
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=["n", "good", "bad"])

    return sizes


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    Passages come from anywhere in a text. Both the passages and the rows for the
    curve are bounded samples in hash order (PASSAGES, CURVE_ROWS), so the fit
    costs the same at any corpus size. Without labels of both kinds every text scores 0.5.
    """
    on_workers(docs.sparkSession)
    known = [labelled_sample(labels, "quality", 2 * PASSAGES, value) for value in (0, 1)]
    filled = docs.where("length(text) > 0").select("doc_id", "text")
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    passage = F.substring("text", (place + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("passage")
    turn = F.xxhash64("doc_id")
    chosen = [[r.passage.encode() for r in filled.join(k, "doc_id").select(turn.alias("turn"), passage)
               .orderBy("turn", "passage").limit(PASSAGES).collect()] for k in known]
    if not (chosen[0] and chosen[1]):
        return QualityModel(b"", b"", (0.0,) * 6, 0.5)
    good, bad = _dictionary(chosen[1]), _dictionary(chosen[0])
    sample = filled.join(labelled_sample(labels, "quality", CURVE_ROWS), "doc_id")
    measured = sample.select("quality", _sized(good, bad)("text").alias("size")).select("quality", "size.*")
    sizes = np.array(measured.collect(), float).reshape(-1, 4)
    share = float(sizes[:, 0].mean()) if len(sizes) else 0.5
    return QualityModel(good, bad, _fit_curve(_features(sizes[:, 1:]), sizes[:, 0]), share)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; of few or tiny samples, their plain bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def score(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (0 or 1); columns of these names are replaced."""
    on_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        a, b = _compressor(model.good), _compressor(model.bad)
        for texts in batches:
            sizes = np.array([_sizes((t or "").encode(), a, b) for t in texts.to_pylist()], float).reshape(-1, 3)
            p = 1 / (1 + np.exp(-np.clip(_features(sizes) @ np.array(model.weights), -30, 30)))
            yield pa.array(np.where(sizes[:, 0] == 0, model.share_good, p), pa.float64())

    return docs.withColumn("score", probability("text")).withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document; the model learns from three of four folds, the fourth stays unseen."""
    docs = read(spark, tables_dir, "documents")
    seen = fold_of("doc_id", 4) != 2
    model = fit(docs.where(seen), read(spark, tables_dir, "labels"))
    scored = score(docs.select("doc_id", "text", (~seen).alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", "predicted")

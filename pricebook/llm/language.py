"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts. The next byte is predicted from the
longest context seen in training; an unseen byte escapes to the shorter context,
down to all bytes alike. The statistics are frozen after training, so the code
length of a byte depends on the bytes before it alone, and each level of the trees
is one sorted table of the contexts seen, looked up for a whole batch of texts at
once. All 256 byte values count, since languages of one script often differ only in
rare ones. The language whose tree codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import fold_of, on_workers, pieces, read, text_bytes

#: Training documents of each language, in hash order.
ROWS_PER_LANGUAGE = 3000
#: Longest context in bytes; with the byte after it, it must fit into 63 bits.
ORDER = 4
UNKNOWN = "und"


@dataclass(frozen=True)
class Level:
    """Contexts of one length. Tables are sorted; code lengths have a row for each language.

    ``bits`` belong to ``grams`` (context and byte) seen in any language. Other bytes
    take the ``escapes`` of their context, if seen, and their bits at the next shorter one.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``levels[n]`` has the contexts of n bytes."""

    languages: tuple[str, ...]
    levels: tuple[Level, ...]


def _packed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte itself and the ORDER bytes before it, as one number; and the text offsets.

    The context before a text's first byte is a row of spaces.
    """
    data, offsets = text_bytes(texts)
    total = data.astype(np.int64)
    filled = offsets[:-1][np.diff(offsets) > 0]
    length = np.diff(offsets)[np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 32, np.int64)
        before[back:] = data[:-back]
        for k in range(back):
            before[filled[length > k] + k] = 32
        total += before << (8 * back)
    return total, offsets


def _levels(grams: np.ndarray, counts: np.ndarray) -> tuple[Level, ...]:
    """Code lengths from counts[language, gram] of the longest grams: escape method C with exclusion."""
    levels: list[Level] = []
    p = np.full((len(counts), 1), 1 / 256)
    for order in range(ORDER + 1):
        keys, at = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        n = np.stack([np.bincount(at, c, len(keys)) for c in counts])
        contexts, first = np.unique(keys >> 8, return_index=True)
        of = np.repeat(np.arange(len(contexts)), np.diff(first, append=len(keys)))
        shorter = p[:, np.searchsorted(levels[-1].grams, keys & ((1 << 8 * order) - 1)) if order else np.zeros(len(keys), int)]
        total, kinds = np.add.reduceat(n, first, 1), np.add.reduceat((n > 0).astype(float), first, 1)
        unseen = 1 - np.add.reduceat(np.where(n > 0, shorter, 0), first, 1)
        some = (kinds > 0) & (kinds < 256)
        escape = np.where(some, kinds / np.maximum((total + kinds) * unseen, 1e-12), 1)
        p = np.where(n > 0, n / np.maximum(total + kinds * some, 1)[:, of], escape[:, of] * shorter)
        levels.append(Level(keys, -np.log2(p).astype(np.float32), contexts, -np.log2(escape).astype(np.float32)))
    return tuple(levels)


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from documents (text, lang), lang not null.

    Each language gives about ROWS_PER_LANGUAGE documents, chosen by a hash of their id
    and counted where they lie; the driver receives only byte counts. Without rows no
    text has a language.
    """
    on_workers(docs.sparkSession)
    known = docs.where("lang is not null and length(text) > 0").select("doc_id", "lang", "text")
    # a hash below a language's share needs no ranking, whatever part of all rows the language has
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) < F.lit(float(ROWS_PER_LANGUAGE << 30)) / F.col("_n")
    # one row for each language, far less than the model keeps for it; the texts stay where they are
    sample = known.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(drawn)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                for piece in pieces(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    gram, n = np.unique(_packed(piece)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                     names=["lang", "gram", "n"])

    rows = sample.select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
    got = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not len(got):
        return LanguageModel((), ())
    languages = tuple(sorted(pc.unique(got["lang"]).to_pylist()))
    grams, at = np.unique(got["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), len(grams)))
    counts[pc.index_in(got["lang"], pa.array(languages)).to_numpy(), at] = got["n"].to_numpy()
    return LanguageModel(languages, _levels(grams, counts))


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table has, and their places there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    has = table[at] == keys
    return has, at[has]


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits to code each text, one column per language."""
    out = np.zeros((len(texts), len(model.languages)))
    start = 0
    for piece in pieces(texts):
        grams, offsets = _packed(piece)
        text, mine = np.repeat(np.arange(len(piece)), np.diff(offsets)), out[start : start + len(piece)]

        def add(text: np.ndarray, bits: np.ndarray, at: np.ndarray, mine: np.ndarray = mine) -> None:
            for k, row in enumerate(bits):
                mine[:, k] += np.bincount(text, row[at], len(mine))

        for order in range(ORDER, -1, -1):
            level = model.levels[order]
            grams = grams & ((1 << 8 * (order + 1)) - 1)
            has, at = _found(level.grams, grams)
            add(text[has], level.bits, at)
            grams, text = grams[~has], text[~has]
            has, at = _found(level.contexts, grams >> 8)
            add(text[has], level.escapes, at)
        mine += 8 * np.bincount(text, minlength=len(mine))[:, None]
        start += len(piece)
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its probability); columns of these names are replaced.

    A text that is null or has no letter is ``und`` with score 0. Ties go to the
    first language by name.
    """
    on_workers(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if model.languages and len(texts):
                bits = code_lengths(texts, model)
                best = bits.argmin(1)
                score = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
            names = np.array([*model.languages, UNKNOWN], object)
            known = known & bool(model.languages)
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0))],
                names=["lang_pred", "score"])

    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*own, predicted("text").alias("_lang")).select(
        *own, F.col("_lang.lang_pred").alias("lang_pred"), F.col("_lang.score").alias("score"))


def languages(spark, tables_dir: str) -> DataFrame:
    """Language of every document; the model learns from four of five folds, the fifth stays unseen."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")

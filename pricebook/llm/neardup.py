"""Near duplicates by weighted MinHash over bags of five-word shingles.

Signature: every unit of a shingle's weight is a Poisson process of points in
time, each aimed at a random slot; a slot keeps its earliest point. Weights are
cut into doubling ranges, one process for each, and a point of the last range only
counts if its level lies within the weight. Two texts keep the same point in a
slot with a probability equal to their weighted Jaccard similarity, and the work
hardly depends on the number of slots.

Search: equal texts count as one from the start. Signatures are cut into bands, and
texts that agree in a band share a bucket. Each text is first compared with the hub
of its buckets, the text that shares buckets with most others: an original stands
out so among its copies, and most copies join it without comparing all pairs. In each
bucket that still holds several classes, all are next compared with two pivots: the
texts most like their hub among those that joined it and among those that did not.
These are the least altered copies. Then only texts of one bucket that are still in
different classes are compared. All this is only done if sizes and signatures allow
the similarity at all. Two texts with the same hub are
settled by how each differs from it, so that a large group of copies that are not
quite alike gives no pairs. Every link is confirmed on the whole texts' bags. Classes
are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.common import Words, discard, mix, on_workers, pieces, read, runs_of, staged, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: Slots are BANDS x ROWS; a pair at similarity 0.8 shares no band once in 13,000 times.
BANDS, ROWS = 24, 5
SLOTS = BANDS * ROWS
#: Texts left in mixed buckets get a longer signature, one bit a slot, to estimate similarity.
#: Bits may differ this many standard deviations more than they do on average at the least similarity.
MARKS, DEVIATIONS = 1024, 4.3
#: From this similarity on, a text's differences from its hub are kept.
ALIKE = 0.5

_TEXT_SHIFT = np.uint64(52)
_SHINGLE_MASK = np.uint64((1 << 52) - 1)


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle bags of up to 4096 texts: text, shingle (52-bit hash) and times it occurs, in this order.

    A text of one to four words is one shingle; a text without words has none.
    """
    text_of, counts = words.text_of.astype(np.uint64), words.counts
    parts = []
    for width in range(1, SHINGLE + 1):
        hashes, first = runs_of(words, width)
        text = text_of[first]
        if width < SHINGLE:
            whole = counts[text.astype(np.int64)] == width
            hashes, text = hashes[whole], text[whole]
        parts.append((text << _TEXT_SHIFT) | (hashes >> np.uint64(12)))
    packed = np.sort(np.concatenate(parts))
    starts = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.empty(0, int)
    times = np.diff(starts, append=len(packed))
    return (packed[starts] >> _TEXT_SHIFT).astype(np.int64), packed[starts] & _SHINGLE_MASK, times


def _unit(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) from scrambled 64-bit values."""
    return (x >> np.uint64(11)) * 2.0**-53


def signatures(text: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """The earliest point of each slot, for each text; infinite for texts without shingles."""
    earliest = np.full(texts * slots, np.inf)
    ranges = 1 + np.ceil(np.log2(np.maximum(times, 1))).astype(np.int64)
    total = np.bincount(text, times, texts)
    of = np.repeat(np.arange(len(text)), ranges)
    number = np.arange(len(of)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    width = np.where(number > 0, 2.0 ** np.maximum(number - 1, 0), 1.0)
    below = np.where(number > 0, width, 0)
    text, weight = text[of], times[of]
    seed = mix(shingle[of] * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64))
    pending, reach = total > 0, np.log(slots) + 3
    while pending.any():
        # all points up to this time: mostly enough to fill every slot; else go on to a later time
        until = np.where(pending, reach * slots / np.maximum(total, 1), -1.0)
        live = np.flatnonzero(pending[text])
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            draw = mix(seed[live] + np.uint64(step * 0xD1B54A32D192ED03 % (1 << 64)))
            time = time - np.log1p(-_unit(draw)) / width[live]
            on = time <= until[text[live]]
            live, time, draw = live[on], time[on], mix(draw[on] + np.uint64(1))
            level = below[live] + 1 + np.floor(_unit(draw) * width[live])
            inside = level <= weight[live]
            slot = (mix(draw + np.uint64(1)) % np.uint64(slots)).astype(np.int64)
            np.minimum.at(earliest, (text[live] * slots + slot)[inside], time[inside])
        pending &= np.isinf(earliest.reshape(texts, slots)).any(1)
        reach *= 2
    return earliest.reshape(texts, slots)


def _banded():
    """A column function: band keys and number of shingles of a text; no bands without words."""

    @F.arrow_udf("bands array<long>, shingles long")
    def banded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            keys, shingles = [np.empty((0, BANDS), np.uint64)], [np.empty(0, np.int64)]
            for piece in pieces(texts):
                text, shingle, times = bags(words_of(piece))
                values = mix(signatures(text, shingle, times, len(piece)).view(np.uint64))
                key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(piece), BANDS))
                for row in range(ROWS):
                    key = mix(key + values[:, row::ROWS])
                keys.append(key)
                shingles.append(np.bincount(text, times, len(piece)).astype(np.int64))
            key, count = np.concatenate(keys), np.concatenate(shingles)
            ends = np.concatenate([[0], np.cumsum(np.where(count > 0, BANDS, 0))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(ends, key[count > 0].view(np.int64).ravel())
            yield pa.StructArray.from_arrays([bands, pa.array(count)], names=["bands", "shingles"])

    return banded


def _marked():
    """A column function: one bit for each of MARKS slots of a text."""

    @F.arrow_udf("array<long>")
    def marked(texts: pa.Array) -> pa.Array:
        rows = [np.empty((0, MARKS // 64), np.uint64)]
        for piece in pieces(texts):
            bits = mix(signatures(*bags(words_of(piece)), len(piece), MARKS).view(np.uint64)) & np.uint64(1)
            rows.append((bits.reshape(len(piece), -1, 64) << np.arange(64, dtype=np.uint64)).sum(2, dtype=np.uint64))
        marks = np.concatenate(rows).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(marks) + 1, dtype=np.int32) * marks.shape[1], marks.ravel())

    return marked


def _tokens(texts: pa.Array) -> np.ndarray:
    """Shingles of up to 4096 texts, repeats told apart by a number: text (12 bits) and hash (52 bits)."""
    text, shingle, times = bags(words_of(texts))
    of = np.repeat(np.arange(len(text)), times)
    again = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    hashes = mix(shingle[of] * np.uint64(0x9E3779B97F4A7C15) + again.astype(np.uint64))
    return (text[of].astype(np.uint64) << _TEXT_SHIFT) | (hashes >> np.uint64(12))


def overlap(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each pair of texts: number of common shingles, of all different ones, and the shingles of one text only."""
    both = np.sort(np.concatenate([_tokens(left), _tokens(right)]))
    same = np.flatnonzero(both[1:] == both[:-1])
    alone = np.ones(len(both), bool)
    alone[same] = alone[same + 1] = False
    common = np.bincount((both[same] >> _TEXT_SHIFT).astype(np.int64), minlength=len(left))
    apart = both[alone]
    return common, common + np.bincount((apart >> _TEXT_SHIFT).astype(np.int64), minlength=len(left)), apart


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their whole texts' ``common`` shingles, their ``similarity``, and ``apart``.

    ``apart`` lists the shingles that only one of both has, if these are at most half of all.
    """

    @F.arrow_udf("common long, similarity double, apart array<long>")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        found, at = [], 0
        for piece in pieces(left, 1 << 20):
            common, all_, apart = overlap(piece, right.slice(at, len(piece)))
            similarity = common / np.maximum(all_, 1)
            near = similarity >= ALIKE
            text = (apart >> _TEXT_SHIFT).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(near, all_ - common, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, (apart[near[text]] & _SHINGLE_MASK).view(np.int64), mask=pa.array(~near))
            found.append(pa.StructArray.from_arrays([pa.array(common), pa.array(similarity), lists], names=["common", "similarity", "apart"]))
            at += len(piece)
        return pa.concat_arrays(found) if found else pa.array([], pa.struct(
            [("common", pa.int64()), ("similarity", pa.float64()), ("apart", pa.list_(pa.int64()))]))

    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", compared("text_a", "text_b").alias("_c")).select("a", "b", "_c.*")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): (id, class_id), the class being its smallest id.

    Alternates two steps until nothing changes: tie every larger neighbour of an id
    to its smallest neighbour, then every smaller one. Ids with very many
    links only ever meet others through sums and splittable joins.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staged(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large.where("a != b").distinct(), "large")
        discard(edges, least)
        least = staged(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        discard(large, least)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        before = state


def _may_link(similarity: float) -> Column:
    """Whether sizes and signatures of rows x and y allow the similarity."""
    unlike = sum(F.bit_count(F.get("x.marks", F.lit(k)).bitwiseXOR(F.get("y.marks", F.lit(k)))) for k in range(MARKS // 64))
    share = (1 - similarity) / 2
    most = MARKS * share + DEVIATIONS * (MARKS * share * (1 - share)) ** 0.5
    small, large = F.least("x.shingles", "y.shingles"), F.greatest("x.shingles", "y.shingles")
    return (small >= similarity * large) & (unlike <= most)


def _links_by_hub(similarity: float) -> Column:
    """Whether rows x and y reach the similarity, told from how each differs from their common hub.

    What both have in common is what both share with the hub, less the hub's whole
    where they share all of it, and the differences they have in common. True if unknown.
    """
    common = F.col("x.common") + F.col("y.common") - F.col("x.hub_shingles") + F.size(F.array_intersect("x.apart", "y.apart"))
    enough = common >= similarity / (1 + similarity) * (F.col("x.shingles") + F.col("y.shingles")) - 1e-6
    return F.when(F.col("x.hub") == F.col("y.hub"), F.coalesce(enough, F.lit(True))).otherwise(True)


def _nearest(known: DataFrame) -> DataFrame:
    """The hub ``a`` of every text ``b`` of ``known`` (id, band, shingles, company), with ``hub_shingles``.

    Of several texts with the same company, the one with the largest id is the hub in every bucket.
    A group split among equal hubs would lose the common measure by which its pairs are settled.
    """
    hubs = staged(known.groupBy("band").agg(F.max(F.struct("company", "id", "shingles")).alias("hub")), "hubs")
    nearest = staged(known.join(hubs, "band").groupBy(F.col("id").alias("b")).agg(F.max("hub").alias("hub"))
                     .select("b", F.col("hub.id").alias("a"), F.col("hub.shingles").alias("hub_shingles")), "nearest")
    discard(hubs)
    return nearest


def _mixed(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows of ``shared`` whose band holds several classes, with their ``class_id`` after ``joined``."""
    placed = staged(shared.join(joined, "id", "left").withColumn("class_id", F.coalesce("class_id", "id")), "placed")
    mixed = placed.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    open_ = staged(placed.join(staged(mixed.select("band"), "mixed"), "band", "left_semi"), "open")
    discard(placed)
    return open_


def _pairs(left: DataFrame, right: DataFrame, wanted: Column) -> DataFrame:
    """Pairs (a, b) of ids from rows x of ``left`` and y of ``right`` that share a band but no class, if ``wanted``."""
    pairs = left.alias("x").join(right.alias("y"), "band").where((F.col("x.class_id") != F.col("y.class_id")) & wanted)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, null without an id: the doc_id, with a hash of the text if some id stands for several texts."""
    text_hash = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg((F.min(text_hash) != F.max(text_hash)).alias("several")).where("several and doc_id is not null")
    # a struct of one is as good a key, and a third of the size in every shuffle
    parts = ["doc_id", text_hash.alias("text_hash")] if several.limit(1).count() else ["doc_id"]
    return docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.struct(*parts)))


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, kept) for every document of ``docs`` (doc_id, text); the class is its smallest doc_id.

    Equal texts are one class, also texts without words; a null text is a class of
    its own. Rows with the same doc_id and text count once. One document of each class is kept.
    """
    found = _key_classes(_keyed(docs), similarity)
    return found.select("doc_id.doc_id", F.col("class_id.doc_id").alias("class_id"), (F.col("doc_id") == F.col("class_id")).alias("kept"))


def _key_classes(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (_key, text), both as keys."""
    on_workers(docs.sparkSession)
    docs = docs.select(F.col("_key").alias("doc_id"), "text")
    signed = staged(docs.where("text is not null").select("doc_id", F.unhex(F.sha2("text", 256)).alias("hash"), _banded()("text").alias("s"))
                    .select("doc_id", "hash", "s.*"), "signed")
    copied = staged(signed.groupBy("hash").agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "copied")
    copies = staged(signed.select("doc_id", "hash").join(copied, "hash").select("doc_id", "original").where("doc_id != original").distinct(), "copies")
    first = signed.join(copies.select("doc_id"), "doc_id", "left_anti")

    bands = first.select(F.col("doc_id").alias("id"), "shingles", F.explode("bands").alias("band"))
    buckets = staged(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    shared = staged(bands.join(buckets, "band"), "shared")
    discard(signed, copied, buckets)
    # the ids grow with the corpus, so they are not for broadcasting
    wanted = shared.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    texts = staged(docs.join(wanted, "doc_id", "left_semi").withColumnRenamed("doc_id", "id"), "texts")

    company = staged(shared.groupBy("id").agg(F.sum("n").alias("company")), "company")
    known = staged(shared.join(company, "id").select("id", "band", "shingles", "company"), "known")
    nearest = _nearest(known)
    discard(company, known)
    compared = staged(_compared(nearest.where("a != b"), texts), "compared")
    links = compared.where(F.col("similarity") >= similarity).select("a", "b")
    joined = components(links)
    open_ = _mixed(shared, joined)
    discard(shared)
    marks = staged(texts.join(open_.select("id").distinct(), "id", "left_semi").select("id", _marked()("text").alias("marks")), "marks")
    own = F.col("a") == F.col("b")
    by_hub = nearest.join(compared.select("b", "common", "similarity", "apart"), "b", "left").select(
        F.col("b").alias("id"), F.col("a").alias("hub"), "hub_shingles", F.coalesce("similarity", F.lit(0.0)).alias("likeness"),
        F.when(own, F.col("hub_shingles")).otherwise(F.col("common")).alias("common"),
        F.when(own, F.array().cast("array<long>")).otherwise(F.col("apart")).alias("apart"))
    marked = staged(marks.join(by_hub, "id"), "marked")
    may_link = _may_link(similarity) & _links_by_hub(similarity)

    pivots = (open_.join(marked.select("id", "likeness"), "id").groupBy("band", F.col("likeness") >= similarity)
              .agg(F.max_by("id", F.struct("likeness", "id")).alias("id")).select("band", "id"))
    pivots = open_.join(staged(pivots, "pivots"), ["band", "id"], "left_semi")
    pairs = staged(_pairs(open_.join(marked, "id"), pivots.join(marked, "id"), may_link), "pairs")
    links = _compared(pairs, texts).where(F.col("similarity") >= similarity).select("a", "b")
    joined = components(joined.toDF("a", "b").unionByName(links))

    rest = _mixed(open_.drop("class_id"), joined).join(marked, "id")
    pairs = staged(_pairs(rest, rest, (F.col("x.id") < F.col("y.id")) & may_link), "pairs")
    links = _compared(pairs, texts).where(F.col("similarity") >= similarity).select("a", "b")
    near = components(joined.toDF("a", "b").unionByName(links))
    discard(texts, marks, nearest, compared)

    everyone = docs.select("doc_id").distinct().join(copies, "doc_id", "left").withColumn("id", F.coalesce("original", "doc_id"))
    return everyone.join(near, "id", "left").select("doc_id", F.coalesce("class_id", "id").alias("class_id"))


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns.

    Rows with the same doc_id and text stay once. Rows without a doc_id stay, those of equal text once.
    """
    docs = _keyed(docs)
    dropped = staged(_key_classes(docs, similarity).where("doc_id != class_id").select(F.col("doc_id").alias("_copy")), "dropped")
    kept = docs.join(dropped, docs["_key"] == dropped["_copy"], "left_anti")
    turn = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return kept.withColumn("_turn", F.row_number().over(turn)).where("_turn = 1").drop("_turn", "_key")


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Duplicate class of every document, and whether the document stands for its class."""
    return classes(read(spark, tables_dir, "documents"))

"""Operators on embeddings against brute force; all vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from pricebook.llm import negatives, similar_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, code string, low int, id string, leaf string"


def rows_of(vectors, labels):
    return [(i, [float(x) for x in v], lab, "mine", "x", 1, "y", "z") for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))]


def clustered(n=300, dims=12, seed=3):
    """Groups of near copies of all tightness, and vectors by themselves."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(20, dims))
    noise = draw.normal(size=(n, dims)) * draw.choice([0.0, 0.02, 0.08, 0.15, 1.0], n)[:, None]
    return (centres[draw.integers(0, 20, n)] + noise).astype(np.float32), [int(x) for x in draw.integers(0, 3, n)]


ODD = [
    (1000, None, 1), (1001, [], 1), (1002, [0.0] * 12, 1), (1003, [1.0, None] + [0.0] * 10, 1),
    (1004, [float("nan")] * 12, 1), (1005, [float("inf")] + [0.0] * 11, 1), (1006, [1.0] * 12, None),
    (1007, [1.0] * 5, 1), (None, [1.0] * 12, 1),
]


@pytest.fixture(scope="module")
def table(spark):
    """Vectors with odd ones, a repeated row, and extra columns whose names the operators use too."""
    rows = rows_of(*clustered())
    rows += [(*r, "mine", "x", 1, "y", "z") for r in ODD] + rows[7:8]
    return spark.createDataFrame(rows, SCHEMA)


def linked(vectors, labels, cosine):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= cosine) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in component:
        component = np.minimum(component, np.where(links, component, len(unit)).min(1))
    return links.sum(1), component


@pytest.mark.parametrize("block", [16_384, 40])
def test_links_match_brute_force(spark, table, block):
    vectors, labels = clustered()
    got = {r.vec_id: r for r in similar_vectors.link_similar(table, block=block).collect()}
    links, component = linked(vectors, labels, 0.98)
    assert links.max() > 5 and (links == 0).any()
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert [got[i].component_id for i in range(len(vectors))] == component.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    odd = {i: got[i] for i, _, _ in ODD if i is not None}
    assert len(got) == len(vectors) + len(odd)
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in odd.values())
    assert similar_vectors.link_similar(table.limit(0)).count() == 0


def test_long_vectors_and_tiles_lose_no_link():
    draw = np.random.default_rng(1)
    x = np.concatenate([draw.normal(size=(700, 64)), draw.normal(size=64) + draw.normal(size=(600, 64)) * 0.12])
    links, root = similar_vectors.compare(x, np.ones(len(x)), np.zeros(len(x), int), np.eye(64), 0.98)
    expected, component = linked(x, [0] * len(x), 0.98)
    assert links.astype(int).tolist() == expected.tolist() and root.tolist() == component.tolist()


def codes_by_hand(vectors, entries, rounds=4, parts=4):
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    codes, error, books = [], 0, []
    for p in range(parts):
        x = whole[:, p]
        book = x[:entries].copy()
        for _ in range(rounds + 1):
            gaps = ((x[:, None] - book) ** 2).sum(2)
            last, near = book.copy(), gaps.argmin(1)
            for e in set(near.tolist()):
                book[e] = x[near == e].sum(0) // (near == e).sum()
        codes.append(near)
        error = error + gaps.min(1)
        books.append(last)
    return np.stack(codes, 1), error, np.stack(books)


def test_few_entries_and_odd_vectors_match_plain_search(spark, table):
    vectors, _ = clustered()
    coded, books = vector_codes.compress(table, entries=8)
    got = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    # a vector of zeros and one without a label have codes as well
    codes, error, expected = codes_by_hand(np.concatenate([vectors, np.zeros((1, 12)), np.ones((1, 12))]), 8)
    ids = [*range(len(vectors)), 1002, 1006]
    assert got == {i: (c.tolist(), int(e)) for i, c, e in zip(ids, codes, error, strict=True)}
    assert books.numbers() == expected.ravel().tolist()
    nothing, books = vector_codes.compress(table.limit(0))
    assert nothing.count() == 0 and books.numbers() == []


def test_registered_codes_match_plain_search(spark, tmp_path):
    vectors, labels = clustered()
    labels[:20] = [None] * 20
    spark.createDataFrame(rows_of(vectors, labels), SCHEMA).select("vec_id", "embedding", "label").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    codes, error, books = codes_by_hand(vectors, 256)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    totals = {lab: int(sum(e for e, other in zip(error, labels, strict=True) if other == lab)) for lab in set(labels)}
    for i, lab in enumerate(labels):
        assert got[i].asDict() == {"vec_id": i, "code": "".join(f"{c:02x}" for c in codes[i]), "error": int(error[i]),
                                   "label_error": totals[lab], "codebooks_sha256": digest}


def test_search_along_lists_finds_the_nearest_with_ties():
    draw = np.random.default_rng(2)
    for spread in (3, 50):
        book = vector_codes.Codebook(draw.integers(-spread, spread, (256, 4)).astype(float))
        x = draw.integers(-spread, spread, (5000, 4)).astype(float)
        gaps = ((x[:, None] - book.entries) ** 2).sum(2)
        entry, gap = book.nearest(x)
        assert (entry == gaps.argmin(1)).all() and (gap == gaps.min(1)).all()


def negatives_by_hand(vectors, labels, anchors):
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    out = set()
    for a in anchors:
        score = whole @ whole[a]
        order = sorted(range(len(whole)), key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out |= {(a, p, k + 1, i, int(score[p]), int(score[i])) for k, i in enumerate(near)}
    return out


@pytest.mark.parametrize("block", [16_384, 25])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    vectors, labels = clustered(400)
    rows = rows_of(vectors, labels) + [(*r, "mine", "x", 1, "y", "z") for r in ODD if r[0] != 1002]
    table = spark.createDataFrame(rows + rows[20:22], SCHEMA)
    got = negatives.hard_negatives(table, table.where("vec_id % 10 = 0"))
    expected = negatives_by_hand(vectors, labels, range(0, 400, 10))
    assert len(expected) > 100
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert negatives.hard_negatives(table.limit(0), table).count() == 0


def test_a_tree_leaves_out_far_subtrees_only():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 6)) * 400
    x = np.round(centres[draw.integers(0, 8, 3000)] + draw.normal(size=(3000, 6)) * 20)
    tree = negatives.Tree.of(x[:500])
    leaf = tree.leaf(x)
    tree.widen(x, leaf)
    anchors, score = x[:50], x[:50] @ x.T
    high = np.sort(score, axis=1)[:, -2]
    anchor, open_ = tree.open(anchors, high * 0.95, high)
    pairs = set(zip(anchor.tolist(), open_.tolist(), strict=True))
    a, row = np.nonzero((score >= 0.95 * high[:, None]) & (score <= high[:, None]))
    assert set(zip(a.tolist(), leaf[row].tolist(), strict=True)) <= pairs
    assert len(pairs) < 0.5 * 50 * len(set(leaf.tolist()))

"""Corpus operators on small tables against brute force, exact round trips and held-out rows.

All texts, labels and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from pricebook.llm import contamination, language, mixing, neardup, quality, rules, secrets, sharding, tokens, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("dor", "fen", "gul", "tis", "vap", "zem", "n", "s")]


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "a", "o"]) for _ in range(words))


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], 0)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", " ", "x", "\n\n", "é 日本 😀", "\x00 a", "word " * 30_000, prose(1), prose(1), prose(1)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, null columns, and extra columns whose names the operators use too."""
    base = table(spark, ODD, lang=[None] * len(ODD), source=[None, "a"] + ["b"] * (len(ODD) - 2))
    base = base.unionAll(base.where("doc_id = 9"))
    return base.selectExpr("*", "'mine' as score", "1 as kept", "'x' as shard", "'y' as items", "0 as n_words", "'z' as secrets", "1 as toxic")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_tells_shouting_from_prose_on_unseen_texts(spark, odd):
    texts = [prose(i) if i % 2 else prose(i).upper().replace(" ", "!! ") for i in range(400)]
    docs = table(spark, texts)
    model = quality.fit(docs.where("doc_id < 300"), labels(spark, [(i, i % 2, 0) for i in range(300)] + [(None, 1, 0), (7, None, 0)]))
    got = {r.doc_id: r.predicted for r in quality.score(docs, model).collect()}
    assert sum(got[i] == i % 2 for i in range(300, 400)) >= 97
    scored = quality.score(odd, model).collect()
    assert len(scored) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in scored)
    nothing = quality.fit(docs.limit(0), labels(spark, []))
    assert {r.score for r in quality.score(odd, nothing).collect()} == {0.5}


def test_rule_counts_by_hand_and_odd_documents_go(spark, odd):
    names = dict(zip(rules.COUNTS, rules.text_counts("a b c d\na b c e\n\n#x\n#x $"), strict=True))
    assert names == {"n_words": 11, "word_chars": 13, "n_symbols": 3, "n_dup_lines": 0, "n_repeat_words": 6,
                     "n_capitals": 0, "n_distinct_words": 7}
    assert rules.text_counts("x y\nx y\nx y")[3:5] == (2, 6)
    assert rules.text_counts(None) == (0,) * 7
    texts = [prose(i) if i % 4 else prose(i).replace(" ", "### ") for i in range(400)]
    forest = rules.fit(table(spark, texts), labels(spark, [(i, int(i % 4 > 0), 0) for i in range(300)]))
    got = {r.doc_id: r.kept for r in rules.judge(table(spark, texts), forest).collect()}
    assert sum(got[i] == (i % 4 > 0) for i in range(300, 400)) >= 95
    judged = rules.judge(odd, forest).collect()
    assert len(judged) == len(ODD) + 1 and not next(r for r in judged if r.doc_id == 0).kept
    assert rules.judge(odd, rules.fit(odd.limit(0), labels(spark, []))).count() == len(ODD) + 1


def test_every_good_document_shapes_the_rule_forest(spark):
    docs = spark.range(52_000).selectExpr("id as doc_id", "array_join(transform(sequence(1, 60), x -> 'w' || (x + id)), ' ') as text")
    forest = rules.fit(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert len(forest.dimension) * forest.sample == 52_000


def test_toxicity_grades_rise_with_insults(spark, odd):
    def text(i):
        words = prose(i).split()
        for k in range((i % 4) * 3):
            words[k * 7] = ("blarg", "snerk", "vrotz")[k % 3]
        return " ".join(words)

    docs = table(spark, [text(i) for i in range(400)])
    model = toxicity.fit(docs, labels(spark, [(i, 1, int(i % 4 > 0)) for i in range(300)]))
    got = {r.doc_id: r for r in toxicity.grade(docs, model).collect()}
    assert all(got[i].toxic == (i % 4 > 0) for i in range(300, 400))
    mean = [sum(got[i].severity for i in range(300 + k, 400, 4)) for k in range(4)]
    assert mean == sorted(mean)
    assert not any(r.toxic for r in toxicity.grade(odd, model).collect())
    assert not any(r.toxic for r in toxicity.grade(docs, toxicity.fit(docs, labels(spark, [(1, 1, 0)]))).collect())


def test_toxicity_learns_from_whole_texts_within_a_byte_budget(spark):
    texts = [prose(i) for i in range(60)] + ["long " * 10_000, None, ""]
    docs, known = table(spark, texts), labels(spark, [(i, 1, i % 2) for i in range(len(texts))])
    drawn = toxicity.labelled_texts(docs, known, longest=5_000)
    assert {r.text for r in drawn.collect()} == set(texts) - {"long " * 10_000, None}
    assert toxicity.within_bytes(drawn, 100_000).count() == drawn.count()
    for r in toxicity.within_bytes(drawn, 5_000).groupBy("toxic").agg({"text": "collect_list"}).collect():
        size = sum(map(len, r[1]))
        assert 5_000 - 2 * max(map(len, texts[:60])) < size <= 5_000 and set(r[1]) <= set(texts)


def test_near_duplicates_match_brute_force(spark, odd):
    draw = random.Random(4)
    texts = []
    for family in range(12):
        base = prose(family, 120).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    texts += ["one two three", "one two three", "one two four", "", "", None, None, "go " * 50, "go " * 48]

    def bag(text):
        w = text.split()
        return Counter(zip(*[w[k:] for k in range(5)])) if len(w) > 4 else Counter([tuple(w)] if w else [])

    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] is None or texts[j] is None:
                continue
            a, b = bag(texts[i]), bag(texts[j])
            union = sum((a | b).values())
            if texts[i] == texts[j] or union and sum((a & b).values()) / union >= 0.8:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.doc_id: r.class_id for r in neardup.classes(table(spark, texts)).collect()}
    assert got == dict(enumerate(parent))
    kept = sorted(r.doc_id for r in neardup.keep_one(odd).collect())
    assert kept == [0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert neardup.classes(odd.limit(0)).count() == 0


def test_a_group_of_copies_unlike_its_hub_is_joined_with_few_comparisons(spark, monkeypatch):
    draw, original = random.Random(7), prose(70, 800).split()
    places = range(5, 795, 10)

    def altered(edits):
        return " ".join(edits.get(k, word) for k, word in enumerate(original))

    # the first hundred share twelve edits, and so many bands that one of them is the hub of all
    texts = [altered({k: "edit" for k in places[:12]} | {places[12 + i % 60]: f"own{i}"}) for i in range(100)]
    texts += [altered({k: f"own{i}" for k in draw.sample(places[12:], 8)}) for i in range(100, 200)]
    compared, compare = [], neardup._compared
    monkeypatch.setattr(neardup, "_compared", lambda pairs, docs: compared.append(pairs.count()) or compare(pairs, docs))
    got = {r.doc_id: r.class_id for r in neardup.classes(table(spark, texts)).collect()}
    assert got == {i: i // 100 * 100 for i in range(200)}
    assert sum(compared) < 8 * len(texts), compared


def test_texts_in_equal_company_leave_a_group_with_one_hub(spark):
    # texts 1 and 2 share all buckets, and come in turn as first and last of them; each other text is in two buckets
    rows = [(i, band, 100, 60) for band in range(20) for i in ((1, 2) if band % 2 else (2, 1))]
    rows += [(10 + band, b, 90, 6) for band in range(20) for b in (band, (band + 7) % 20)]
    known = spark.createDataFrame(rows, "id long, band long, shingles long, company long").coalesce(1)
    assert {(r.a, r.hub_shingles) for r in neardup._nearest(known).collect()} == {(2, 100)}


def test_signatures_estimate_weighted_similarity():
    import pyarrow as pa

    left, right = "a b c d e " * 40 + prose(1, 200), "a b c d e " * 20 + prose(1, 200)
    both = pa.array([left, right])
    points = neardup.signatures(*neardup.bags(neardup.words_of(both)), 2, 8192)
    common, all_, _ = neardup.overlap(pa.array([left]), pa.array([right]))
    exact = common[0] / all_[0]
    assert abs((points[0] == points[1]).mean() - exact) < 0.03


def test_contamination_matches_brute_force(spark, odd, monkeypatch):
    items = [prose(100 + i, 20) for i in range(6)] + ["Rare-word", "two WORDS", "", None]
    texts = [prose(i, 60) + " " + items[i % 6].upper().replace(" ", ", ") for i in range(12)]
    texts += [prose(50, 300) + " rare word", "two words", " ".join(items[0].split()[:12]), None, ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for i, item in enumerate(items):
        w = word.findall((item or "").lower())
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    docs = table(spark, texts)
    for block in (contamination.BLOCK_CHARS, 400):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
        got = contamination.mark(docs, bench).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want
    assert contamination.mark(odd, bench.limit(0)).where("contaminated or n_hit > 0").count() == 0


def test_mix_meets_targets_exactly(spark, odd):
    import numpy as np

    assert mixing.targets({"a": 100, "b": 100, "c": 100, None: 100}) == {"a": 200.0, "b": 400 / 3, "c": 200 / 3, None: 200.0}
    lengths, counts = np.array([3, 5, 700]), np.array([4, 9, 2])
    for budget in (0, 1, 3, 19, 700, 711, 1457):
        take = mixing.fill(lengths, counts, budget)
        sums = {3 * a + 5 * b + 700 * c for a in range(5) for b in range(10) for c in range(3)}
        assert (take <= counts).all() and (lengths * take).sum() <= budget
        assert budget not in sums or budget - (lengths * take).sum() < 5
    texts = ["w " * (1 + i % 30) for i in range(600)]
    docs = table(spark, texts, source=[("x", "y", "z", None)[i % 4] for i in range(600)])
    got = mixing.mix(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    by = {}
    for r in got:
        total = by.setdefault(r.target, [0, r.source_size])
        total[0] += r.times * r["size"]
    assert all(abs(taken - target) <= 1 for target, (taken, _) in by.items() if target)
    assert mixing.mix(odd).count() == len(ODD) + 1
    assert mixing.mixed(odd).columns == odd.columns and mixing.mixed(docs.limit(0)).count() == 0


def test_secret_spans_match_plain_search(spark, odd):
    key = "0123456789abcdef" * 2  # made up, like all credentials here
    texts = [f'é password = "{key}" x', "token: token=abcdefghijk", "API_KEY='short'", "AKIA" + "A1" * 6 + " AKIAB",
             "😀" + key + "g" + key + "0", prose(3), f"secret:{'q' * 9} Passwd={'r' * 9}", "-----BEGIN RSA PRIVATE KEY-----"]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])

    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert {i: [s for s in v if s[1] < 3] for i, v in got.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert [s[1] for s in got[7]] == [3]
    assert secrets.trigram_query("ab?cde+") == [frozenset({frozenset({"abc", "bcd"}), frozenset({"acd"})})]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.find_secrets(odd).where("size(secrets) > 0").count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark, odd):
    texts = [prose(i % 700, 20 + i % 90) for i in range(1400)]
    docs = table(spark, texts, source=[f"s{i % 5}" for i in range(1400)], lang=[("a", "b", None)[i % 3] for i in range(1400)])
    rows = sharding.place(docs).collect()
    size, slots, homes = Counter(), {}, {}
    for r in rows:
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r["size"] == len(texts[r.doc_id]) + 1
        size[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(size) == 16 and max(size.values()) < 1.15 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    got = sharding.assign(odd, 4)
    assert got.count() == len(ODD) + 1 and got.select("shard", "slot").distinct().count() == len(ODD) + 1
    assert sharding.assign(odd.limit(0)).count() == 0
    assert sharding.place(docs, target_bytes=sum(size.values()) // 3 + 1).select("shard").distinct().count() == 3


def test_token_counts_equal_the_tokenizer_at_every_prefix(spark, odd):
    counter = tokens.TokenCounter(tokens.model_path())

    def count(text):
        return len(counter.model.encode(text))

    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "▁", "é", "日", "😀", "<s>", "ing", "\x00", ". "]
    for _ in range(300):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        table_ = counter.prefixes(text)
        exact = [count(text[:k]) for k in range(len(text) + 1)]
        assert [table_.count(k) for k in range(len(text) + 1)] == exact
        for budget in range(6):
            assert table_.longest(budget) == max(k for k, n in enumerate(exact) if n <= budget)
    got = tokens.count_tokens(odd, tokens.model_path()).collect()
    assert all(r.n_tokens == count(r.text or "") and r.over_limit == (r.n_tokens > tokens.LIMIT) for r in got)


def test_long_runs_without_spaces_are_cut_exactly_and_not_remembered():
    counter = tokens.TokenCounter(tokens.model_path())
    draw = random.Random(8)
    for letters in ("的一是不了人在有我他这中大来上", "abcdefghijklmnopqrstuvwxyz0123456789+/", ["er", "in", "tion", "😀", "ing", "e"]):
        text = "so " + "".join(draw.choice(letters) for _ in range(1500))
        exact = [len(counter.model.encode(text[:k])) for k in range(len(text) + 1)]
        table_ = counter.prefixes(text)
        assert [table_.count(k) for k in range(len(text) + 1)] == exact
        for budget in (1, 2, 40, 700, exact[-1] - 1):
            assert table_.longest(budget) == max(k for k, n in enumerate(exact) if n <= budget)
    assert sum(map(len, counter.known)) < 100


def test_languages_of_unseen_texts(spark, odd):
    kinds = {"aa": "bakelomi", "bb": "struntzchk"}
    texts, langs = [], []
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        draw = random.Random(i)
        texts.append(" ".join("".join(draw.choice(kinds[lang]) for _ in range(6)) for _ in range(12)))
        langs.append(lang)
    docs = table(spark, texts, lang=langs)
    model = language.fit(docs.where("doc_id < 200"))
    assert all(r.lang_pred == langs[r.doc_id] for r in language.identify(docs, model).collect())
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert got[0] == got[1] == got[2] == "und" and got[3] != "und"
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_languages_that_share_a_script(spark):
    import numpy as np
    import pyarrow as pa

    # common words in random order, not real sentences
    words = {
        "ru": "что это как она его только мне было вот меня еще нет ему теперь когда даже если уже или быть потом ничего они где надо",
        "uk": "що це як вона його тільки мені було ось мене ще немає йому тепер коли навіть якщо вже або бути потім нічого вони де треба",
        "hi": "और यह है कि में के लिए नहीं था एक पर भी तो हम अपने जब क्या कुछ सब बहुत लेकिन वहाँ यहाँ मुझे",
        "mr": "आणि हे आहे की मध्ये च्या साठी नाही होता एक वर पण तर आम्ही आपले जेव्हा काय काही सर्व खूप परंतु तिथे इथे मला",
        "ar": "في من على أن إلى هذا التي كان الذي لم ما مع كل بعد قبل عند هذه ذلك بين قد لا أو حتى كانت",
        "fa": "در از بر که به این را است برای نمی با هر پس پیش نزد آن میان شده یا تا بود چه گفت شود",
    }
    draw = random.Random(6)
    texts = [" ".join(draw.choices(w.split(), k=10)) for _ in range(60) for w in words.values()]
    langs = list(words) * 60
    # most text is Latin and uses every ASCII letter, digit and mark
    texts += ["".join(chr(draw.randrange(33, 127)) for _ in range(4000)) for _ in range(60)]
    langs += ["xx"] * 60
    docs = table(spark, texts, lang=langs)
    model = language.fit(docs.where("doc_id % 5 != 0"))
    got = language.identify(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in got) >= 0.97 * len(got)
    # after any context, the probabilities of all bytes sum to one
    for context in (b"", b"\xd1\x87\xd1", b"\xd1\x82\xd0\xbe", b"never seen", b" \xe0\xa4"):
        longer = language.code_lengths(pa.array([context + bytes([b]) for b in range(256)], pa.binary()), model)
        assert np.allclose(np.exp2(language.code_lengths(pa.array([context], pa.binary()), model) - longer).sum(0), 1, atol=1e-4)


def test_pipeline_runs_over_odd_rows(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert got.select("shard", "slot").distinct().count() == got.count() > 0


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_takes_nulls_repeats_extra_columns_and_nothing(spark, tmp_path, rows):
    import corpus_pipeline

    texts = [prose(i) for i in range(40)] + [None, "", "word " * 30_000] + [prose(i).upper().replace(" ", "!! ") for i in range(60)]
    base = [(i, t, (None, "en")[i % 2], (None, "a", "b")[i % 3], None) for i, t in enumerate(texts)]
    base += [base[3], (5, prose(90), "en", "a", 0), (None, prose(91), None, None, None)]
    docs = spark.createDataFrame(base if rows == "odd" else [], DOCUMENTS)
    docs = docs.selectExpr("*", "'r' as row", "1 as again", "2 as times", "'k' as key", "'d' as document", "'i' as id")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, [(i, int(i < 43), 0) for i in range(len(texts))] + [(None, 1, 0), (3, None, 0)]).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(4)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "shard", "slot"]
    found = got.collect()
    assert bool(found) == (rows == "odd") and all(r.row == "r" and r.id == "i" for r in found)
    assert not any(r.doc_id == 4 for r in found)  # a benchmark passage


def test_a_mix_takes_the_planned_words_when_an_id_has_several_texts(spark):
    texts = ["w " * (1 + i % 30) for i in range(300)]
    docs = spark.createDataFrame([(i // 3, t, "en", "ab"[i % 2], 0) for i, t in enumerate(texts)], DOCUMENTS)
    docs = docs.unionAll(docs.where("doc_id < 10"))
    planned = {"a": 0, "b": 0}
    targets = sorted({(r.source_size, r.target) for r in mixing.mix(docs).collect()})
    for r in mixing.mixed(docs).collect():
        planned[r.source] += len(r.text.split())
    assert sorted(planned.values()) == sorted(round(t) for _, t in targets)


def test_very_many_secrets_in_one_text(spark):
    # made up, like all credentials here
    text = "".join(f"x{i % 7 * 'é'} token={i:08d} " for i in range(100_000))
    want = [(m.start(), 0, m.end()) for m in re.finditer("token=[0-9]{8}", text)]
    got = secrets.find_secrets(table(spark, [text])).select("secrets").toArrow()["secrets"].combine_chunks().flatten()
    assert list(zip(*[got.field(c).to_pylist() for c in ("start", "rule", "end")], strict=True)) == want


def test_contamination_digest_of_no_items(spark, data_dir):
    row = contamination.contamination(spark, os.path.join(data_dir, "sf0.001")).where("n_items = 0").first()
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()


def test_rows_without_an_id_keep_their_place(spark):
    # the credentials are made up for the test
    docs = spark.createDataFrame([(None, "AKIA" + "Q7" * 8, "en", "a", 0), (None, prose(3), "en", "a", 0), (1, prose(3), "en", "a", 0)], DOCUMENTS)
    found = secrets.find_secrets(docs).where("size(secrets) > 0").collect()
    assert [r.doc_id for r in found] == [None]
    assert neardup.keep_one(docs).where("doc_id is null").count() == 2
    assert mixing.mixed(docs).where("doc_id is null").count() >= 2


def test_an_id_with_several_texts_keeps_each_of_them(spark):
    near = prose(22, 200)
    rows = [(1, prose(21)), (2, prose(21)), (2, near), (3, near + " end"), (4, prose(23)), (4, prose(24)), (4, prose(24))]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCUMENTS)
    want = sorted([(1, prose(21)), (2, near), (4, prose(23)), (4, prose(24))])
    assert sorted((r.doc_id, r.text) for r in neardup.keep_one(docs).collect()) == want
    assert neardup.classes(docs).where("kept").count() == len(want)

"""The corpus queries over a small folder: every column against plain Python. All texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from test_corpus import prose

from pricebook.llm import contamination, language, mixing, neardup, quality, rules, secrets, sharding, tokens, toxicity

KEY = "0123456789abcdef" * 2  # made up, like all credentials here


def make_texts():
    draw = random.Random(12)
    texts = [prose(i, 60 + i % 90) for i in range(260)]
    for i in range(0, 200, 4):
        texts[i] = texts[i].upper().replace(" ", " ##$ ")
    texts[5] += f' password="{KEY}" {KEY}'
    texts[6] += " AKIA" + "B2" * 8
    texts[7] = "\n".join(["one line here"] * 30)
    texts[8] = prose(9, 60 + 9 % 90)
    texts += [None, "", "é 日本 😀", "12 34", " ".join(draw.choice(["ab", "cd"]) for _ in range(6000))]
    return texts


TEXTS = make_texts()
SOURCES = [(None, "web", "wiki", "code")[i % 4] for i in range(len(TEXTS))]
WORDS = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en" if i % 4 else "xx", SOURCES[i], 0) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{where}/documents.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 9 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 20))], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return str(where)


def by_id(frame):
    rows = frame.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    return {r.doc_id: r for r in rows}


def fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds


def test_quality(spark, folder):
    for i, r in by_id(quality.quality_scores(spark, folder)).items():
        assert r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_rules(spark, folder):
    for i, r in by_id(rules.rule_verdicts(spark, folder)).items():
        words, lines = WORDS[i], [x for x in (TEXTS[i] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", TEXTS[i] or "")) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_mix(spark, folder):
    got = by_id(mixing.source_mix(spark, folder))
    sizes = Counter()
    for words, source in zip(WORDS, SOURCES, strict=True):
        sizes[source] += len(words)
    targets, taken = mixing.targets(dict(sizes)), Counter()
    for i, r in got.items():
        assert (r["size"], r.source_size) == (len(WORDS[i]), sizes[SOURCES[i]])
        assert r.target == pytest.approx(targets[SOURCES[i]]) and r.taken in (0, r["size"], 2 * r["size"])
        taken[SOURCES[i]] += r.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in sizes)


def test_toxicity_and_near_duplicates(spark, folder):
    for r in by_id(toxicity.toxicity_grades(spark, folder)).values():
        assert r.severity >= 0 and isinstance(r.toxic, bool)
    for i, r in by_id(neardup.near_duplicates(spark, folder)).items():
        assert (r.class_id, r.kept) == ((8, False) if i == 9 else (i, True))


def test_secrets(spark, folder):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, r in by_id(secrets.secret_spans(spark, folder)).items():
        text = TEXTS[i] or ""
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 8]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans = ",".join(s for _, _, s in sorted(found))
        assert r.spans == spans and r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(f[1] == kind for f in found) for kind in range(3))


def test_shards(spark, folder):
    slots = {}
    for i, r in by_id(sharding.document_shards(spark, folder)).items():
        data = (TEXTS[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_tokens(spark, folder):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokens.model_path())
    for i, r in by_id(tokens.token_counts(spark, folder)).items():
        n = len(model.encode(TEXTS[i] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 4096)


def test_languages(spark, folder):
    for i, r in by_id(language.languages(spark, folder)).items():
        letters = any(c.isalpha() for c in TEXTS[i] or "")
        assert r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1
        assert r.lang_pred in (("en", "xx") if letters else ("und",))


def test_contamination(spark, folder):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    item = word.findall(prose(3, 20).lower())
    windows = {tuple(item[k : k + 13]) for k in range(len(item) - 12)}
    for i, r in by_id(contamination.contamination(spark, folder)).items():
        words = word.findall((TEXTS[i] or "").lower())
        hit = {k + j for k in range(len(words) - 12) if tuple(words[k : k + 13]) in windows for j in range(13)}
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (
            len(words), len(hit), int(bool(hit)), bool(hit) and 20 * len(hit) >= len(words))
        assert r.items_sha256 == hashlib.sha256(b"1" if hit else b"").hexdigest()

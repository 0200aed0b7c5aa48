"""Secrets in texts: regular expressions behind a trigram index.

Each rule's expression gives a Boolean trigram query: the trigrams that any text it
matches must hold. An inverted index lists the documents of each trigram in use.
Intersecting the postings leaves few candidates for a rule, and only they are
searched with its expression. An expression without mandatory trigrams (a run of
hexadecimal digits, say) searches every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import read, staged

#: A run of characters with more spellings than this is cut in two.
MOST_SPELLINGS = 64
#: Matches whose places are added up together.
CHUNK = 256


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # the same matches as shorter runs dropped afterwards, found faster
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

#: Any of these sets of trigrams, each as a whole.
Clause = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> list[Clause]:
    """What a matching text must hold, in lower case: one alternative of every clause. Empty: anything may match."""
    return _clauses(regex.parse(pattern))


def _spellings(item) -> set[str] | None:
    """All texts that a part of an expression matches; None if there are too many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN:
        parts = [_spellings(x) for x in value]
    elif kind is op.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
    elif kind is op.SUBPATTERN:
        return _joined(value[3])
    elif kind is op.MAX_REPEAT and value[1] in (0, 1, 2):
        one = _joined(value[2])
        parts = [None if one is None else {"".join(x) for x in product(one, repeat=n)} for n in range(value[0], value[1] + 1)]
    elif kind is op.AT:
        return {""}
    else:
        return None
    if any(p is None for p in parts) or sum(map(len, parts)) > MOST_SPELLINGS:
        return None
    return set().union(*parts)


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = _spellings(item)
        if more is None or len(out) * len(more) > MOST_SPELLINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _clauses(items) -> list[Clause]:
    """Clauses of parts in sequence: neighbours with few spellings are spelt out together."""
    out: list[Clause] = []
    run = {""}
    for item in [*items, None]:
        more = None if item is None else _spellings(item)
        if more is not None and len(run) * len(more) <= MOST_SPELLINGS:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            out.append(frozenset(s for s in sets if not any(other < s for other in sets)))
        run = more or {""}
        if item and more is None:
            kind, value = item
            if kind is op.SUBPATTERN:
                out += _clauses(value[3])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                out += _clauses(value[2])
    return out


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id): the documents whose text holds each of ``trigrams``, in either case."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return staged(folded.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id"), "postings")


def candidates(index: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document's postings satisfy."""
    found = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))

    def holds(needed: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(needed)]), "found")) == 0

    kinds = []
    for kind, clauses in queries.items():
        fits = F.lit(True)
        for clause in clauses:
            either = F.lit(False)
            for needed in sorted(clause, key=sorted):
                either = either | holds(needed)
            fits = fits & either
        kinds.append(F.when(fits, F.lit(kind)))
    return found.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Places of a rule's matches, in characters: the pieces between matches and the matches alternate.

    Places are added up within chunks of CHUNK matches and then over chunks, because
    a sum that grows an array copies it at every step.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"))

    def length(part: Column) -> Column:
        return part["gap"] + F.coalesce(part["match"], F.lit(0))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + length(part)
        span = F.array(F.struct((state["at"] + part["gap"]).alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def in_chunk(chunk: Column, start: Column) -> Column:
        nothing = F.struct(start.alias("at"), F.array().cast("array<struct<start:int,rule:int,end:int>>").alias("spans"))
        return F.aggregate(chunk, nothing, add, lambda s: s["spans"])

    def over_chunks(chunks: Column) -> Column:
        lengths = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda n, part: n + length(part)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))
        return _bound(starts, lambda s: F.flatten(F.transform(chunks, lambda chunk, k: in_chunk(chunk, F.get(s, k)))))

    def cut(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(CHUNK))
        return F.transform(firsts, lambda first: F.slice(parts, first, F.lit(CHUNK)))

    return _bound(parts, lambda p: _bound(cut(p), over_chunks))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, rule, end), in this order; ``rule`` numbers ``rules`` from 0.

    Places count characters, the end is exclusive. Null texts count as empty. A
    column ``secrets`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    trigrams = sorted({t for clauses in indexed.values() for clause in clauses for needed in clause for t in needed})
    own = [c for c in docs.columns if c != "secrets"]
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    text = F.coalesce("text", F.lit(""))
    if indexed:
        chosen = staged(candidates(trigram_index(docs, trigrams), indexed), "candidates")
        chosen = chosen.withColumnRenamed("doc_id", "_id").withColumnRenamed("kinds", "_kinds")
        rows = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]), "left")
    else:
        rows = docs.withColumn("_kinds", F.array().cast("array<string>"))
    found = [
        F.when(F.array_contains("_kinds", r.kind) if r.kind in indexed else text.rlike(r.pattern), _spans(text, r, k)).otherwise(none)
        for k, r in enumerate(rules)
    ]
    return rows.select(*[docs[c] for c in own], F.array_sort(F.concat(*found)).alias("secrets"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    one = F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"]))
    return F.array_join(one, ",")


def secret_spans(spark, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    numbers = F.transform("secrets", lambda s: s["rule"])
    counts = [(F.size(numbers) - F.size(F.array_remove(numbers, k))).cast("long").alias(f"n_{r.kind}")
              for k, r in enumerate(BASE_RULES)]
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base, RULES).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets"), RULES).alias("spans"))

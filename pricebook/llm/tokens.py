"""Exact token counts at every prefix of a text.

The tokenizer never joins a piece across the start of a new word (a word with the
spaces before it), so counts add up: the count of a prefix that ends at a word is
the count up to the word before plus the tokens of the word. This recurrence fills
a table of counts for all word ends of a text in one pass, and each different word
is encoded once. Truncation and budget questions read the table.

A prefix that ends inside a word is counted from the pieces of that one word. Pieces
follow each other in an encoding if and only if each two neighbours do so alone. So
the first pieces of a word stay, and only the last few before the cut are encoded
anew, from a piece that comes out the same again. A word may be as long as the text,
as in scripts without spaces.
"""

from __future__ import annotations

import os
import re
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import on_workers, read

#: Bytes of words whose counts a worker remembers, with what a dictionary entry takes; longer words are not remembered.
REMEMBERED, ENTRY, LONG_WORD = 64 << 20, 100, 64
LIMIT = 4096

#: A word and the spaces before it. The tokenizer writes a space as U+2581, so that character counts as one.
_WORD = re.compile(r"[ ▁]*[^ ▁]+|[ ▁]+")
#: Characters that begin with a piece for a single byte: none with the later bytes of a character.
_BYTE_PIECES = {f"<0x{b:02X}>": int(not 0x80 <= b < 0xC0) for b in range(256)}
#: Edits a model file so that no space is put before a text: normalizer_spec { add_dummy_prefix: false }.
_AS_IS = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class PrefixCounts:
    """Token counts of all prefixes that end at a word: ``counts[i]`` tokens up to character ``ends[i]``."""

    text: str
    ends: list[int]
    counts: list[int]
    counter: TokenCounter

    @property
    def total(self) -> int:
        return self.counts[-1]

    def count(self, end: int) -> int:
        """Tokens of ``text[:end]``."""
        at = bisect_right(self.ends, end) - 1
        rest = end - self.ends[at]
        return self.counts[at] + (self._inside(at).count(rest + (at == 0)) if rest else 0)

    def longest(self, budget: int) -> int:
        """The longest prefix, in characters, that takes at most ``budget`` tokens."""
        at = len(self.counts) - 1
        while at and self.counts[at] > budget:
            at = bisect_right(self.counts, budget, hi=at) - 1
        if at == len(self.ends) - 1:
            return self.ends[at]
        return max(self.ends[at] + self._inside(at).longest(budget - self.counts[at]) - (at == 0), 0)

    def _inside(self, at: int) -> WordPieces:
        """The word after ``ends[at]``; the first has a space before it that the text lacks."""
        return self.counter.pieces((" " if at == 0 else "") + self.text[self.ends[at] : self.ends[at + 1]])


class WordPieces:
    """The pieces of one word, for counts of its prefixes."""

    def __init__(self, word: str, encode: Callable[[str], list[str]], reach: int):
        self.word, self.encode, self.reach = word, encode, reach
        self.pieces = encode(word)
        self.ends = list(accumulate((_BYTE_PIECES.get(p, len(p)) for p in self.pieces), initial=0))

    def count(self, end: int) -> int:
        """Tokens of the first ``end`` characters."""
        at = bisect_right(self.ends, end) - 1
        if self.ends[at] == end:
            return at
        back = 16
        while True:
            # not between the bytes of a character
            start = bisect_right(self.ends, self.ends[max(at - back, 0)]) - 1
            again = self.encode(self.word[self.ends[start] : end])
            if start == 0 or again[0] == self.pieces[start]:
                return start + len(again)
            back *= 4

    def longest(self, budget: int) -> int:
        """The longest prefix, in characters, that takes at most ``budget`` tokens, fewer than the word has.

        A prefix takes more tokens than the one without its last piece. So once as many
        prefixes in a row as a piece has characters are too long, all later ones are.
        """
        fits = budget
        while self.ends[fits] == self.ends[fits + 1]:  # between the bytes of a character
            fits -= 1
        best = end = self.ends[fits]
        while end < min(best + self.reach, len(self.word)):
            end += 1
            if self.count(end) <= budget:
                best = end
        return best


class TokenCounter:
    """Counts tokens with a SentencePiece model, without begin and end tokens."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.known: dict[str, int] = {}
        self.known_bytes = 0
        as_is = sentencepiece.SentencePieceProcessor(model_proto=self.model.serialized_model_proto() + _AS_IS)
        reach = max(len(as_is.id_to_piece(i)) for i in range(as_is.get_piece_size()))
        #: The pieces of a word; the last word is remembered.
        self.pieces = lru_cache(maxsize=1)(lambda word: WordPieces(word, lambda text: as_is.encode(text, out_type=str), reach))

    def _counts(self, words: list[str]) -> list[int]:
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if not new:
            return [known[w] for w in words]
        # the library puts one space before what it encodes, and none before nothing
        got = self.model.encode([w[1:] for w in new], num_threads=1)
        counts = {w: len(t) or 1 for w, t in zip(new, got, strict=True)}
        found = [counts.get(w) or known[w] for w in words]
        short = {w: n for w, n in counts.items() if len(w) <= LONG_WORD}
        size = sum(map(sys.getsizeof, short)) + ENTRY * len(short)
        if self.known_bytes + size > REMEMBERED:
            known.clear()
            self.known_bytes = 0
        if size <= REMEMBERED:
            known.update(short)
            self.known_bytes += size
        return found

    def prefixes(self, text: str | None) -> PrefixCounts:
        """The table of one text; null counts as empty."""
        text = text or ""
        words = _WORD.findall(" " + text) if text else []
        ends = list(accumulate(map(len, words), initial=0))
        return PrefixCounts(text, [max(e - 1, 0) for e in ends], list(accumulate(self._counts(words), initial=0)), self)


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_tokens``, ``over_limit`` and ``cut`` (characters that fit into ``limit`` tokens).

    Columns of these names are replaced. ``model_file`` is read by the driver and
    sent to the workers. Null texts count as empty, with no token.
    """
    spark = docs.sparkSession
    on_workers(spark)
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.arrow_udf("n_tokens long, over_limit boolean, cut long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(SparkFiles.get(name))
        for texts in batches:
            rows = []
            for text in texts:
                table = counter.prefixes(text.as_py())
                over = table.total > limit
                rows.append((table.total, over, table.longest(limit) if over else len(table.text)))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            kinds = (pa.int64(), pa.bool_(), pa.int64())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["n_tokens", "over_limit", "cut"])

    names = ["n_tokens", "over_limit", "cut"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*own, counted("text").alias("_tokens")).select(*own, *[F.col(f"_tokens.{n}").alias(n) for n in names])


def token_counts(spark, tables_dir: str) -> DataFrame:
    """Size and token count of every document."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, model_path()).select("doc_id", "n_bytes", "n_tokens", "over_limit", "cut")

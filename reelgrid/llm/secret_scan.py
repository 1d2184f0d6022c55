"""Credential search with a trigram index in front of regular expressions.

A rule's regular expression is turned into a Boolean query over the
trigrams that any match must contain.  Documents are indexed segment by
segment: each run of documents gets its own inverted index (trigram to rows)
over the trigrams the rules ask for, the rules' postings are intersected
there, and only the documents left over are searched with the expression
itself.  A rule without a mandatory trigram searches every document.  As an
index segment lives and dies inside one task, nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.arrow_text import text_segments, utf8
from reelgrid.session import ship_package


@dataclass(frozen=True)
class Rule:
    """One kind of secret: matches whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    min_length: int = 1

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.ignore_case else 0)


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              ignore_case=True, group=2, min_length=6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
# Formats that their issuers publish so that scanners can find them.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + ISSUER_RULES

SECRETS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

# A stretch of a pattern that can spell more strings than this is treated as free text.
MAX_SPELLINGS = 64


def _spellings(kind, arg) -> set[str] | None:
    """All strings a parsed element can match, or None when they are too many."""
    if kind is op.LITERAL:
        return {chr(arg)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(a) for _, a in arg}
    if kind is op.SUBPATTERN:
        return _product(arg[3])
    if kind is op.BRANCH:
        branches = [_product(b) for b in arg[1]]
        return None if None in branches else set().union(*branches)
    if kind is op.MAX_REPEAT and arg[1] == 1:
        once = _product(arg[2])
        return None if once is None else once | ({""} if arg[0] == 0 else set())
    return None


def _product(items) -> set[str] | None:
    words = {""}
    for kind, arg in items:
        more = _spellings(kind, arg)
        if more is None or len(words) * len(more) > MAX_SPELLINGS:
            return None
        words = {a + b for a in words for b in more}
    return words


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """The trigrams any match must hold, in lower case: all of the clauses, each by one of its sets.

    An empty list means that the pattern has no mandatory trigram.
    """
    runs, current = [], {""}

    def walk(items):
        nonlocal current
        for kind, arg in items:
            words = _spellings(kind, arg)
            if words is not None and len(current) * len(words) <= MAX_SPELLINGS:
                current = {a + b for a in current for b in words}
                continue
            runs.append(current)
            current = words or {""}
            if words is None and kind is op.SUBPATTERN:
                walk(arg[3])

    walk(_parser.parse(pattern))
    clauses = []
    for words in [*runs, current]:
        if min(map(len, words)) >= 3:
            sets = {frozenset(w[i:i + 3].lower() for i in range(len(w) - 2)) for w in words}
            clauses.append({s for s in sets if not any(other < s for other in sets)})
    return clauses


# ASCII with letters folded to lower case; other bytes share code 0, which no trigram asks for.
_FOLD = np.array([ord(chr(b).lower()) if b < 128 else 0 for b in range(256)], dtype=np.uint32)


def _code(trigram: str) -> int:
    a, b, c = trigram.encode("ascii")
    return a << 14 | b << 7 | c


class SegmentIndex:
    """Inverted index of one run of texts over a fixed set of trigrams."""

    def __init__(self, texts: pa.Array, trigrams: set[str]):
        self.n_rows = len(texts)
        data, offsets = utf8(texts)
        self._rows: dict[int, np.ndarray] = {}
        if len(data) < 3 or not trigrams:
            return
        wanted = np.zeros(1 << 21, dtype=bool)
        wanted[[_code(t) for t in trigrams]] = True
        folded = _FOLD[data]
        codes = folded[:-2] << 14 | folded[1:-1] << 7 | folded[2:]
        at = np.flatnonzero(wanted[codes])
        rows = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 2 < offsets[rows + 1]
        posted = np.unique(codes[at[inside]].astype(np.int64) * self.n_rows + rows[inside])
        keys, starts = np.unique(posted // self.n_rows, return_index=True)
        self._rows = dict(zip(keys.tolist(), np.split(posted % self.n_rows, starts[1:])))

    def postings(self, trigram: str) -> np.ndarray:
        return self._rows.get(_code(trigram), np.zeros(0, np.int64))

    def candidates(self, query: list[set[frozenset[str]]]) -> np.ndarray:
        """Rows that satisfy a trigram query; all rows when it is empty."""
        left = np.ones(self.n_rows, dtype=bool)
        for clause in query:
            fits = np.zeros(self.n_rows, dtype=bool)
            for trigrams in clause:
                hits = np.zeros(self.n_rows, dtype=np.int64)
                for t in trigrams:
                    hits[self.postings(t)] += 1
                fits |= hits == len(trigrams)
            left &= fits
        return np.flatnonzero(left)


def _searcher(rules: Sequence[Rule]):
    """A function from a text column to each row's sorted (start, rule number, end) list."""
    compiled = [re.compile(r.pattern, r.flags) for r in rules]
    queries = [trigram_query(r.pattern) for r in rules]
    # Codes are 7-bit, so a trigram outside ASCII cannot be posted: such a rule reads every text.
    queries = [q if all(t.isascii() for c in q for s in c for t in s) else [] for q in queries]
    trigrams = {t for q in queries for clause in q for s in clause for t in s}

    def search(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        index = SegmentIndex(texts, trigrams)
        whole: dict[int, str] = {}
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for k, (rule, regex, query) in enumerate(zip(rules, compiled, queries)):
            for row in index.candidates(query).tolist():
                text = whole.get(row)
                if text is None:
                    text = whole[row] = texts[row].as_py() or ""
                found[row] += [(m.start(), k, m.end()) for m in regex.finditer(text)
                               if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
        return [sorted(x) for x in found]

    return search


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``secrets``, its matches by start, then rule order.

    Offsets count code points and the end is exclusive.  Matches of one rule
    never overlap; those of different rules may.  A null or empty text has an
    empty list; repeated rows are searched one by one; other columns are not read.
    """
    ship_package(documents.sparkSession)
    rules = tuple(rules)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _searcher(rules)
        for part in text_segments(batches):
            secrets = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in row]
                       for row in search(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(secrets, _ARROW_SECRETS)],
                                             names=[id_col, "secrets"])

    source = documents.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    return source.mapInArrow(scan, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, secrets {SECRETS_TYPE}")


def redact_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                   mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mark``.

    Overlapping matches are replaced together by one mark.  Null texts stay null.
    """
    ship_package(documents.sparkSession)
    rules, at = tuple(rules), documents.columns.index(text_col)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _searcher(rules)
        for part in text_segments(batches, column=at):
            texts = part.column(at).to_pylist()
            for row, matches in enumerate(search(part.column(at))):
                if not matches:
                    continue
                text, pieces, end = texts[row], [], 0
                for a, _, b in matches:
                    if a >= end:
                        pieces += [text[end:a], mark]
                    end = max(end, b)
                texts[row] = "".join([*pieces, text[end:]])
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return documents.mapInArrow(clean, documents.schema)

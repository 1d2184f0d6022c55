"""Byte-pair encoding as a streaming transducer with bounded lookahead.

Whether a token is final depends only on the bytes that can still merge into
it.  A merge can be pre-empted by an earlier merge to its right, that one by a
still earlier one further right, and so on; the merge list therefore fixes how
far such a chain can reach.  ``MergeTable.lookahead`` is that reach in bytes.
The encoder holds a window of a few times the lookahead, emits every token
that ends before it, and never looks back, so a word of any length takes
constant memory.  Long parts of a text and those with an apostrophe or wide
white space go this way; ordinary words are merged whole, many at a time,
which gives the same ids in less time.  Decoding feeds the tokens' bytes to an incremental UTF-8
decoder.  Both give the ids and texts of the ``tokenizers`` library.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.arrow_text import text_segments
from reelgrid.session import ship_package

# The byte-level pre-tokenizer's pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space in front of more white space or the end: there the text cannot be cut at its single spaces.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_GAP = re.compile(f" (?:[{_WHITE}]|\\Z)")
_CUT = re.compile(f"(?= [^{_WHITE}])")

# Memory for the encoded parts that a worker remembers, in each of two generations, and their greatest length.
CACHE_BYTES = 40 << 20
CACHED_CHARS = 48
# What Python keeps for a remembered part besides its characters and ids.
PART_BYTES = 180
NO_MERGE = np.int32(2**31 - 1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """A byte-level vocabulary: merges by rank, each token's bytes, special tokens and the lookahead."""

    def __init__(self, definition: str):
        """``definition`` is the content of a ``tokenizers`` JSON file."""
        content = json.loads(definition)
        model, symbols = content["model"], byte_symbols()
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}
        self.bytes = {i: bytes(symbols[c] for c in (token.removesuffix(suffix) or token))
                      for token, i in vocab.items() if token not in self.special}
        # First ids of a byte inside a word and at its end.
        self.single, self.final = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for symbol, b in symbols.items():
            self.single[b], self.final[b] = vocab[symbol], vocab[symbol + suffix]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        # Reach right of a token: of merges that may still take it, and of those that may take its last part.
        taken, inner = defaultdict(int), defaultdict(int)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merges[a, b] = (rank, whole)
            reach = max(taken[b], inner[b])
            inner[whole] = max(inner[whole], reach)
            taken[a] = max(taken[a], len(self.bytes[b]) + reach)
        self.lookahead = max([0, *taken.values(), *inner.values()])
        self.window = 2 * (self.lookahead + max(map(len, self.bytes.values())))
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        self._index()

    def _index(self) -> None:
        """Lay the merges out as an open-addressing hash table that arrays can look up."""
        self._keys, self._ranks = np.full(1 << 20, -1, np.int64), np.full(1 << 20, NO_MERGE, np.int32)
        self._whole = np.array([whole for _, whole in self.merges.values()] or [0], np.int32)
        pairs = np.array(list(self.merges) or np.zeros((0, 2)), np.int64)
        keys, ranks = pairs[:, 0] << 32 | pairs[:, 1], np.arange(len(pairs), dtype=np.int32)
        slots = self._slots(pairs[:, 0], pairs[:, 1])
        while len(keys):
            free = self._keys[slots] == -1
            first = np.zeros(len(keys), bool)
            first[np.unique(np.where(free, slots, -1), return_index=True)[1]] = True
            now = free & first
            self._keys[slots[now]], self._ranks[slots[now]] = keys[now], ranks[now]
            keys, ranks, slots = keys[~now], ranks[~now], slots[~now] + 1 & (1 << 20) - 1

    @staticmethod
    def _slots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 0x9E3779B1 + b * 0x85EBCA77 >> 7) & (1 << 20) - 1

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge rank of every pair of tokens, ``NO_MERGE`` where they do not merge."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        keys, slots = a << 32 | b, self._slots(a, b)
        held = self._keys[slots]
        ranks = np.where(held == keys, self._ranks[slots], NO_MERGE)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = slots[open_] + 1 & (1 << 20) - 1
            held = self._keys[slots[open_]]
            hit = held == keys[open_]
            ranks[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return ranks

    def merge_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words at once, and the number of ids of each.

        ``data`` holds the words' bytes and ``sizes`` their lengths.  Every pass
        applies to each word its lowest-ranked merge, wherever it occurs, and
        looks up only the pairs that this changed.
        """
        tokens, word = self.single[data], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        tokens[ends] = self.final[data[ends]]
        ranks = np.full(len(tokens), NO_MERGE, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self.ranks(tokens[inside], tokens[inside + 1])
        done = [(word[:0], tokens[:0])]
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            over = best == NO_MERGE
            done.append((word[over], tokens[over]))
            at = (ranks == best) & ~over
            if (at[1:] & at[:-1]).any():
                # In a run such as "aaaa" the pairs overlap: every second one counts, from the left.
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(at & ~np.roll(at, 1), place, 0))
                at &= (place - run) % 2 == 0
            merged = np.flatnonzero(at)
            tokens[merged] = self._whole[ranks[merged]]
            left = ~over
            left[merged + 1] = False
            moved = np.cumsum(left)[merged] - 1
            tokens, word, ranks = tokens[left], word[left], ranks[left]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            ranks[changed] = NO_MERGE
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.ranks(tokens[changed], tokens[changed + 1])
        word, tokens = (np.concatenate(x) for x in zip(*done))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a short run, lowest rank first."""
        merges, none = self.merges, (len(self.merges), -1)
        while len(tokens) > 1:
            found = [merges.get(pair, none) for pair in zip(tokens, tokens[1:])]
            best = min(found)
            if best is none:
                break
            out, i, n = [], 0, len(found)
            while i < n:
                if found[i] is best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(tokens[i])
                    i += 1
            if i == n:
                out.append(tokens[n])
            tokens = out
        return tokens

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Token ids of one word's bytes, each emitted as soon as no later byte can change it."""
        held: list[int] = []
        for b in data:
            held.append(b)
            if len(held) == self.window:
                done = 0
                for token in self._merge(self.single[held].tolist()):
                    end = done + len(self.bytes[token])
                    if end > self.window - self.lookahead:
                        break
                    yield token
                    done = end
                del held[:done]
        if held:
            yield from self._merge([*self.single[held[:-1]].tolist(), int(self.final[held[-1]])])


class PartCache:
    """Packed 32-bit ids of the parts that texts are cut into; parts seen lately are remembered.

    ``encode_parts`` gets the unknown parts of many texts at once.  Two
    generations of at most ``cache_bytes`` each are held.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]], cache_bytes: int = CACHE_BYTES):
        self._encode_parts, self._most, self._size = encode_parts, cache_bytes, 0
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        if self._size > self._most:
            self._known, self._older, self._size = {}, self._known, 0
        known, older = self._known, self._older
        unknown = set().union(*texts) - known.keys()
        back = unknown & older.keys()
        known.update((part, older[part]) for part in back)
        fresh = list(unknown - back)
        known.update(zip(fresh, self._encode_parts(fresh)))
        self._size += sum(PART_BYTES + len(part) + len(known[part]) for part in unknown if len(part) <= CACHED_CHARS)
        ids = [b"".join(map(known.__getitem__, parts)) for parts in texts]
        for part in fresh:
            if len(part) > CACHED_CHARS:
                del known[part]
        return ids


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """1 for letters, 2 for numbers, 3 for white space and 0 for the rest of all code points."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for kind, pattern in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\s+")):
        for run in regex.finditer(pattern, everything):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def encode_parts(table: MergeTable, parts: list[str], words: regex.Pattern, number: int) -> list[bytes]:
    """Packed ids of parts of texts, which ``words`` cuts into words of letters, numbers or signs.

    ``number`` is how many digits make a word at most (0: any).  Parts with an
    apostrophe, which may begin a contraction, or with wide white space are
    cut by the pattern itself; so are long ones, whose words are streamed.
    """
    joined = "".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(lengths) - lengths
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[points]
    first = np.zeros(len(points) + 1, bool)
    first[starts] = True
    first = first[:-1]
    odd = points == 39
    odd[1:] |= (kinds[1:] == 3) & (kinds[:-1] == 3) & ~first[1:]
    odd = np.flatnonzero(np.add.reduceat(np.append(odd, False), starts) * (lengths > 0) + (lengths > table.window // 4)) \
        if len(parts) else np.zeros(0, np.int64)
    lead = np.flatnonzero((points[:-1] == 32) & ~first[1:])
    kinds[lead] = kinds[lead + 1]  # a leading space belongs to the word behind it
    first[1:] |= kinds[1:] != kinds[:-1]
    if number == 1:
        first |= kinds == 2
    begins = np.flatnonzero(first)
    width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    sizes = np.add.reduceat(width, begins) if len(begins) else width
    data = np.frombuffer(joined.encode(), np.uint8)
    part = np.searchsorted(starts, begins, side="right") - 1
    if len(odd):
        plain = ~np.isin(part, odd)
        data, sizes, part = data[np.repeat(plain, sizes)], sizes[plain], part[plain]
    tokens, counts = table.merge_words(data, sizes)
    packed = tokens.astype("<i4").tobytes()
    ends = 4 * np.cumsum(np.bincount(part, weights=counts, minlength=len(parts)).astype(np.int64))
    result = [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
    for i in odd.tolist():
        result[i] = b"".join(np.fromiter(table.stream(w.encode()), np.int32).tobytes() for w in words.findall(parts[i]))
    return result


class Encoder:
    """Encodes texts as the library does, special tokens in them included."""

    def __init__(self, definition: str):
        self.table = MergeTable(definition)
        names = sorted(self.table.special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._cache = PartCache(lambda parts: encode_parts(self.table, parts, WORDS, number=0))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        sections = [self._special.split(t) if self._special else [t] for t in texts]
        # A text is cut before every single space, where no word of the pattern can begin earlier.
        cut = self._cache.encode([
            _spaced(section) for text in sections for section in text[::2]])
        result, at = [], 0
        for text in sections:
            mine = cut[at:at + (len(text) + 1) // 2]
            at += len(mine)
            names = [np.int32(self.table.special[s]).tobytes() for s in text[1::2]]
            result.append(mine[0] + b"".join(a + b for a, b in zip(names, mine[1:])))
        return result


def _spaced(text: str) -> list[str]:
    """The text cut before every space that a visible character follows."""
    if not _WIDE_GAP.search(text):
        head, *rest = text.split(" ")
        return [head, *[" " + part for part in rest]] if head else [" " + part for part in rest]
    return _CUT.split(text)


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> Encoder:
    """One encoder per worker process, so that later tasks find its cache filled."""
    return Encoder(definition)


def decode_ids(table: MergeTable, ids: np.ndarray, step: int = 1 << 14) -> str:
    """Text of a token sequence; bytes that are no UTF-8 become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    texts = [decoder.decode(b"".join(map(table.bytes.__getitem__, ids[i:i + step].tolist())))
             for i in range(0, len(ids), step)]
    return "".join([*texts, decoder.decode(b"", final=True)])


def encode(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """One row per document: ``id_col`` and ``tokens``, the ids of its whole text.

    With ``decoded`` the same pass decodes them again, into a column of that
    name, so that a check of the round trip needs no second set of workers.

    ``definition`` is the content of the tokenizer's JSON file, so workers need
    no copy of the file.  A null text is encoded as an empty one: no tokens.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition)
        for part in text_segments(batches):
            ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            columns = {id_col: part.column(0), "tokens": tokens}
            if decoded:
                columns["decoded"] = pa.array([decode_ids(encoder.table, np.frombuffer(x, np.int32)) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    source = documents.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, tokens array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, definition: str, tokens_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """The rows of ``encoded`` with ``tokens_col`` replaced by its text; null tokens give an empty text."""
    ship_package(encoded.sparkSession)
    others = [c for c in encoded.columns if c != tokens_col]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder_of(definition).table
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = [decode_ids(table, row.values.to_numpy(zero_copy_only=False)) if row.is_valid else ""
                         for row in part.column(len(others))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=[*others, text_col])

    source = encoded.select(*[F.col(f"`{c}`") for c in others], tokens_col)
    return source.mapInArrow(run, source.drop(tokens_col).withColumn(text_col, F.lit("")).schema)

"""Language identification in two steps: first the family, then the language within it.

Separating English from Spanish is easy; separating Spanish from Portuguese
needs weights of its own.  So one set of linear support vector machines picks
the language family, and one machine per pair of sister languages decides
inside the family.  Features are frequencies of hashed byte trigrams of the
whole text, with case, digits and punctuation folded away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.arrow_text import text_segments, utf8
from reelgrid.session import ship_package

# ISO 639-1 codes of languages with close relatives; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"

BUCKETS = 1 << 12
# Rows per language that training reads at most; every language is sampled alike.
SAMPLE_PER_LANGUAGE = 500
_FREQUENCY_SCALE = 50.0

# Letters 1-26 in either case, bytes of non-ASCII characters 27 and up, anything else 0.
_CLASS = np.array([b % 32 if chr(b).isalpha() and b < 128 else b - 101 if b >= 128 else 0
                   for b in range(256)], dtype=np.uint32)


def _buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each position's trigram bucket; bucket 0 holds what carries no letters or leaves its row."""
    codes = np.zeros(len(data), dtype=np.int64)
    if len(data) > 2:
        c = _CLASS[data]
        mixed = (c[:-2] * np.uint32(160) + c[1:-1]) * np.uint32(160) + c[2:]
        codes[:-2] = np.where(mixed == 0, 0, 1 + (mixed * np.uint32(2654435761) >> np.uint32(7)) % np.uint32(BUCKETS - 1))
    ends = offsets[1:][np.diff(offsets) > 0]
    codes[ends - 1] = 0
    codes[np.maximum(ends - 2, 0)] = 0
    return codes


def _lettered(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter."""
    return np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], dtype=bool)


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@dataclass(frozen=True)
class LanguageModel:
    """Pairwise linear machines over families and over the languages of one family."""

    languages: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]  # a positive margin speaks for the first name
    weights: np.ndarray  # BUCKETS rows, one column per pair
    bias: np.ndarray

    def _winner(self, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most-voted name of each row and how surely it beat its closest rival (0 to 1)."""
        if len(names) == 1:
            return np.zeros(len(margins), np.int64), np.ones(len(margins))
        votes = np.zeros((len(margins), len(names)))
        least = np.full((len(margins), len(names)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            if a in names and b in names:
                for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    i = names.index(name)
                    votes[:, i] += margin > 0
                    least[:, i] = np.minimum(least[:, i], margin)
        sure = 1 / (1 + np.exp(-np.clip(2 * least, -50, 50)))
        best = np.argmax(votes + sure / 2, axis=1)
        return best, sure[np.arange(len(best)), best]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        data, offsets = utf8(texts)
        sizes = np.diff(offsets)
        margins = np.zeros((len(texts), len(self.pairs)))
        if len(data) and self.pairs:
            codes, rows = _buckets(data, offsets), np.flatnonzero(sizes)
            counted = np.maximum(np.add.reduceat((codes > 0).astype(np.int64), offsets[rows]), 1)
            for k in range(len(self.pairs)):
                total = np.add.reduceat(self.weights[:, k][codes], offsets[rows])
                margins[rows, k] = total / counted * _FREQUENCY_SCALE
        margins += self.bias
        families = sorted({family_of(x) for x in self.languages})
        family, score = self._winner(families, margins)
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        for i, name in enumerate(families):
            members, mine = [x for x in self.languages if family_of(x) == name], np.flatnonzero(family == i)
            which, sure = self._winner(members, margins[mine])
            names[mine], score[mine] = np.array(members, dtype=object)[which], score[mine] * sure
        silent = ~_lettered(texts)
        names[silent], score[silent] = UNDETERMINED, 0.0
        return names.tolist(), score


def _svm(x: np.ndarray, y: np.ndarray, epochs: int = 12, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Averaged stochastic sub-gradient descent on the hinge loss, classes weighted alike."""
    rng = np.random.default_rng(7)
    w, mean, step = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), 0
    weight = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            wrong = y[i] * (x[i] @ w[:-1] + w[-1]) < 1
            w[:-1] *= 1 - rate * penalty
            if wrong:
                push = min(rate, 1.0) * weight[i] * y[i]
                w[:-1] += push * x[i]
                w[-1] += push
            mean += (w - mean) / step
    return mean[:-1], mean[-1]


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the machines on ``sample_per_language`` rows of each language in ``labelled``, or all if it has fewer.

    Rows are drawn by a hash of id and text, so the sample is stable, null or
    shared ids do not matter, and a repeated row counts once.  Rows with a null
    text or language are not used.  Without any usable row the model knows no
    language and every prediction is undetermined.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)).alias("draw"))
    draws = rows.select("lang", "draw").distinct().checkpoint()
    counts = {r["lang"]: r["count"] for r in draws.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel((), (), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    # Of about twice as many of the lowest draws as are wanted, exactly the lowest are taken.
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, 2 * sample_per_language / n)])
    lowest = F.slice(F.sort_array(F.collect_list("draw")), 1, sample_per_language)
    last = (draws.where(F.col("draw") / F.lit(2.0 ** 64) + 0.5 < share[F.col("lang")])
            .groupBy("lang").agg(F.array_max(lowest).alias("last")).collect())
    limit = F.create_map(*[c for r in last for c in (F.lit(r["lang"]), F.lit(r["last"]).cast("long"))])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_segments(batches):
            data, offsets = utf8(part.column(1))
            codes = _buckets(data, offsets)
            counts = [np.bincount(codes[a:b], minlength=BUCKETS) for a, b in zip(offsets[:-1], offsets[1:])]
            shares = [(c * (_FREQUENCY_SCALE / max(c[1:].sum(), 1))).astype(np.float32).tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(shares, pa.binary())], names=["lang", "draw", "shares"])

    sample = (rows.where(F.col("draw") <= limit[F.col("lang")]).dropDuplicates(["lang", "draw"])
              .mapInArrow(count, "lang string, draw long, shares binary").toPandas().sort_values(["lang", "draw"]))
    x = np.stack([np.frombuffer(s, np.float32) for s in sample["shares"]]) if len(sample) else np.zeros((0, BUCKETS))
    x[:, :1] = 0
    languages = tuple(sorted(set(sample["lang"])))
    families = np.array([family_of(v) for v in sample["lang"]], dtype=object)
    labels = sample["lang"].to_numpy(dtype=object)
    pairs, weights, bias = [], [], []
    groups = [(families, sorted(set(families)))] + [
        (labels, [v for v in languages if family_of(v) == f]) for f in sorted(set(families))]
    for names, members in groups:
        for a, b in combinations(members, 2):
            used = (names == a) | (names == b)
            w, c = _svm(x[used], np.where(names[used] == a, 1.0, -1.0))
            pairs.append((a, b))
            weights.append(w)
            bias.append(c)
    return LanguageModel(languages, tuple(pairs), np.stack(weights, axis=1).astype(np.float32)
                         if weights else np.zeros((BUCKETS, 0), np.float32), np.array(bias))


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    The whole text is read.  A null text or one without a letter is ``und``
    with score 0.  Only the id and the text are read, never a given language.
    """
    ship_package(documents.sparkSession)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_segments(batches):
            names, score = model.predict(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()),
                                              pa.array(score, pa.float64())], names=[id_col, "lang_pred", "score"])

    source = documents.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(label, f"`{id_col}` {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose language can be told, with all their columns; the others go.

    A model that knows no language can judge none: then every document with a
    letter stays.
    """
    ship_package(documents.sparkSession)
    at = documents.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_segments(batches, column=at):
            if model.languages:
                told = np.array(model.predict(part.column(at))[0], dtype=object) != UNDETERMINED
            else:
                told = _lettered(part.column(at))
            yield part.filter(pa.array(told, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)

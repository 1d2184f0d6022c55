"""Fill-in-the-middle training texts: a document cut at two line ends, its middle moved to the back.

One match of a repeated group walks a whole text and keeps the end of every
repetition, so a single call gives the number of lines and both cut offsets.
The cuts are drawn from a hash of the document's id: a rerun, another order or
another number of partitions gives the same texts.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.session import ship_package

# A line with its line end, or what follows the last one.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")
# The library needs about 250 bytes for every repetition of one match; longer texts are matched in several sections.
LINES_PER_MATCH = 100_000
SECTIONS = regex.compile(rf"(?:[^\n]*+\n){{1,{LINES_PER_MATCH}}}+|[^\n]++")


class Markers(NamedTuple):
    """What stands before each part.  No marker may begin with the end of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def line_ends(text: str) -> list[int]:
    """The offset behind every line of ``text``, in code points."""
    if text.count("\n") < LINES_PER_MATCH:
        return LINES.fullmatch(text).ends(1)
    ends = []
    for section in SECTIONS.finditer(text):
        ends += LINES.fullmatch(text, *section.span()).ends(1)
    return ends


CUTS = pa.struct([("n", pa.int64()), ("prefix", pa.int64()), ("middle", pa.int64())])


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = []
    for text, a, b in zip(texts, first.to_pylist(), second.to_pylist()):
        ends = [0, *line_ends(text.as_py())]
        a, b = sorted((a % len(ends), b % len(ends)))
        rows.append({"n": len(ends) - 1, "prefix": ends[a], "middle": ends[b] - ends[a]})
    return pa.array(rows, CUTS)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   markers: Markers = Markers(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n (lines), form, prefix_chars, middle_chars and transformed, the new text.

    ``percent`` of the documents are rearranged, of these ``spm_percent`` with
    the suffix first (form ``spm``), the others with the prefix first
    (``psm``).  The rest, empty and null texts (n is 0) and texts that already
    hold a marker stay as they are: form ``plain`` with null lengths.
    Documents without an id share one draw, as do rows that share an id.
    """
    ship_package(documents.sparkSession)
    cuts = F.arrow_udf(_cuts, "n long, prefix long, middle long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                            *[draw(k).alias(f"h{k + 1}") for k in range(4)])
    text, prefix, middle = F.col("text"), F.col("cut.prefix"), F.col("cut.middle")
    plain = (text == "") | (F.col("h3") % 100 >= percent)
    for marker in markers:
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.select("id", "text", form.alias("form"), cuts("text", "h1", "h2").alias("cut"))
    head = F.concat(F.lit(markers.prefix), F.substring(text, F.lit(1), prefix))
    tail = F.concat(F.lit(markers.suffix), F.substring(text, prefix + middle + 1, F.length(text)))
    centre = F.concat(F.lit(markers.middle), F.substring(text, prefix + 1, middle))
    moved = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form", F.when(moved, prefix).alias("prefix_chars"),
        F.when(moved, middle).alias("middle_chars"),
        F.when(~moved, text).when(F.col("form") == "psm", F.concat(head, tail, centre))
        .otherwise(F.concat(tail, head, centre)).alias("transformed"))


def restore(transformed: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(transformed, "|".join(regex.escape(m) for m in markers))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(transformed))

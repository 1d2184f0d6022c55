"""Column expressions for URLs, names and free text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII tab to carriage
# return, the four information separators, space, NEL, no-break space, and
# the Unicode space separators, line and paragraph separators.  Written with
# \x{...} escapes, which both Java and RE2 regular expressions accept.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip()``)."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-white-space strings."""
    c = col_of(c)
    return c.isNull() | (ustrip(c) == "")


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def url_name(url: Column | str) -> Column:
    """The last ``/`` part of a URL once its query and fragment are removed."""
    without_query = F.regexp_extract(col_of(url), r"^[^?#]*", 0)
    return F.substring_index(without_query, "/", -1)


def url_stem(url: Column | str) -> Column:
    """The file name of a URL cut before its first ``.``."""
    return F.substring_index(url_name(url), ".", 1)


def asset_id(url: Column | str) -> Column:
    """Third ``-`` part of the URL's stem; null when absent or empty.

    A well-formed stem is ``<provider>-<COUNTRY>-<id>``.
    """
    return empty_to_null(F.split_part(url_stem(url), F.lit("-"), F.lit(3)))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    Spark's ``initcap`` only starts words after spaces; Python's ``title()``
    starts one after any non-letter, which is the rule used here.
    """
    chars = F.split(col_of(c), "")

    def fix(ch: Column, i: Column) -> Column:
        prev_is_letter = F.element_at(chars, F.greatest(i, F.lit(1))).rlike(r"^\p{L}$")
        return F.when((i == 0) | ~prev_is_letter, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(col_of(c) == "", F.lit("")).otherwise(
        F.array_join(F.transform(chars, fix), ""))


def media_type(mime: Column | str) -> Column:
    """Media type from a MIME type: the part before ``/``, stripped, title-cased."""
    return title_case(ustrip(F.substring_index(col_of(mime), "/", 1)))


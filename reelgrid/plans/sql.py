"""SQL building blocks for the DuckDB queries that state what jobs return.

Each job module keeps its expected-result SQL as a top-level constant
beside the job.  These helpers spell the shared string rules (stripping, URL stems,
title case) in DuckDB SQL, matching the Spark column expressions in
``reelgrid.functions.text``.
"""

from __future__ import annotations

from reelgrid.functions.text import STRIP_PATTERN


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{STRIP_PATTERN}', '', 'g')"


def url_name(u: str) -> str:
    return f"string_split(regexp_extract({u}, '^[^?#]*', 0), '/')[-1]"


def url_stem(u: str) -> str:
    return f"split_part({url_name(u)}, '.', 1)"


def asset_id(u: str) -> str:
    return f"nullif(split_part({url_stem(u)}, '-', 3), '')"


def title(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform(range(length({s})), "
            f"lambda i: CASE WHEN i = 0 OR NOT regexp_matches(substr({s}, i, 1), '^\\p{{L}}$') "
            f"THEN upper(substr({s}, i + 1, 1)) ELSE lower(substr({s}, i + 1, 1)) END), '') END")


def media_type(m: str) -> str:
    return title(strip(f"split_part({m}, '/', 1)"))


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def wav_path(p: str) -> str:
    return (f"CASE WHEN regexp_matches({p}, '\\.[^./]*$') THEN regexp_replace({p}, '\\.[^./]*$', '.wav') "
            f"ELSE {p} || '.wav' END")

"""Content digests.

Spark has SHA-1/SHA-2/MD5/xxhash64 built in but no BLAKE2b, so the digest
runs as an Arrow-batched pandas UDF over ``hashlib``.  Bodies are hashed in
place; nothing but the 128-character hex digest leaves the Python worker.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

BLAKE2B_DIGEST_BYTES = 64


def blake2b_hex_bytes(body: bytes | None) -> str | None:
    if body is None:
        return None
    return hashlib.blake2b(body, digest_size=BLAKE2B_DIGEST_BYTES).hexdigest()


@pandas_udf(T.StringType())
def _blake2b_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(blake2b_hex_bytes)


def blake2b_hex(content: Column | str) -> Column:
    """Lower-case hex BLAKE2b-512 digest (no key, no salt) of a binary column."""
    return _blake2b_udf(F.col(content) if isinstance(content, str) else content)

"""User-id hashing and masking.

Producers send ``user_id_hashed`` as the first 16 hex characters of the
unsalted SHA-256 of the raw id.  Some send the raw id instead; masking hashes
anything that is not already such a value, so it can be applied repeatedly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 16 lower-case hex characters; \z so that a trailing newline fails.
HASHED_ID_PATTERN = r"^[0-9a-f]{16}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_prefix(c: str | Column) -> Column:
    """First 16 lower-case hex characters of SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(_col(c), 256), 1, 16)


def hash_user_id(c: str | Column) -> Column:
    """Hash a raw user id; NULL or empty text gives NULL."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != ""), sha256_prefix(c))


def mask_user_id(c: str | Column) -> Column:
    """Keep NULL and well-formed hashes, hash anything else (empty text too)."""
    c = _col(c)
    return F.when(c.isNull() | c.rlike(HASHED_ID_PATTERN), c).otherwise(sha256_prefix(c))

"""Row-level merge of a source into a target on keys (the core of upserts)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition where NULL keys match NULL keys."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def unmatched_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose keys match no source row."""
    source_keys = source.select(*keys)
    return target.join(source_keys, null_safe_match(target, source_keys, keys), "left_anti")


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows win; target rows whose keys match no source row stay.

    Nothing is deleted and measures are replaced, never added.  Keys compare
    null-safely, so a group with a NULL key is matched rather than inserted
    again on a re-run.
    """
    return unmatched_rows(target, source, keys).unionByName(source.select(*target.columns))

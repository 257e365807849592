"""The difference between two versions of a table, as rows to hand on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` that was added, changed or removed between two versions of a table.

    ``change`` is insert, update or delete. For an update, ``changed_columns`` lists those of ``columns`` whose
    values differ, joined by commas. ``columns`` hold the new values, null for a delete. Two nulls are equal.
    Each version has a key once at most, and none is null.
    """
    both = before.alias("b").join(after.alias("a"), F.col(f"b.{key}") == F.col(f"a.{key}"), "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in columns])
    added, removed = F.col(f"b.{key}").isNull(), F.col(f"a.{key}").isNull()
    change = F.when(added, "insert").when(removed, "delete").when(differing != "", "update")
    found = both.select(
        F.coalesce(f"a.{key}", f"b.{key}").alias(key),
        change.alias("change"),
        F.when(~added & ~removed, differing).alias("changed_columns"),
        *[F.col(f"a.{c}").alias(c) for c in columns],
    )
    return found.where(F.col("change").isNotNull())


def apply_changes(before: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The new version's ``key`` and ``columns``, from the old version and the ``table_changes`` between them."""
    kept = before.join(changes.select(key), key, "left_anti")
    return kept.select(key, *columns).unionByName(changes.where(F.col("change") != "delete").select(key, *columns))

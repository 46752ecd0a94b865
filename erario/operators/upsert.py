"""Upsert rows into a table by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def _join_updates(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    old = target.selectExpr("*", "true AS _present").alias("old")
    new = updates.selectExpr("*", "true AS _present").alias("new")
    return new.join(old, list(keys), how)


def _build_merge_expressions(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, str] | None = None,
    version: str | None = None,
    skip_nulls: bool = False,
) -> dict[str, str]:
    """Map each target column to the SQL expression for its merged value."""
    update_condition = "new._present"
    if version:
        update_condition += (
            f" AND (old.{version} IS NULL OR new.{version} >= old.{version})"
        )

    def build_column_expr(name: str) -> str:
        fallback = f"IF(old._present, old.{name}, {(defaults or {}).get(name, 'NULL')})"
        if name not in updates.columns:
            return fallback
        column_condition = (
            f"{update_condition} AND new.{name} IS NOT NULL"
            if skip_nulls
            else update_condition
        )
        return f"IF({column_condition}, new.{name}, {fallback})"

    return {
        name: name if name in keys else build_column_expr(name)
        for name in target.columns
    }


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], **rules
) -> DataFrame:
    """Return ``target`` merged with ``updates``, which must have one row per key.

    Only columns present in ``updates`` are changed; for the others, inserted rows take the SQL literals
    in the ``defaults`` rule, or null. Nulls overwrite existing values unless ``skip_nulls`` is set.
    With a ``version`` column, an update is ignored if the target row has a higher version, so batches may
    arrive out of order. Target rows with a null key never match and are left unchanged.
    """
    merge_exprs = _build_merge_expressions(target, updates, keys, **rules)
    joined = _join_updates(target, updates, keys, "full_outer")
    return joined.selectExpr(*(f"{sql} AS {name}" for name, sql in merge_exprs.items()))


def get_pending_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], **rules
) -> DataFrame:
    """Return the rows that ``upsert`` would insert or modify. ``changed`` is false if only the version differs."""
    merge_exprs = _build_merge_expressions(target, updates, keys, **rules)
    change_conditions = {
        name: f"NOT {sql} <=> old.{name}"
        for name, sql in merge_exprs.items()
        if name not in keys
    }
    version_changed = change_conditions.pop(rules.get("version"), "false")
    data_changed = " OR ".join(["old._present IS NULL", *change_conditions.values()])
    pending = _join_updates(target, updates, keys, "left").filter(
        f"{data_changed} OR {version_changed}"
    )
    return pending.selectExpr(
        *(f"{sql} AS {name}" for name, sql in merge_exprs.items()),
        f"{data_changed} AS changed",
    )

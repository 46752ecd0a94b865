"""Integrity constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.groups import with_membership_flag
from erario.tables import REJECTS, Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema, keeping any lineage columns present.

    A missing optional column takes its default. A value that can't be cast fails the job.
    """
    input_columns = set(df.columns)
    missing = [
        field.name
        for field in table.fields
        if field.required and field.name not in input_columns
    ]
    if missing:
        raise ValueError(f"{table.name} needs the columns {missing}")
    fields = table.fields + tuple(
        field for field in table.lineage if field.name in input_columns
    )
    exprs = {
        field: field.name if field.name in input_columns else field.default
        for field in fields
    }
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.type}) AS {field.name}"
            for field, expr in exprs.items()
        )
    )


@dataclass(frozen=True)
class ValidationRule:
    """A column constraint that is violated when the SQL condition ``broken`` is true."""

    column: str
    name: str
    broken: str

    def violation(self) -> str:
        """Return SQL for a struct that describes the violation, or is null if the rule passes."""
        length = (
            f"length({self.column})" if self.name == "too_long" else "CAST(NULL AS int)"
        )
        details = f"struct('{self.column}' AS column_name, '{self.name}' AS rule, {length} AS found_length)"
        return f"CASE WHEN {self.broken} THEN {details} END"


def _any_broken(rules: Sequence[ValidationRule]) -> str:
    return " OR ".join(f"({rule.broken}) IS TRUE" for rule in rules)


@dataclass(frozen=True)
class ValidationResult:
    """Rows to be loaded into a table, with the validation rules that accept or reject them."""

    table: Table
    rows: DataFrame
    columns: tuple[str, ...]
    rules: tuple[ValidationRule, ...]

    def requiring(self, rule: ValidationRule) -> ValidationResult:
        """Return a copy with ``rule`` added."""
        return replace(self, rules=(*self.rules, rule))

    def referring_to(self, dimension: DataFrame, key: str) -> ValidationResult:
        """Return a copy with a foreign key check added: a non-null ``key`` must exist in ``dimension``."""
        flag_col = f"_found_{key}"
        flagged = with_membership_flag(self.rows, flag_col, dimension.select(key))
        return replace(self, rows=flagged).requiring(
            ValidationRule(
                key, "unknown_reference", f"{key} IS NOT NULL AND NOT {flag_col}"
            )
        )

    def accepted(self) -> DataFrame:
        """Return the rows that pass every rule."""
        return self.rows.filter(~self._any_broken()).select(*self.columns)

    def violations(self) -> DataFrame:
        """Return one row per input row and violated rule, with ``column_name``, ``rule`` and ``found_length``."""
        return self.rows.filter(self._any_broken()).select(
            *self.columns, F.inline(self._reasons())
        )

    def rejects(self) -> DataFrame:
        """Return each invalid row once in the rejects table's schema, as JSON with all of its violations."""
        reject_columns = {
            "table_name": F.lit(self.table.name),
            "reasons": self._reasons(),
            "record": F.to_json(F.struct(*self.columns)),
        }
        return conform_to_schema(
            self.rows.filter(self._any_broken()).withColumns(reject_columns), REJECTS
        )

    def _any_broken(self) -> Column:
        return F.expr(_any_broken(self.rules))

    def _reasons(self) -> Column:
        return F.array_compact(
            F.array(*(F.expr(rule.violation()) for rule in self.rules))
        )


def _build_column_rules(
    table: Table,
    columns: Sequence[str],
    null_on_overflow: Sequence[str],
    prefix: str = "",
) -> list[ValidationRule]:
    rules = [
        ValidationRule(name, "out_of_range", f"{prefix}{name} IS NULL")
        for name in null_on_overflow
    ]
    for field in table.fields:
        if field.name not in columns or field.name in null_on_overflow:
            continue
        if field.required:
            rules.append(
                ValidationRule(field.name, "not_null", f"{prefix}{field.name} IS NULL")
            )
        if field.max_length:
            rules.append(
                ValidationRule(
                    field.name,
                    "too_long",
                    f"length({prefix}{field.name}) > {field.max_length}",
                )
            )
    return rules


def validate(
    df: DataFrame, table: Table, null_on_overflow: Sequence[str] = ()
) -> ValidationResult:
    """Validate the columns of ``df`` against the nullability and length constraints of ``table``.

    ``null_on_overflow`` lists the numeric columns in which null indicates an overflow.
    """
    return ValidationResult(
        table,
        df,
        tuple(df.columns),
        tuple(_build_column_rules(table, df.columns, null_on_overflow)),
    )


def is_valid_sql(
    struct_col: str,
    table: Table,
    fields: Sequence[str],
    null_on_overflow: Sequence[str] = (),
) -> str:
    """Return a SQL predicate that is true if ``validate`` would accept the ``fields`` of ``struct_col``."""
    return f"NOT ({_any_broken(_build_column_rules(table, fields, null_on_overflow, f'{struct_col}.'))})"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count as ``n_rows``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def find_orphan_keys(
    df: DataFrame, id_col: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the non-null values of ``key`` missing from ``dimension``, with ``n_rows`` and ``first_id``."""
    by_key = df.filter(F.col(key).isNotNull()).groupBy(key)
    key_counts = by_key.agg(
        F.count("*").alias("n_rows"), F.min(id_col).alias("first_id")
    )
    # Use an outer join: an anti join would be pushed below the aggregation and shuffle every fact row.
    return (
        with_membership_flag(key_counts, "_known", dimension.select(key))
        .filter("NOT _known")
        .drop("_known")
    )

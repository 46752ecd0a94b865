"""Least-squares regression per group, computed from aggregated moments."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.groups import join_group_summary
from erario.scratch import checkpoint

# A variable is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
# A variable is constant if its variance is below this fraction of its mean square (floating-point noise).
_ZERO_VARIANCE_TOLERANCE = 1e-22


def with_fitted_values(
    df: DataFrame,
    output_col: str,
    target: str,
    predictors: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Regress ``target`` on ``predictors`` and an intercept per group; add the fitted value and ``n_rows``.

    The normal equations are solved by Gauss-Jordan elimination on each group's row of covariances. A
    predictor collinear with earlier ones gets a zero coefficient, which leaves the fitted values
    unchanged, so collinear predictors and tiny groups need no special handling. ``df`` is read twice.
    """
    variables = [*predictors, target]
    moments = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *(F.avg(F.col(v).cast("double")).alias(f"mean/{v}") for v in variables),
        *(F.covar_pop(p, v).alias(f"{p}/{v}") for p in predictors for v in variables),
    )
    moments = moments.withColumns(
        {
            f"noise/{p}": _COLLINEARITY_TOLERANCE * F.col(f"{p}/{p}")
            + _ZERO_VARIANCE_TOLERANCE * F.col(f"mean/{p}") ** 2
            for p in predictors
        }
    )
    for pivot in predictors:
        residual_variance = F.col(f"{pivot}/{pivot}")
        scale = F.when(
            residual_variance > F.col(f"noise/{pivot}"), 1 / residual_variance
        ).otherwise(0.0)
        moments = moments.withColumns(
            {f"{pivot}/{v}": F.col(f"{pivot}/{v}") * scale for v in variables}
        )
        moments = moments.withColumns(
            {
                f"{p}/{v}": F.col(f"{p}/{v}")
                - F.col(f"{p}/{pivot}") * F.col(f"{pivot}/{v}")
                for p in predictors
                if p != pivot
                for v in variables
            }
        )
    fitted = F.col(f"mean/{target}") + sum(
        F.col(f"{p}/{target}") * (F.col(p) - F.col(f"mean/{p}")) for p in predictors
    )
    return join_group_summary(df, moments, by).select(
        *df.columns, "n_rows", fitted.alias(output_col)
    )


def _demean_by_unit(panel: DataFrame) -> DataFrame:
    """Return one row per unit and period, with its demeaned values and each period's share of the unit's rows.

    Aggregating first limits each unit's window to one row per period.
    """
    unit_window = Window.partitionBy("group", "unit")
    n = F.col("n")
    share = F.col("share")
    cells = panel.groupBy("group", "unit", "period").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.var_pop("x").alias("x_variance"),
        F.covar_pop("x", "y").alias("covariance"),
    )
    return cells.withColumn("share", n / F.sum(n).over(unit_window)).withColumns(
        {
            "x_within": F.col("x") - F.sum(share * F.col("x")).over(unit_window),
            "y_within": F.col("y") - F.sum(share * F.col("y")).over(unit_window),
            "periods": F.collect_list(
                F.struct(F.col("period").alias("other"), share)
            ).over(unit_window),
        }
    )


def _solve_period_effects(cells: DataFrame) -> DataFrame:
    """Regress ``x`` on units and periods, returning an ``effects`` map of period to intercept per group.

    Each group's linear system is solved in one task from one row per period pair, regardless of the unit count.
    """
    weight = F.col("n") * F.col("share")
    period_pairs = (
        cells.select("group", "period", "n", "x_within", F.inline("periods"))
        .groupBy("group", "period", "other")
        .agg(
            F.sum(weight).alias("weight"), F.sum(weight * F.col("x_within")).alias("x")
        )
    )

    def solve_group(pairs: pa.Table) -> pa.Table:
        periods, first_indices, row_indices = np.unique(
            pairs["period"], return_index=True, return_inverse=True
        )
        weights = np.zeros((len(periods), len(periods)))
        weights[row_indices, np.searchsorted(periods, pairs["other"])] = pairs["weight"]
        np.fill_diagonal(weights, 0)
        laplacian = np.diag(weights.sum(axis=1)) - weights
        rhs = np.bincount(row_indices, pairs["x"])
        effects = np.linalg.lstsq(laplacian, rhs, rcond=_COLLINEARITY_TOLERANCE)[0]
        return (
            pairs.select(["group", "period"])
            .take(first_indices)
            .append_column("x", pa.array(effects))
        )

    period_effects = period_pairs.groupBy("group").applyInArrow(
        solve_group, period_pairs.select("group", "period", "x").schema
    )
    return period_effects.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "x"))).alias("effects")
    )


def fit_two_way_fixed_effects(panel: DataFrame) -> DataFrame:
    """Estimate the slope of ``y`` on ``x`` per ``group``, with ``unit`` and ``period`` fixed effects.

    Returns ``n_observations``, ``n_units``, ``n_periods`` and the slope as ``effect``, which is null if
    the fixed effects fully explain ``x``. The panel may be unbalanced. Unit effects are removed by
    subtracting unit means, which leaves a linear system with one equation per period.
    """
    cells = checkpoint(_demean_by_unit(panel))
    cells = join_group_summary(cells, _solve_period_effects(cells), ["group"])
    effects = F.col("effects")
    unit_mean = F.aggregate(
        "periods", F.lit(0.0), lambda acc, p: acc + effects[p["other"]] * p["share"]
    )
    residual, n = F.col("residual"), F.col("n")
    sum_of_squares = F.sum(n * (residual * residual + F.col("x_variance")))
    sum_of_products = F.sum(n * (residual * F.col("y_within") + F.col("covariance")))
    is_identified = sum_of_squares > _ZERO_VARIANCE_TOLERANCE * F.sum(
        n * F.col("x") * F.col("x")
    )
    return (
        cells.withColumn(
            "residual", F.col("x_within") - (effects[F.col("period")] - unit_mean)
        )
        .groupBy("group")
        .agg(
            F.sum(n).alias("n_observations"),
            F.count_distinct("unit").alias("n_units"),
            F.count_distinct("period").alias("n_periods"),
            F.when(is_identified, sum_of_products / sum_of_squares).alias("effect"),
        )
    )

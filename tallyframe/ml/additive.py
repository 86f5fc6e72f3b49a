"""Least-squares additive model: an intercept plus one effect for each level of each factor.

All rows in a cell have the same prediction, so fitting the rows is equivalent to fitting the cell means
weighted by row count. The model is therefore fitted from a moments table, without another pass over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tallyframe.functions.columns import column, columns
from tallyframe.literals import create_literal_df
from tallyframe.operators import moments
from tallyframe.operators.factors import LEVEL_KEYS, level_structs, unpivot_levels
from tallyframe.operators.joins import join_group_summary, join_tables
from tallyframe.operators.moments import COUNT, TOTAL
from tallyframe.storage import materialize

# Up to this many levels, the normal equations (quadratic in the level count) are collected and solved directly.
MAX_DIRECT_LEVELS = 1000

DEFAULT_MAX_STEPS = 1000

_TOLERANCE = 1e-13


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model.

    Attributes:
        constant: The overall mean of the target; ``None`` if there was no training data.
        effects: ``factor``, ``level`` and ``effect``. Each factor's effects have a row-weighted mean of zero.
    """

    factors: Sequence[str]
    constant: float | None
    effects: DataFrame

    def predict(self, df: DataFrame, output_col: str = "fitted") -> DataFrame:
        """Add the prediction to ``df``, which must contain the factor columns. Unseen levels yield null."""
        result_df = df.withColumn(output_col, lit(self.constant).cast("double"))
        for factor in self.factors:
            effects_df = self.effects.filter(col("factor") == factor).select(
                col("level").alias("_level"), col("effect").alias("_effect")
            )
            keyed_df = result_df.withColumn("_level", column(factor).cast("string"))
            joined_df = join_tables(
                keyed_df,
                effects_df,
                ["_level"],
                "left",
                nulls_match=True,
                right_is_unique=True,
            )
            result_df = joined_df.select(
                *columns(df.columns),
                (column(output_col) + col("_effect")).alias(output_col),
            )
        return result_df

    def report(self) -> DataFrame:
        """Return ``factor``, ``level``, ``effect`` and the model's ``constant`` for every level."""
        return self.effects.withColumn("constant", lit(self.constant).cast("double"))


def fit_additive_model(
    moments_df: DataFrame,
    max_direct_levels: int = MAX_DIRECT_LEVELS,
    max_steps: int = DEFAULT_MAX_STEPS,
) -> AdditiveModel:
    """Fit the model to a moments table, which should be materialized because it is read several times.

    With more than ``max_direct_levels`` levels, a distributed iterative solver is used instead of the direct
    one. It produces the same effects, or raises an error if it does not converge within ``max_steps``.
    """
    factors = moments.get_key_columns(moments_df)
    moments_df = moments_df.filter(col(COUNT) > 0)
    unpivoted_df = unpivot_levels(moments_df, factors, [COUNT, TOTAL])
    levels_df = unpivoted_df.groupBy(*LEVEL_KEYS).agg(
        F.sum(COUNT).alias(COUNT), F.sum(TOTAL).alias(TOTAL)
    )
    level_count, intercept = levels_df.agg(
        count("*"), F.sum(TOTAL) / F.sum(COUNT)
    ).first()
    equations_df = _build_normal_equations(moments_df, factors, intercept)
    if level_count <= max_direct_levels:
        return AdditiveModel(factors, intercept, _solve_directly(equations_df))
    effects_df = _solve_iteratively(
        materialize(equations_df, "equations"), intercept, max_steps
    )
    return AdditiveModel(factors, intercept, effects_df)


def _build_normal_equations(
    moments_df: DataFrame, factors: Sequence[str], intercept: float | None
) -> DataFrame:
    """Return the row count and the sum of deviations from the intercept for each pair of co-occurring levels.

    Diagonal entries, where ``own`` equals ``other``, hold that level's row count and right-hand side.
    """
    levels = level_structs(factors)
    return (
        moments_df.withColumn("_own", explode(levels))
        .withColumn("_other", explode(levels))
        .groupBy(col("_own").alias("own"), col("_other").alias("other"))
        .agg(
            F.sum(COUNT).alias("rows"),
            F.sum(col(TOTAL) - col(COUNT) * lit(intercept)).alias("excess"),
        )
    )


def _solve_directly(equations_df: DataFrame) -> DataFrame:
    entries = equations_df.collect()
    diagonal = [entry for entry in entries if entry.own == entry.other]
    index = {entry.own: position for position, entry in enumerate(diagonal)}
    matrix = np.zeros((len(index), len(index)))
    for entry in entries:
        matrix[index[entry.own], index[entry.other]] = entry.rows
    rhs = np.array([entry.excess for entry in diagonal])
    # Diagonal scaling balances rare and frequent levels, and gives the minimum-norm solution centred effects.
    scale = 1 / np.sqrt(matrix.diagonal())
    effects = (
        scale
        * np.linalg.lstsq(matrix * np.outer(scale, scale), rhs * scale, rcond=1e-13)[0]
    )
    rows = [(*level, effects[position]) for level, position in index.items()]
    return create_literal_df(
        equations_df.sparkSession, rows, "factor string, level string, effect double"
    )


def _solve_iteratively(
    equations_df: DataFrame, intercept: float, max_steps: int
) -> DataFrame:
    """Solve by distributed conjugate gradients (Hestenes and Stiefel, 1952) with a Jacobi preconditioner."""
    effect = col("effect")
    residual = col("residual")
    direction = col("direction")
    scaled_residual = residual / col("rows")
    squared_error = F.sum(residual * scaled_residual)
    state_df = equations_df.filter(col("own") == col("other")).select(
        "own", "rows", lit(0.0).alias("effect"), col("excess").alias("residual")
    )
    state_df = state_df.withColumn("direction", scaled_residual)
    error, total_rows = state_df.agg(squared_error, F.sum("rows")).first()
    error_threshold = _TOLERANCE**2 * (error + total_rows * intercept**2)

    for _ in range(max_steps):
        if error <= error_threshold:
            return state_df.select("own.*", "effect")
        directions_df = state_df.select(col("own").alias("other"), "direction")
        terms_df = join_group_summary(equations_df, directions_df, ["other"])
        products_df = terms_df.groupBy("own").agg(
            F.sum(col("rows") * direction).alias("product")
        )
        state_df = materialize(state_df.join(products_df, "own"), "gradients")
        step_size = error / state_df.agg(F.sum(direction * col("product"))).first()[0]
        updates = {
            "effect": effect + step_size * direction,
            "residual": residual - step_size * col("product"),
        }
        state_df = state_df.withColumns(updates).drop("product")
        previous_error = error
        error = state_df.agg(squared_error).first()[0]
        state_df = state_df.withColumn(
            "direction", scaled_residual + error / previous_error * direction
        )
    raise RuntimeError(f"the effects did not settle within {max_steps} steps")

"""The salary rule: range text to monthly lower and upper bounds in yuan.

The text is split at every '-' (trailing empty parts dropped). Unless exactly
two parts remain and both end in a unit (千 = 1,000, 万 = 10,000), the salary
is rejected and both bounds are -1. Otherwise each part without its unit,
surrounding white space ignored, is read as a decimal number and scaled by
its own unit in double arithmetic, with no rounding or reordering. A part of
the right shape whose number cannot be read makes the posting unusable.

The rule is applied as a chain of projections over named intermediate
columns: Catalyst keeps a non-trivial expression that is used several times
in its own projection instead of copying it into every use, which keeps the
generated code small and evaluates each split once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.functions.lines import split_dropping_trailing_empty

# Salary units and the yuan they stand for.
UNIT_SCALE = {"千": 1000.0, "万": 10000.0}

# What "reads as a decimal number" means for a bound.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

REJECTED_BOUND = -1.0

_HELPERS = ["_sp", "_np", "_u0", "_u1", "_n0", "_n1", "_ok0", "_ok1"]


def salary_parts(salary: Column) -> Column:
    return split_dropping_trailing_empty(salary, "-")


def _number(part: Column) -> Column:
    """A bound's text without its unit and surrounding white space."""
    return F.regexp_replace(F.regexp_replace(part, ".\\z", ""), r"^\s+|\s+$", "")


def _scale(unit: Column) -> Column:
    return F.when(unit == "千", F.lit(UNIT_SCALE["千"])).otherwise(F.lit(UNIT_SCALE["万"]))


def with_salary_bounds(df: DataFrame, salary: str = "salary") -> DataFrame:
    """Adds ``shape_ok``, ``readable``, ``salary_min`` and ``salary_max``.

    Bounds are -1 when the shape is wrong and null when a number of a
    right-shaped salary is unreadable.
    """
    units = list(UNIT_SCALE)
    step = df.withColumn("_sp", salary_parts(F.col(salary)))
    step = step.withColumns(
        {
            "_np": F.size("_sp"),
            "_u0": F.substring(F.get("_sp", 0), -1, 1),
            "_u1": F.substring(F.get("_sp", 1), -1, 1),
            "_n0": _number(F.get("_sp", 0)),
            "_n1": _number(F.get("_sp", 1)),
        }
    )
    step = step.withColumns(
        {
            "shape_ok": (F.col("_np") == 2) & F.col("_u0").isin(units) & F.col("_u1").isin(units),
            "_ok0": F.col("_n0").rlike(DECIMAL_RE),
            "_ok1": F.col("_n1").rlike(DECIMAL_RE),
        }
    )
    step = step.withColumns(
        {
            "readable": ~F.col("shape_ok") | (F.col("_ok0") & F.col("_ok1")),
            "salary_min": F.when(
                F.col("shape_ok"), F.when(F.col("_ok0"), F.col("_n0").try_cast("double") * _scale(F.col("_u0")))
            ).otherwise(F.lit(REJECTED_BOUND)),
            "salary_max": F.when(
                F.col("shape_ok"), F.when(F.col("_ok1"), F.col("_n1").try_cast("double") * _scale(F.col("_u1")))
            ).otherwise(F.lit(REJECTED_BOUND)),
        }
    )
    return step.drop(*_HELPERS)


def salary_pattern(salary: Column) -> Column:
    """The shape of a salary text: each run of ASCII digits and '.' becomes '9'."""
    return F.regexp_replace(salary, "[0-9.]+", "9")

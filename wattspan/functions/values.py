"""Column expressions for measured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expm1,
    lit,
    log1p,
    nanvl,
    sort_array,
    struct,
)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None).cast("double"))


def kw_to_kwh(kw: Column, readings_per_hour: float = 4) -> Column:
    """Convert an interval's mean power (kW) to energy (kWh)."""
    return kw / readings_per_hour


def to_log_scale(energy: Column) -> Column:
    """Apply the ln(1 + energy) transform used for training. Return null for values <= -1."""
    return log1p(energy)


def from_log_scale(log_energy: Column) -> Column:
    return expm1(log_energy)


def deterministic_sum(value: Column) -> Column:
    """Return a sum aggregate that is bitwise reproducible regardless of row order.

    Even a last-bit difference can change a boosted model. Each value is therefore split into a
    multiple of 2**-20 and a small remainder, both of which sum exactly for totals below 8e9.
    """
    coarse = _round_to_multiple(value, 2.0**-20)
    return F.sum(coarse) + F.sum(_round_to_multiple(value - coarse, 2.0**-55))


def _round_to_multiple(value: Column, step: float) -> Column:
    """Round to a multiple of ``step`` by adding and subtracting an offset whose ULP is ``step``."""
    offset = 1.5 * 2.0**52 * step
    return (value + offset) - offset


def has_multiple_values(value: Column) -> Column:
    """Return whether a group's non-null values differ, without a variance's rounding error."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def collect_ordered_list(order_col: str, value_col: str) -> Column:
    """Collect values into an ordered array. Use for groups bounded by a calendar or file width."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]

"""Numeric parsing, rounding and statistics for summaries, which treat non-finite values as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PLACES = 3

# A plain cast would also accept Java literals such as "1d" and "0x1p3".
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. One comparison suffices because Spark orders NaN above infinity."""
    column = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(column) < float("inf"), column)


def parse_as(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null for invalid or non-finite values."""
    if data_type == "double":
        return F.when(
            text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double"))
        )
    return text.try_cast(data_type)


def round_half_even(value: Column) -> Column:
    """Round to three decimal places, with ties to even."""
    return F.bround(value, DECIMAL_PLACES)


def round_statistic(value: Column) -> Column:
    """Apply ``round_half_even`` after removing floating-point error that would make ties depend on row order."""
    return round_half_even(F.bround(value, 11))


def sample_variance(value: Column) -> Column:
    """Compute a group's sample variance: null for fewer than two values, and exactly 0 when all are equal."""
    return F.when(
        F.count(value) > 1,
        F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_samp(value)),
    )

"""Quarantine invalid input.

A scan returns valid and rejected rows together, the latter with a ``reason``, so that one pass over the
files feeds both the summaries and the quarantine.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.keys import SUBJECT

REJECTS = "rejects"

_REJECT_FIELDS = {
    "path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line": "string",
}


class SummaryResult(NamedTuple):
    """The result of summarizing one data type: report rows by local date, and any additional rejected input."""

    rows: DataFrame
    rejects: DataFrame | None = None


def filter_valid_rows(scan: DataFrame) -> DataFrame:
    return scan.where(F.col("reason").isNull())


def rejected(scan: DataFrame) -> DataFrame:
    """Return rejected rows in a schema shared by all scans. ``line_no`` and ``line`` are null for file-level rejects."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _REJECT_FIELDS.items()
        if name not in scan.columns
    }
    return (
        scan.where(F.col("reason").isNotNull())
        .withColumns(missing_columns)
        .select(*SUBJECT, *_REJECT_FIELDS)
    )


def pre_aggregate(
    scan: DataFrame, by: Sequence[str], detail: Column | None = None
) -> DataFrame:
    """Pre-aggregate scanned lines to reduce the data that is shuffled or stored.

    Valid lines are counted as ``n`` per group and value of the struct ``detail``, whose fields become
    columns. Only rejected lines keep their source location and text.
    """
    structs = {
        "evidence": F.when(F.col("reason").isNotNull(), F.struct(*_REJECT_FIELDS))
    }
    if detail is not None:
        structs["detail"] = detail
    counts = (
        scan.withColumns(structs).groupBy(*by, *structs).agg(F.count("*").alias("n"))
    )
    return counts.select(*by, *(f"{name}.*" for name in structs), "n")


def filter_by_sources(contents: DataFrame, *sources: str) -> DataFrame:
    """Filter the table stored by ``plans.reading`` to the given sources."""
    return contents.where(F.col("source").isin(*sources))

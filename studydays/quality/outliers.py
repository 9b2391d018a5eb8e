"""Days with implausible counts, found by repeated three-sigma clipping."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGMA_THRESHOLD = 3


def flag_outliers(days: DataFrame, series: Sequence[str], count: str) -> DataFrame:
    """Add the pass that flagged each day as ``flagged_round``, and the mean of the other days as ``baseline``.

    ``days`` has a row per series and ``day``, so the calendar bounds a series. All passes over one are
    therefore made in a single task, rather than as a job per pass over all series.
    """
    clip = F.arrow_udf(clipping_passes, "array<int>")
    packed = days.groupBy(*series).agg(
        F.collect_list(F.struct("day", count)).alias("days")
    )
    arrays = packed.select(*series, "days.day", F.col("days")[count].alias(count))
    flagged = arrays.withColumn("flagged_round", clip(count))
    entries = F.arrays_zip("day", count, "flagged_round")
    kept = F.filter(entries, lambda entry: entry["flagged_round"].isNull())[count]
    baseline = F.aggregate(
        kept, F.lit(0).cast("long"), lambda total, value: total + value
    ) / F.size(kept)
    return flagged.withColumn("baseline", baseline).select(
        *series, F.inline(entries), "baseline"
    )


def clipping_passes(series: pa.Array) -> pa.Array:
    """For lists of counts, the pass, from 1, in which each is over three sample deviations from those left.

    Each pass works on all days of the batch at once, and only series that lost a day take part in the next.
    The comparison is made in integers, so a count exactly on the limit stays whatever the order of the days.
    """
    lengths = pc.list_value_length(series).to_numpy()
    counts = series.flatten().to_numpy().astype(np.int64)
    if int(lengths.max(initial=0)) * int(np.abs(counts).max(initial=0)) ** 2 >= 2**62:
        counts = counts.astype(object)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    passes = np.zeros(len(counts), np.int32)
    left = np.arange(len(counts))
    for number in itertools.count(1):
        if not len(left):
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, pa.array(passes, mask=passes == 0))
        values = counts[left]
        starts = np.flatnonzero(np.diff(owner[left], prepend=-1))
        sizes = np.diff(starts, append=len(left))
        totals, squares = np.add.reduceat(values, starts), np.add.reduceat(
            values * values, starts
        )
        limits = _deviation_limits(
            *(each.astype(object) for each in (sizes, totals, squares))
        ).astype(values.dtype)
        is_outlier = abs(
            np.repeat(sizes, sizes) * values - np.repeat(totals, sizes)
        ) > np.repeat(limits, sizes)
        passes[left[is_outlier]] = number
        left = left[
            ~is_outlier & np.repeat(np.logical_or.reduceat(is_outlier, starts), sizes)
        ]


def _deviation_limits(
    n: np.ndarray, total: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    """Per series, the largest ``|n * count - total|`` that is no outlier, from integers of any size."""
    return np.frompyfunc(math.isqrt, 1, 1)(
        SIGMA_THRESHOLD**2 * n * (n * squares - total**2) // np.maximum(n - 1, 1)
    )

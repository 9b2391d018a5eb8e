"""Dynamic pivot of label counts, with the labels discovered from the data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABEL_COLUMNS = 10_000


def pivot_labels(
    counts: DataFrame,
    group_keys: Sequence[str],
    required_labels: Sequence[str] = (),
    max_columns: int = MAX_LABEL_COLUMNS,
) -> DataFrame:
    """Pivot ``label`` and ``n`` into one row per group and one column per label, filling missing labels with 0.

    ``required_labels`` come first, followed by the others in sorted order. A null label keeps its group in the
    output but adds no column, and a group whose ``n`` values are all null stays null. Raises ``ValueError`` if there
    are more than ``max_columns`` other labels, since such high cardinality suggests free text.
    """
    label = F.col("label")
    other_labels_df = (
        counts.select(label)
        .where(label.isNotNull() & ~label.isin(*required_labels))
        .distinct()
    )
    other_labels = [
        row.label for row in other_labels_df.orderBy(label).take(max_columns + 1)
    ]
    if len(other_labels) > max_columns:
        raise ValueError(
            f"More than {max_columns} labels; raise max_columns, or keep the counts in long form."
        )
    labels = [*required_labels, *other_labels]
    entries = F.collect_list(F.when(label.isNotNull(), F.struct(label, "n")))
    label_totals = counts.groupBy(*group_keys, label).agg(F.sum("n").alias("n"))
    grouped = label_totals.groupBy(*group_keys).agg(
        F.map_from_entries(entries).alias("_counts"), (F.max("n") * 0).alias("_absent")
    )
    pivot_cols = [F.coalesce(F.col("_counts")[name], "_absent") for name in labels]
    return grouped.select(*group_keys, *pivot_cols).toDF(
        *_deduplicate_column_names([*group_keys, *labels])
    )


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, ignoring case because Spark column names are case-insensitive."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())

"""Readers for the corpus tables and document helpers shared by all operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = ("text", "lang", "source", "n_chars")
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

MAX_CLASSES = 500


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", "quality", "toxic"
    )


def deduplicate_by_key(
    df: DataFrame, columns: Sequence[str] = FIELDS, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Select ``key`` and ``columns``, drop rows with a null key, and keep the greatest row per key.

    Only the key columns are shuffled unless there are duplicates.
    """
    valid_rows = df.select(*key, *columns).dropna(subset=list(key))
    if (
        valid_rows.groupBy(*key)
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return valid_rows
    return (
        valid_rows.groupBy(*key)
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select(*key, "row.*")
    )


def select_document_texts(
    docs: DataFrame, *extra_columns: str, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per document with its key, a non-null ``text``, and any ``extra_columns``."""
    deduplicated = deduplicate_by_key(docs, ("text", *extra_columns), key)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicated.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": text}
    )


def validate_passthrough_columns(columns: Sequence[str], *reserved_names: str) -> None:
    """Raise ``ValueError`` if a passthrough column name conflicts with an output column."""
    if conflicts := [name for name in columns if name.lower() in reserved_names]:
        raise ValueError(
            f"The result has its own columns {conflicts}. Rename them to keep them."
        )


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Catalyst would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_rows_per_class(df: DataFrame, label_column: str) -> dict[str, int]:
    """Count rows per non-null label, sorted by label. Reject high-cardinality columns such as free text."""
    class_counts = (
        df.dropna(subset=[label_column])
        .groupBy(label_column)
        .count()
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"Column {label_column} has more than {MAX_CLASSES} classes.")
    return dict(sorted(map(tuple, class_counts)))


def sample_per_class(
    df: DataFrame, label_column: str, class_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return a deterministic stratified sample of at most ``limit`` rows per class, numbered from 1 in ``pick``.

    Classes are downsampled before the shuffle, so a window partition never holds much more than twice the limit.
    """
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, count in class_counts.items()
            for item in (label, (2 * limit + 20) / count)
        )
    )
    window = Window.partitionBy(label_column).orderBy(
        deterministic_uniform("sample"), "doc_id"
    )
    downsampled = df.where(
        deterministic_uniform("sample") < fractions[F.col(label_column)]
    )
    return downsampled.withColumn("pick", F.row_number().over(window)).where(
        F.col("pick") <= limit
    )


def deterministic_uniform(seed: str | int) -> Column:
    """Return a uniform value in [0, 1) derived only from ``doc_id`` and the seed, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53)

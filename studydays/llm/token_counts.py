"""Token totals by source, language and tokenizer, updated incrementally from batches of changes."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays import storage
from studydays.llm import arrays
from studydays.llm.documents import deduplicate_by_key
from studydays.llm.scratch import thrifty
from studydays.llm.tokenizing import BLOCK_BYTES, Vocabulary
from studydays.workspace import save_table, unique_name

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_DELTAS_SCHEMA = f"bucket int, doc_id long, {_TOTALS_SCHEMA}"
# Part of the storage format: changing it breaks row lookups in existing ledgers.
_NUM_BUCKETS = 4096


class TokenLedger:
    """Stores per-document count deltas and running totals for each committed batch.

    A batch tokenizes only its own texts and looks up the counts it replaces in the stored deltas. Every
    ``snapshot_every``-th batch compacts the deltas into a snapshot, so no batch reads more than that many folders.
    Counts are clustered by a hash bucket of ``doc_id``, and a batch scans only its own buckets and id range.
    Writing the totals last commits the batch, so interrupted attempts and replayed batches are ignored.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabularies: Sequence[Vocabulary],
        snapshot_every: int = 32,
    ):
        if not vocabularies or len(
            {vocabulary.name for vocabulary in vocabularies}
        ) < len(vocabularies):
            raise ValueError("Give one or more vocabularies with different names.")
        self._spark = spark
        self._folder = folder
        self._vocabularies = vocabularies
        self._snapshot_every = snapshot_every

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch and return whether it was new. Batch ids must increase, as they do in ``foreachBatch``.

        A row with ``doc_id``, ``text``, ``source`` and ``lang`` upserts a document, or deletes it if the optional
        ``deleted`` column is true. An update retracts the document's counts for all tokenizers and recounts it
        with this ledger's. Deleting an unknown document is a no-op. Rows are deduplicated by id, preferring a delete
        and then the greatest text. Null text has zero tokens, and a null source or language forms its own group.
        Null ids and extra columns are ignored; an empty batch leaves the totals unchanged.
        """
        batches = self._batches()
        if batch_id in batches:
            return False
        if batch_id < max(batches, default=0):
            raise ValueError(
                f"Batch {batch_id} is negative or older than the last one committed."
            )
        history = self._history(list(batches.values()))
        deleted = (
            F.col("deleted").try_cast("boolean")
            if "deleted" in changes.columns
            else F.lit(False)
        )
        changes = changes.withColumn("deleted", F.coalesce(deleted, F.lit(False)))
        changes = deduplicate_by_key(changes, ["deleted", "text", "source", "lang"])

        new_counts = count_tokens(changes.where(~F.col("deleted")), self._vocabularies)
        previous_counts = (
            history.where(_build_pruning_filter(changes))
            .drop("bucket")
            .join(changes, "doc_id", "left_semi")
        )
        retractions = previous_counts.withColumns(
            {name: -F.col(name) for name in MEASURES}
        )
        folder = f"{self._folder}/{unique_name(f'batch-{batch_id:012d}')}"
        with thrifty(self._spark):
            deltas = save_table(
                _sum_deltas_by_document(new_counts.unionByName(retractions)),
                f"{folder}/deltas",
            )
            if (len(batches) + 1) % self._snapshot_every == 0:
                save_table(
                    _sum_deltas_by_document(history.unionByName(deltas)),
                    f"{folder}/snapshot",
                )
            save_table(
                _sum_deltas(
                    self.totals().unionByName(deltas.drop("bucket", "doc_id")),
                    *GROUP_COLUMNS,
                ),
                f"{folder}/totals",
            )
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return document, byte and token totals per group after the latest batch, optionally up to ``as_of``."""
        folders = [
            folder
            for batch_id, folder in self._batches().items()
            if as_of is None or batch_id <= as_of
        ]
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            *(f"{folder}/totals" for folder in folders[-1:])
        )

    def _batches(self) -> dict[int, str]:
        markers = sorted(
            storage.glob(self._spark, f"{self._folder}/batch-*/totals/_SUCCESS")
        )
        folders = [marker.removesuffix("/totals/_SUCCESS") for marker in markers]
        return {
            int(folder.rpartition("/")[2].split("-")[1]): folder for folder in folders
        }

    def _history(self, folders: Sequence[str]) -> DataFrame:
        """Read the latest snapshot, if any, and all later deltas. They sum to each document's current counts."""
        paths = []
        for folder in reversed(folders):
            if storage.exists(self._spark, f"{folder}/snapshot"):
                paths.append(f"{folder}/snapshot")
                break
            paths.append(f"{folder}/deltas")
        return self._spark.read.schema(_DELTAS_SCHEMA).parquet(*paths)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return the group columns, ``n_docs`` (1), ``n_bytes`` and ``n_tokens`` for each input row and vocabulary."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text).alias("text"),
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = {}
        for block in arrays.rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            encoders = encoders or {
                vocabulary.name: vocabulary.encoder() for vocabulary in vocabularies
            }
            for name, encode in encoders.items():
                n_tokens = pa.array([len(ids) for ids in encode(block["text"])])
                with_tokenizer = block.drop_columns("text").append_column(
                    "tokenizer", pa.repeat(name, len(block))
                )
                yield from with_tokenizer.append_column(
                    "n_tokens", n_tokens
                ).to_batches()

    schema = "doc_id long, source string, lang string, n_bytes long, tokenizer string, n_tokens long"
    return normalized_docs.mapInArrow(count_partition_tokens, schema).withColumn(
        "n_docs", F.lit(1).cast("long")
    )


def _doc_bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_NUM_BUCKETS)).cast(
        "int"
    )


def _build_pruning_filter(changes: DataFrame) -> Column:
    """Build a pushdown predicate matching all stored counts for these documents, including rows with a null bucket."""
    doc_id = F.col("doc_id").cast("long")
    buckets, min_id, max_id = changes.agg(
        F.collect_set(_doc_bucket()), F.min(doc_id), F.max(doc_id)
    ).first()
    if not buckets:
        return F.lit(False)
    in_buckets = F.expr(
        f"bucket IN ({', '.join(map(str, sorted(buckets)))}) OR bucket IS NULL"
    )
    return in_buckets & F.col("doc_id").between(min_id, max_id)


def _sum_deltas_by_document(rows: DataFrame) -> DataFrame:
    """Sum deltas per document, range-partitioned and sorted by bucket so Parquet statistics allow data skipping."""
    num_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _NUM_BUCKETS
    )
    bucketed = rows.withColumn("bucket", _doc_bucket()).withColumn(
        "task", F.expr(f"int(bucket * {num_partitions} div {_NUM_BUCKETS})")
    )
    net_deltas = _sum_deltas(
        bucketed.repartitionById(num_partitions, F.col("task")),
        "task",
        "bucket",
        "doc_id",
        *GROUP_COLUMNS,
    )
    return net_deltas.drop("task").sortWithinPartitions("bucket", "doc_id")


def _sum_deltas(rows: DataFrame, *key: str) -> DataFrame:
    """Sum deltas by ``key`` and drop groups whose measures are all zero."""
    sums = rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.where(" OR ".join(f"{name} != 0" for name in MEASURES))

"""Read text files stored in a table as chunks: ``path``, ``piece_no`` and ``content``.

A file is the concatenation of its chunks ordered by ``piece_no``, which may have gaps; duplicate chunks count once.
Chunk boundaries may fall anywhere, even inside a line ending or a multi-byte character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.operators.ordered import with_running_totals
from studydays.sources.contents import BYTES_PER_TASK, Workload
from studydays.sources.pruning import BROADCAST_BYTES
from studydays.sources.text_files import block_reader, read_blocks
from studydays.workspace import ObservedMetrics, materialize, task_count

PIECES_PER_SPAN = 4096

_CHUNK_KEY = ["path", "piece_no"]
_ROW_OVERHEAD_BYTES = 64


def chunks_to_blocks(chunks: DataFrame, skip_lines: int = 0) -> DataFrame:
    """Read chunked files as ``text_files.read_text_blocks`` would, without holding a whole file in any task.

    Chunks of uncompressed files are read in parallel. The first pass counts each chunk's line breaks and keeps the
    partial lines at both ends. A running sum of those counts gives the line numbers. The partial lines are then
    concatenated by line number, and a second pass extracts the complete lines within each chunk.

    Gzip is not splittable, so one task streams through a gzip file's chunks, and its blocks are parsed in parallel.
    """
    is_gzip = F.col("path").endswith(".gz")
    size = F.col("size_bytes")
    sizes = {
        "packed": F.sum(F.when(is_gzip, size)),
        "plain": F.sum(F.when(~is_gzip, size * F.col("copies"))),
    }
    key_bytes = F.sum(F.when(~is_gzip, F.octet_length("path") + _ROW_OVERHEAD_BYTES))
    metrics = ObservedMetrics(
        **sizes, key_bytes=key_bytes, any_packed=F.max(is_gzip), copies=F.max("copies")
    )
    summaries = materialize(
        _summarize_chunks(chunks, is_gzip), "piece-outlines", totals=metrics
    ).where(~is_gzip)
    running_totals = with_running_totals(
        summaries, ["path"], "span", ["piece_no"], {"last_break": F.col("n_breaks")}
    )
    line_index = materialize(running_totals, "piece-lines")

    spark = chunks.sparkSession
    plain = chunks.where(~is_gzip).select(*_CHUNK_KEY, "content")
    n_tasks = task_count(spark, metrics["plain"], BYTES_PER_TASK)
    has_duplicates = metrics["copies"] > 1
    exceeds_broadcast_limit = metrics["key_bytes"] > BROADCAST_BYTES
    # Avoid shuffling chunks unless they contain duplicates, their line index is too large to broadcast,
    # or there are too few for the scan to use all cores.
    if (
        has_duplicates
        or exceeds_broadcast_limit
        or n_tasks == spark.sparkContext.defaultParallelism
    ):
        plain = plain.repartition(n_tasks, *_CHUNK_KEY)
    if has_duplicates:
        plain = plain.dropDuplicates(_CHUNK_KEY)
    # Use a hash join on the line offsets, because a sort-merge join would sort the chunks along with their content.
    offsets = line_index.select(*_CHUNK_KEY, "n_breaks", "last_break").hint(
        "shuffle_hash" if exceeds_broadcast_limit else "broadcast"
    )
    blocks = _interior_line_blocks(
        plain.join(offsets, _CHUNK_KEY), skip_lines
    ).unionByName(_boundary_line_blocks(line_index, skip_lines))
    blocks = blocks.withColumn("header", F.lit(""))
    if not metrics["any_packed"]:
        return blocks
    reader = block_reader(skip_lines=skip_lines)
    workload = Workload.of_gzip(metrics["packed"])
    return blocks.unionByName(
        read_blocks(chunks.where(is_gzip), ["path"], reader, workload=workload)
    )


def _summarize_chunks(chunks: DataFrame, is_gzip: Column) -> DataFrame:
    """Count each chunk's line breaks, keeping the ``head`` before the first (or all text) and ``tail`` after the last."""
    text = F.when(~is_gzip, F.coalesce(F.col("content").cast("string"), F.lit("")))
    summary_columns = {
        "size_bytes": F.coalesce(F.octet_length("content"), F.lit(0)),
        "n_breaks": F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))),
        "head": F.substring_index(text, "\n", 1).cast("binary"),
        "tail": F.when(text.contains("\n"), F.substring_index(text, "\n", -1)).cast(
            "binary"
        ),
    }
    grouped = chunks.withColumns(summary_columns).groupBy(*_CHUNK_KEY)
    summaries = grouped.agg(
        *(F.max(name).alias(name) for name in summary_columns),
        F.count("*").alias("copies"),
    )
    return summaries.withColumn("span", F.expr(f"piece_no div {PIECES_PER_SPAN}"))


def _interior_line_blocks(chunks: DataFrame, skip_lines: int) -> DataFrame:
    """Build one block per chunk from the lines it fully contains. A file's n-th line break ends its n-th line."""
    n_lines = F.least(F.col("n_breaks") - 1, F.col("last_break") - skip_lines).cast(
        "int"
    )
    text = F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))
    chunks_with_lines = chunks.withColumns({"n_lines": n_lines, "text": text}).where(
        "n_lines > 0"
    )
    return chunks_with_lines.selectExpr(
        "path",
        "true AS readable",
        "false AS is_first",
        "last_break - n_lines + 1 AS first_line",
        "substring_index(substring_index(text, '\n', n_breaks), '\n', -n_lines) AS text",
    )


def _boundary_line_blocks(line_index: DataFrame, skip_lines: int) -> DataFrame:
    """Build one block per line at a chunk boundary. Line 1 is always kept to represent the file, blank if skipped."""
    fragments_expr = "stack(2, last_break - n_breaks + 1, head, last_break + 1, tail) AS (first_line, fragment)"
    fragments = line_index.selectExpr(
        *_CHUNK_KEY, "size_bytes", fragments_expr
    ).dropna()
    sorted_fragments = F.sort_array(F.collect_list(F.struct("piece_no", "fragment")))[
        "fragment"
    ]
    lines = fragments.groupBy("path", "first_line").agg(
        (F.max("size_bytes") > 0).alias("readable"),
        F.array_join(sorted_fragments.cast("array<string>"), "").alias("text"),
    )
    is_first = F.col("first_line") == 1
    is_included = F.col("first_line") > skip_lines
    text = F.regexp_replace(
        "text", F.when(is_first, r"\A\ufeff|\r\z").otherwise(r"\r\z"), ""
    )
    columns = {"is_first": is_first, "text": F.when(is_included, text).otherwise("")}
    return lines.where(is_first | is_included).withColumns(columns)

"""Test helpers for comparing results and building input data."""

import csv
import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from studydays.sources.tables import SCHEMAS
from studydays.sql_specs import load_sql_spec

UTC = datetime.timezone.utc

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def utc_datetime(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(folder, table_name: str, rows: list[dict]) -> str:
    """Write rows to Parquet using the named input table's schema, filling missing columns with null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    if table_name == "events":
        schema = schema.set(
            schema.get_field_index("ts"), pa.field("ts", pa.timestamp("us"))
        )
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{table_name}.parquet")
    return str(folder)


def make_archive_rows(files: dict[str, bytes | None]) -> list[dict]:
    modified_times = [
        utc_datetime("2024-03-10"),
        utc_datetime("2024-03-20"),
        utc_datetime("2024-04-01"),
        utc_datetime("2024-11-05"),
    ]
    return [
        {
            "path": path,
            "size_bytes": len(content or b""),
            "modified_at": modified_times[index % 4],
            "content": content,
        }
        for index, (path, content) in enumerate(files.items())
    ]


def make_chunk_rows(files: dict[str, bytes], chunk_size: int) -> list[dict]:
    """Split files into chunks, numbered non-consecutively from a negative value. The last chunk may be empty."""
    return [
        {
            "path": path,
            "piece_no": 3 * (start // chunk_size) - 40,
            "content": content[start : start + chunk_size],
        }
        for path, content in files.items()
        for start in range(0, len(content) + 1, chunk_size)
    ]


def make_archive_df(spark, files: dict[str, bytes | None]) -> DataFrame:
    return spark.createDataFrame(
        make_archive_rows(files), SCHEMAS["archive_files"]
    ).coalesce(1)


def run_sql(data_dir: str, query: str, overrides_dir: Path | None = None) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``. Tables in ``overrides_dir`` take precedence."""
    with duckdb.connect() as connection:
        for path in [
            *Path(data_dir).glob("*.parquet"),
            *(overrides_dir.glob("*.parquet") if overrides_dir else []),
        ]:
            connection.execute(
                f"CREATE OR REPLACE VIEW {path.stem} AS SELECT * FROM '{path}'"
            )
        return connection.sql(query).to_arrow_table()


def registered_consents(data_dir: str) -> dict[tuple[str, str], datetime.date]:
    return {
        (study, subject): date
        for study, subject, date in tuples(
            run_sql(data_dir, load_sql_spec("consented"))
        )
    }


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a float tolerance for differences in summation order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert expected_rows, "nothing was expected, so the comparison would prove nothing"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows) -> list[tuple]:
    rows = tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def read_report_files(folder) -> dict[str, bytes]:
    """Recursively read files into a dict keyed by relative path, skipping hidden top-level entries."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    return {
        str(path): Path(folder, path).read_bytes()
        for path in paths
        if not path.parts[0].startswith(".")
    }


def read_report(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))

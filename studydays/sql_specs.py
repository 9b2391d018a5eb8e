"""Load the reference SQL queries, in DuckDB's dialect, that specify each job's expected output.

Each query is stored next to its job as ``<name>.sql`` and references the input tables by name. A first
line ``-- uses: a, b`` makes other queries available to it as tables.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_sql_spec(name: str) -> bool:
    return bool(_find_spec_paths(name))


def load_sql_spec(name: str) -> str:
    """Return a self-contained query with all its dependencies inlined as common table expressions."""
    queries: dict[str, str] = {}
    _collect_dependencies(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, queries: dict[str, str]) -> None:
    if name in queries:
        return
    (path,) = _find_spec_paths(name)
    query = path.read_text(encoding="utf-8")
    if query.startswith(_USES_DIRECTIVE):
        for dependency in (
            query.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
        ):
            _collect_dependencies(dependency.strip(), queries)
    queries[name] = query


def _find_spec_paths(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/{name}.sql"))

"""Test that intermediate tables are cleaned up after use and nothing else is deleted."""

from itertools import pairwise
from pathlib import Path

import pytest

from studydays.operators.components import component_roots
from studydays.workspace import (
    DeferredTable,
    materialize,
    new_folder_path,
    run_concurrently,
    save_table,
    temporary_tables,
)


@pytest.fixture
def made(spark):
    """Return a function that lists the labels of the folders the test has added to the shared directory."""
    shared_dir = Path(new_folder_path(spark, "any")).parent
    existing_paths = set(shared_dir.glob("*"))
    return lambda: sorted(
        path.name.partition("-")[0]
        for path in set(shared_dir.glob("*")) - existing_paths
    )


def test_temporary_tables_cleans_up_own_scope_across_threads_even_on_error(spark, made):
    df = spark.range(3, numPartitions=1)
    materialize(df, "earlier")
    with temporary_tables(spark):
        outer = materialize(df, "outer")
        with pytest.raises(ZeroDivisionError), temporary_tables(spark):
            run_concurrently(
                spark,
                lambda: materialize(outer, "thread"),
                lambda: DeferredTable(spark, "planned", "id long"),
            )
            save_table(outer, new_folder_path(spark, "output"))
            assert made() == ["earlier", "outer", "output", "planned", "thread"]
            raise ZeroDivisionError
        assert made() == ["earlier", "outer", "output"] and outer.count() == 3
    materialize(df, "later")
    assert made() == ["earlier", "later", "output"]


def test_component_roots_keeps_only_final_iteration_table(spark, made):
    roots = component_roots(
        spark.createDataFrame(list(pairwise(range(12))), "a int, b int")
    )
    assert made() == ["links"] and dict(roots.collect()) == dict.fromkeys(
        range(1, 12), 0
    )

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from studydays.session import build_session
from tests import awkward
from tests.bulky import make_skewed_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Hundreds of short queries do not benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a 30-minute DST shift to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Disable automatic broadcast joins and yield a function that overrides Spark settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    apply_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def stored(spark, monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(self, path, **options):
        plans[path] = self._df._jdf.queryExecution().executedPlan()
        original_parquet(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def share_read(spark, configure):
    """Yield a function that runs a job and returns total bytes read as a fraction of the ``make_skewed_files`` size."""

    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_read_fraction(job: Callable[[], object]) -> float:
        bytes_before = get_bytes_read()
        job()
        return (get_bytes_read() - bytes_before) / sum(
            map(len, make_skewed_files().values())
        )

    # Hadoop does not count vectored reads, and each additional split would re-read the Parquet footer.
    configure(
        {
            "parquet.hadoop.vectored.io.enabled": "false",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    # Spark's default I/O buffer is larger than a row group in these small tables.
    fs_conf = spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()
    ).getConf()
    original_buffer_size = fs_conf.get("io.file.buffer.size")
    fs_conf.set("io.file.buffer.size", "1024")
    yield measure_read_fraction
    fs_conf.set("io.file.buffer.size", original_buffer_size)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a small, realistic dataset."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def cohort_dir():
    """Return the path to a dataset with enough subjects for model evaluation."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a dataset in which nearly every row is an edge case and return its path."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

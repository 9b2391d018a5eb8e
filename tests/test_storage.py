"""Test conversion of Hadoop URIs to the format PyArrow expects."""

from types import SimpleNamespace

import pytest

from studydays import storage


@pytest.mark.parametrize("uri", ["file:/data/a b%20", "file:///data/a b%20"])
def test_local_paths_are_preserved_verbatim(uri):
    assert storage.connect(uri)[1] == "/data/a b%20"


# The bucket and host names are placeholders; the test makes no network calls.
@pytest.mark.parametrize(
    "uri, address",
    [
        ("s3a://example/a b/100%", "s3://example/a%20b/100%25"),
        ("hdfs://example:8020/a#1", "hdfs://example:8020/a%231"),
    ],
)
def test_remote_uris_are_percent_encoded_and_use_pyarrow_scheme(
    monkeypatch, uri, address
):
    monkeypatch.setattr(
        storage, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    assert storage.connect(uri) == address


def test_path_without_scheme_resolves_to_spark_default_file_system(spark, tmp_path):
    assert storage.qualify_path(spark, f"{tmp_path}/a b/") == f"file:{tmp_path}/a b"

"""Reference implementation that builds the full archive tree in plain Python, used to validate the Spark jobs."""

from collections import defaultdict

import pyarrow.parquet as pq

from tests import plain_readers


def reassemble_files(data_dir: str) -> dict[str, bytes]:
    chunks_by_path = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/archive_file_pieces.parquet").to_pylist():
        chunks_by_path[row["path"]][row["piece_no"]] = row["content"]
    return {
        path: b"".join(chunks[chunk_no] for chunk_no in sorted(chunks))
        for path, chunks in chunks_by_path.items()
    }


def load(data_dir: str) -> dict[str, bytes | None]:
    """Map each file path to its content and each folder path (with a trailing slash) to None."""

    def is_valid_path(path: str) -> bool:
        segments = path.encode().split(b"/")
        return "\0" not in path and all(
            segment not in (b"", b".", b"..") and len(segment) <= 255
            for segment in segments
        )

    files = plain_readers.load(data_dir) | reassemble_files(data_dir)
    listed_folders = pq.read_table(f"{data_dir}/archive_folders.parquet")[
        "path"
    ].to_pylist()
    paths = [
        *filter(is_valid_path, files),
        *(f"{path}/" for path in listed_folders if is_valid_path(path)),
    ]
    folders = {
        path[: index + 1]
        for path in paths
        for index, character in enumerate(path)
        if character == "/"
    }
    valid_files = {
        path: content
        for path, content in files.items()
        if is_valid_path(path) and f"{path}/" not in folders
    }
    return valid_files | dict.fromkeys(folders)

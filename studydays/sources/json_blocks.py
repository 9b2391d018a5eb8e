"""Split a JSON file of any size into small documents with the same layout, so Spark can parse them in parallel.

``[a, b, c]`` becomes ``[a, b]`` and ``[c]``. A column-oriented object is also split within a column, repeating its name:
``{"x": {"0": a, "1": b}}`` becomes ``{"x": {"0": a}}`` and ``{"x": {"1": b}}``. Only quotes, brackets and commas are
inspected here. A file is well-formed if and only if all its documents are.
"""

import codecs
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np

from studydays.sources.contents import Reader

# Keep documents small, since Spark reads Parquet files in batches of thousands of rows.
DOCUMENT_BYTES = 32 << 10

DOCUMENT_FIELD = "document string"

_CLOSING_BRACKETS = {ord("["): b"]", ord("{"): b"}"}


class _JsonSplit(NamedTuple):
    """The ``document`` before a split, the ``rest`` reopened as a document, and the completed top-level member count."""

    document: bytes
    rest: bytes
    n_members: int


class _MalformedJsonError(Exception):
    """Raised when there is text outside the outermost brackets."""


def json_reader() -> Reader:
    """Return a reader of blocks with a ``document`` and empty text. ``first_line`` counts the preceding array records."""
    return partial(_read_documents, DOCUMENT_BYTES)


def split_json(stream: BinaryIO, size: int) -> Iterator[tuple[int, bytes]]:
    """Yield (member offset, document) pairs. Each document holds about ``size`` bytes, or one larger record."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    member_offset = 0
    while True:
        # Doubling the buffer when no split is found keeps the search linear in the record length.
        read_size = max(size, len(buffer))
        buffer += (chunk := stream.read(read_size))
        if len(chunk) < read_size:
            break
        try:
            split = _find_last_split(buffer)
        except _MalformedJsonError:
            buffer = b""
            break
        if split:
            yield member_offset, split.document
            buffer = split.rest
            member_offset = member_offset + split.n_members
    yield member_offset, buffer


def _read_documents(size: int, path: str, stream: BinaryIO) -> Iterator[dict]:
    for index, (member_offset, document) in enumerate(split_json(stream, size)):
        block = {
            "readable": True,
            "is_first": index == 0,
            "first_line": member_offset,
            "text": "",
        }
        yield block | {"document": document.decode(errors="replace")}


def _find_last_split(data: bytes) -> _JsonSplit | None:
    """Split a document prefix at its last comma between records, columns or cells. Return None if there is none."""
    unescaped = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(~_isin(unescaped, b" \t\r\n"))
    chars = unescaped[offsets]
    is_unquoted = ~np.logical_xor.accumulate(chars == ord('"'))
    depths = np.cumsum(
        (_isin(chars, b"[{").astype(np.int8) - _isin(chars, b"]}")) * is_unquoted,
        dtype=np.int32,
    )
    if (depths[:-1] <= 0).any():
        raise _MalformedJsonError

    commas = np.flatnonzero((chars == ord(",")) & is_unquoted)
    commas = commas[commas < len(chars) - 1]
    # A comma missing a value on either side is a syntax error. Keep it inside a document so the parser detects it.
    is_separator = ~_isin(chars[commas - 1], b"[{,") & ~_isin(chars[commas + 1], b"]},")
    candidates = commas[
        is_separator & (depths[commas] <= (2 if chars[:1].tobytes() == b"{" else 1))
    ]
    if not len(candidates):
        return None
    split_at = candidates[-1]
    prefix = chars[:1].tobytes()
    suffix = _CLOSING_BRACKETS[chars[0]]
    member_ends = commas[(commas <= split_at) & (depths[commas] == 1)]
    if depths[split_at] == 2:
        before_name = member_ends.max(initial=0)
        bracket = np.flatnonzero(depths[:split_at] == 1)[-1] + 1
        prefix += data[offsets[before_name] + 1 : offsets[bracket] + 1]
        suffix = _CLOSING_BRACKETS[chars[bracket]] + suffix
    return _JsonSplit(
        data[: offsets[split_at]] + suffix,
        prefix + data[offsets[split_at] + 1 :],
        len(member_ends),
    )


def _isin(chars: np.ndarray, targets: bytes) -> np.ndarray:
    return np.logical_or.reduce([chars == target for target in targets])

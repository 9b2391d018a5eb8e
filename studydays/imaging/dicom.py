"""Extract a fixed set of header tags from DICOM files.

Tasks parse each file's elements up to the pixel data, which is never read, and return the selected values
to Spark as strings.
"""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions.numbers import parse_as
from studydays.functions.text import null_if_empty
from studydays.keys import SUBJECT
from studydays.sources.contents import parse_each_file
from studydays.sources.manifest import select_data_files, path_segment
from studydays.sources.rejects import filter_by_sources

# Maps each tag's group and element in the DICOM data dictionary (PS3.6) to its column name and data type.
TAGS = {
    (0x0008, 0x0020): ("study_date", "string"),
    (0x0008, 0x0030): ("study_time", "string"),
    (0x0008, 0x0050): ("accession_number", "string"),
    (0x0010, 0x0020): ("patient_id", "string"),
    (0x0010, 0x0010): ("patient_name", "string"),
    (0x0010, 0x1010): ("patient_age", "string"),
    (0x0008, 0x103E): ("series_description", "string"),
    (0x0018, 0x1030): ("protocol_name", "string"),
    (0x0018, 0x1020): ("software_versions", "string"),
    (0x0008, 0x0070): ("manufacturer", "string"),
    (0x0008, 0x1090): ("manufacturer_model_name", "string"),
    (0x0018, 0x1000): ("device_serial_number", "string"),
    (0x0020, 0x0011): ("series_number", "int"),
    (0x0020, 0x0013): ("instance_number", "int"),
    (0x0028, 0x0010): ("image_rows", "int"),
    (0x0018, 0x0080): ("repetition_time", "double"),
    (0x0018, 0x0081): ("echo_time", "double"),
    (0x0018, 0x0050): ("slice_thickness", "double"),
    (0x0018, 0x1314): ("flip_angle", "double"),
    (0x0010, 0x1030): ("patient_weight", "double"),
    (0x0018, 0x0087): ("magnetic_field_strength", "double"),
    (0x0028, 0x0030): ("pixel_spacing", "array<double>"),
}
HEADER_COLUMNS = ["path", *SUBJECT, "session_dir", *(name for name, _ in TAGS.values())]
_RAW_TAGS_SCHEMA = ", ".join(
    f"{name} string" for name, _ in [*TAGS.values(), ("reason", "string")]
)

# Constants for the DICOM data set encoding (PS3.5) and file format (PS3.10).
_PREAMBLE_BYTES = 128
_META_GROUP = 0x0002
_ITEM_GROUP = 0xFFFE
_TRANSFER_SYNTAX = (0x0002, 0x0010)
_ROWS = (0x0028, 0x0010)
_CHUNK_BYTES = 1 << 20
_PIXEL_DATA = (0x7FE0, 0x0010)
_DELIMITERS = {(0xFFFE, 0xE00D), (0xFFFE, 0xE0DD)}
_UNDEFINED_LENGTH = 0xFFFFFFFF
_LONG_VRS = {
    b"OB",
    b"OD",
    b"OF",
    b"OL",
    b"OV",
    b"OW",
    b"SQ",
    b"SV",
    b"UC",
    b"UN",
    b"UR",
    b"UT",
    b"UV",
}
_IMPLICIT_LITTLE_ENDIAN = "1.2.840.10008.1.2"
_BIG_ENDIAN_OR_DEFLATED = {"1.2.840.10008.1.2.2", "1.2.840.10008.1.2.1.99"}


def is_image() -> Column:
    return F.col("file_name").endswith(".dcm") & (F.size("folders") > 0)


def scan_headers(archive: DataFrame) -> DataFrame:
    """Read the tags of every ``.dcm`` file in a session folder, setting ``reason`` for unreadable files."""
    return _build_headers(
        parse_each_file(
            select_data_files(archive, "mri").where(is_image()),
            ["path"],
            read_header,
            _RAW_TAGS_SCHEMA,
        )
    )


def parse_stored_headers(contents: DataFrame) -> DataFrame:
    """Parse headers like ``scan_headers``, using the documents already ingested by the archive job."""
    tags = F.from_json("document", _RAW_TAGS_SCHEMA)
    return _build_headers(
        filter_by_sources(contents, "mri").select(
            F.col("file").alias("path"), F.inline(F.array(tags))
        )
    )


def _build_headers(raw_tags: DataFrame) -> DataFrame:
    path_columns = {
        name: path_segment(name) for name in ("zone", *SUBJECT, "session_dir")
    }
    typed_columns = {
        name: _cast_tag_value(F.col(name), data_type)
        for name, data_type in TAGS.values()
        if data_type != "string"
    }
    return raw_tags.withColumns(path_columns | typed_columns)


def _cast_tag_value(text: Column, data_type: str) -> Column:
    if data_type == "array<double>":
        return F.transform(
            F.split(null_if_empty(text), r"\\"), lambda item: parse_as(item, "double")
        )
    return parse_as(text, data_type)


class _UnreadableDicomError(Exception):
    """Raised when a file cannot be parsed. The message is the rejection reason."""


def read_header(path: str, stream: BinaryIO) -> Iterator[dict]:
    try:
        yield {
            TAGS[tag][0]: (
                _decode_unsigned_short(value) if tag == _ROWS else _decode_text(value)
            )
            for tag, value in _iter_selected_elements(stream)
        }
    except _UnreadableDicomError as error:
        yield {"reason": str(error)}


def _iter_selected_elements(
    stream: BinaryIO,
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield the top-level elements listed in ``TAGS``, skipping anything nested in sequences.

    The stream is read sequentially, because a file split into chunks does not support seeking.
    """

    def read_chunks(length: int) -> Iterator[bytes]:
        while length:
            if not (chunk := stream.read(min(length, _CHUNK_BYTES))):
                raise _UnreadableDicomError("cut_off")
            length -= len(chunk)
            yield chunk

    def read_uint(num_bytes: int) -> int:
        if len(data := stream.read(num_bytes)) < num_bytes:
            raise _UnreadableDicomError("cut_off")
        return int.from_bytes(data, "little")

    if (prefix := stream.read(_PREAMBLE_BYTES + 4))[_PREAMBLE_BYTES:] != b"DICM":
        raise _UnreadableDicomError("not_dicom" if prefix else "unreadable")

    # Track whether the data set and each open sequence or item use explicit value representation (VR).
    explicit_vr_stack = [True]
    while (group := stream.read(2)) or len(explicit_vr_stack) > 1:
        tag = int.from_bytes(group, "little"), read_uint(2)
        if tag == _PIXEL_DATA and len(explicit_vr_stack) == 1:
            return
        has_explicit_vr = tag[0] == _META_GROUP or (
            explicit_vr_stack[-1] and tag[0] != _ITEM_GROUP
        )
        vr = stream.read(2) if has_explicit_vr else None
        if vr in _LONG_VRS:
            read_uint(2)
        length = read_uint(4 if vr is None or vr in _LONG_VRS else 2)

        if length == _UNDEFINED_LENGTH:
            explicit_vr_stack.append(explicit_vr_stack[-1] and vr != b"UN")
        elif tag in _DELIMITERS and len(explicit_vr_stack) > 1:
            explicit_vr_stack.pop()
        elif tag in TAGS and len(explicit_vr_stack) == 1:
            yield tag, b"".join(read_chunks(length))
        elif tag == _TRANSFER_SYNTAX:
            if (
                transfer_syntax := _decode_text(b"".join(read_chunks(length)))
            ) in _BIG_ENDIAN_OR_DEFLATED:
                raise _UnreadableDicomError("unsupported_encoding")
            explicit_vr_stack[0] = transfer_syntax != _IMPLICIT_LITTLE_ENDIAN
        else:
            for _ in read_chunks(length):
                pass


def _decode_text(value: bytes) -> str:
    return value.rstrip(b" \0").decode(errors="replace")


def _decode_unsigned_short(value: bytes) -> str:
    return str(int.from_bytes(value, "little")) if len(value) == 2 else ""

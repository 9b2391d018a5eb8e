"""Helpers for building small synthetic DICOM files for tests."""

import struct

EXPLICIT_VR_SYNTAX = "1.2.840.10008.1.2.1"
IMPLICIT_VR_SYNTAX = "1.2.840.10008.1.2"
UNDEFINED_LENGTH = 0xFFFFFFFF

# Column name -> (tag, value representation), in the header table's column order.
ELEMENTS = {
    "study_date": (0x00080020, "DA"),
    "study_time": (0x00080030, "TM"),
    "accession_number": (0x00080050, "SH"),
    "patient_id": (0x00100020, "LO"),
    "patient_name": (0x00100010, "PN"),
    "patient_age": (0x00101010, "AS"),
    "series_description": (0x0008103E, "LO"),
    "protocol_name": (0x00181030, "LO"),
    "software_versions": (0x00181020, "LO"),
    "manufacturer": (0x00080070, "LO"),
    "manufacturer_model_name": (0x00081090, "LO"),
    "device_serial_number": (0x00181000, "LO"),
    "series_number": (0x00200011, "IS"),
    "instance_number": (0x00200013, "IS"),
    "image_rows": (0x00280010, "US"),
    "repetition_time": (0x00180080, "DS"),
    "echo_time": (0x00180081, "DS"),
    "slice_thickness": (0x00180050, "DS"),
    "flip_angle": (0x00181314, "DS"),
    "patient_weight": (0x00101030, "DS"),
    "magnetic_field_strength": (0x00180087, "DS"),
    "pixel_spacing": (0x00280030, "DS"),
}


def encode_element(
    tag: int, vr: str | None, value: bytes, length: int | None = None
) -> bytes:
    tag_bytes = struct.pack("<HH", tag >> 16, tag & 0xFFFF)
    length = len(value) if length is None else length
    if vr is None:
        return tag_bytes + struct.pack("<I", length) + value
    return (
        tag_bytes
        + vr.encode()
        + struct.pack("<xxI" if vr in ("OW", "SQ", "UN") else "<H", length)
        + value
    )


def encode_undefined_length_sequence(tag: int, vr: str | None, content: bytes) -> bytes:
    """Encode a single-item sequence, using undefined length for both the sequence and the item."""
    item = encode_element(0xFFFEE000, None, content, UNDEFINED_LENGTH) + encode_element(
        0xFFFEE00D, None, b""
    )
    return encode_element(tag, vr, item, UNDEFINED_LENGTH) + encode_element(
        0xFFFEE0DD, None, b""
    )


def make_dicom(
    transfer_syntax: str = EXPLICIT_VR_SYNTAX, extra: bytes = b"", **tags: str | int
) -> bytes:
    """Build a DICOM file with the given tags, pixel data, and a doubly nested series number that parsers must ignore."""

    def resolve_vr(vr: str) -> str | None:
        return None if transfer_syntax == IMPLICIT_VR_SYNTAX else vr

    def encode_value(value: str | int, padding: bytes = b" ") -> bytes:
        data = struct.pack("<H", value) if isinstance(value, int) else value.encode()
        return data + padding * (len(data) % 2)

    elements = sorted((*ELEMENTS[name], value) for name, value in tags.items())
    body = b"".join(
        encode_element(tag, resolve_vr(vr), encode_value(value))
        for tag, vr, value in elements
    )
    nested_sequence = encode_undefined_length_sequence(
        0x00400008,
        resolve_vr("SQ"),
        encode_element(0x00200011, resolve_vr("IS"), b"99"),
    )
    meta = encode_element(0x00020010, "UI", encode_value(transfer_syntax, b"\0"))
    pixels = encode_element(0x7FE00010, resolve_vr("OW"), bytes(16))
    return (
        bytes(128)
        + b"DICM"
        + meta
        + body
        + encode_undefined_length_sequence(
            0x00400275, resolve_vr("SQ"), nested_sequence
        )
        + extra
        + pixels
    )

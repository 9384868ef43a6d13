"""Helpers for building R data (RDS) files in tests."""

import gzip
import struct

NA_INTEGER = -(2**31)
NIL = struct.pack(">i", 254)


def word(value: int) -> bytes:
    return struct.pack(">i", value)


def string(text: str | None) -> bytes:
    if text is None:
        return word(9) + word(-1)
    return word(0x8009) + word(len(text.encode())) + text.encode()


def encode_symbol(name: str) -> bytes:
    return word(1) + string(name)


def encode_named_pairlist(items: dict[str, bytes]) -> bytes:
    return (
        b"".join(
            word(0x402) + encode_symbol(name) + item for name, item in items.items()
        )
        + NIL
    )


def encode_pairlist(*items: bytes) -> bytes:
    return b"".join(word(2) + item for item in items) + NIL


def encode_vector(
    type_code: int, items: list[bytes], attributes: dict[str, bytes] | None
) -> bytes:
    header = word(type_code | 0x200 if attributes else type_code) + word(len(items))
    return (
        header
        + b"".join(items)
        + (encode_named_pairlist(attributes) if attributes else b"")
    )


def strings(values: list, attributes=None) -> bytes:
    return encode_vector(16, list(map(string, values)), attributes)


def integers(values: list[int], attributes=None) -> bytes:
    return encode_vector(13, list(map(word, values)), attributes)


def encode_doubles(values: list[float], attributes=None) -> bytes:
    return encode_vector(14, [struct.pack(">d", value) for value in values], attributes)


def encode_altrep(class_name: str, state: bytes) -> bytes:
    return (
        word(238)
        + encode_pairlist(
            encode_symbol(class_name), encode_symbol("base"), integers([13])
        )
        + state
        + NIL
    )


def encode_data_frame(
    columns: dict[str, bytes], classes=("tbl_df", "data.frame")
) -> bytes:
    attributes = {"names": strings(list(columns)), "class": strings(list(classes))}
    return encode_vector(19, list(columns.values()), attributes)


def encode_rds(payload: bytes, version: int = 2, compress=gzip.compress) -> bytes:
    encoding = word(5) + b"UTF-8" if version == 3 else b""
    return compress(
        b"X\n" + word(version) + word(0x40300) + word(0x20300) + encoding + payload
    )

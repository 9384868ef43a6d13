"""Reader for RDS files, each holding one compressed R data frame as written by `saveRDS`.

The format is column-oriented and compressed as a whole, so files are not splittable.
Only the vector types used in data frames are supported.
"""

import bz2
import gzip
import lzma
import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from podium.schema import FILE_COLUMNS
from podium.sources.files import FileFormat, RejectedFileError, require_columns

# Type codes and flag bits of R's serialization format.
_SYMBOL, _PAIR, _STRING = 1, 2, 9
_LOGICALS = 10
_INTEGERS = 13
_DOUBLES = 14
_STRINGS = 16
_LIST = 19
_ALTREP, _NIL, _EARLIER_SYMBOL = 238, 254, 255
_HAS_ATTRIBUTES = 0x200
_HAS_NAME = 0x400
_LATIN1 = 0x4000
_NA_INTEGER = -(2**31)

_DECOMPRESSORS = {
    b"\x1f\x8b": gzip.decompress,
    b"BZ": bz2.decompress,
    b"\xfd7": lzma.decompress,
}
_UNITS_PER_DAY = {"Date": 1, "POSIXct": 86_400}
_ROWS_PER_BATCH = 10_000
_CORRUPTION_ERRORS = (
    ValueError,
    TypeError,
    LookupError,
    EOFError,
    OSError,
    RecursionError,
    struct.error,
    zlib.error,
    lzma.LZMAError,
)


class RdsFormat(FileFormat):
    def decode(self, stream: BinaryIO, split: dict) -> Iterator[Sequence[pa.Array]]:
        compressed = stream.read()
        if not compressed:
            raise RejectedFileError("empty")
        try:
            frame = _Decoder(
                _DECOMPRESSORS.get(compressed[:2], gzip.decompress)(compressed)
            ).whole()
            if frame.kind != _LIST or "data.frame" not in frame.attribute("class"):
                raise RejectedFileError("no_frame")
            column_names = frame.attribute("names")
            require_columns(column_names)
            columns = [
                _to_string_array(frame.values[column_names.index(name)])
                for name in FILE_COLUMNS
            ]
            table = pa.table(columns, names=FILE_COLUMNS)
        except _CORRUPTION_ERRORS as error:
            raise RejectedFileError("unreadable", str(error)) from error
        for batch in table.to_batches(_ROWS_PER_BATCH):
            yield batch.columns


@dataclass
class _Item:
    kind: int
    values: Sequence = ()
    attributes: dict[str, "_Item"] = field(default_factory=dict)

    def attribute(self, name: str) -> list:
        return list(self.attributes[name].values) if name in self.attributes else []


class _Decoder:
    def __init__(self, data: bytes):
        self._data, self._at = data, 0
        self._symbols: list[_Item] = []

    def whole(self) -> _Item:
        magic, version, _, _ = struct.unpack(">2s3i", self._take(14))
        if magic != b"X\n" or version not in (2, 3):
            raise ValueError("not R's XDR serialization")
        if version == 3:
            self._take(self._integer())
        item = self._item()
        if self._at != len(self._data):
            raise ValueError("bytes follow the object")
        return item

    def _item(self) -> _Item:
        flags = self._integer()
        item = _Item(flags & 0xFF)
        if item.kind == _EARLIER_SYMBOL:
            return self._symbols[(flags >> 8) - 1]
        if item.kind == _ALTREP:
            return _expand_altrep(self._item(), self._item(), self._item())
        if item.kind == _SYMBOL:
            item.values = [self._string(self._integer())]
            self._symbols.append(item)
        elif item.kind == _PAIR:
            name = self._item().values[0] if flags & _HAS_NAME else None
            item.values = [(name, self._item()), *self._item().values]
        elif item.kind == _STRING:
            item.values = [self._string(flags)]
        elif item.kind in (_LOGICALS, _INTEGERS):
            item.values = np.frombuffer(self._take(4 * self._integer()), ">i4").astype(
                np.int32
            )
        elif item.kind == _DOUBLES:
            item.values = np.frombuffer(self._take(8 * self._integer()), ">f8").astype(
                np.float64
            )
        elif item.kind == _STRINGS:
            item.values = [
                self._string(self._integer()) for _ in range(self._integer())
            ]
        elif item.kind == _LIST:
            item.values = [self._item() for _ in range(self._integer())]
        elif item.kind != _NIL:
            raise ValueError(f"unsupported R type {item.kind}")
        if flags & _HAS_ATTRIBUTES:
            item.attributes = dict(self._item().values)
        return item

    def _string(self, flags: int) -> str | None:
        if flags & 0xFF != _STRING:
            raise ValueError("a string was expected")
        length = self._integer()
        encoding = "latin-1" if flags & _LATIN1 else "utf-8"
        return None if length == -1 else self._take(length).decode(encoding)

    def _integer(self) -> int:
        return int.from_bytes(self._take(4), signed=True)

    def _take(self, length: int) -> bytes:
        chunk = self._data[self._at : self._at + length]
        if len(chunk) != length:
            raise EOFError("the file ends inside the object")
        self._at += length
        return chunk


def _expand_altrep(class_info: _Item, state: _Item, attributes: _Item) -> _Item:
    """Expand an ALTREP object (serialization version 3) into a plain vector."""
    class_name = class_info.values[0][1].values[0]
    if class_name in ("compact_intseq", "compact_realseq"):
        length, start, step = state.values
        vector = _Item(
            _INTEGERS, np.arange(start, start + length * step, step).astype(np.int64)
        )
    elif class_name == "deferred_string":
        vector = _Item(_STRINGS, _to_string_array(state.values[0][1]).to_pylist())
    elif class_name.startswith("wrap_"):
        vector = state.values[0][1]
    else:
        raise ValueError(f"unsupported R vector form {class_name}")
    return _Item(vector.kind, vector.values, dict(attributes.values))


def _to_string_array(column: _Item) -> pa.Array:
    """Convert a column to strings: lossless numbers, factor labels, ISO dates, and null for NA."""
    if not isinstance(column.values, np.ndarray):
        return pa.array(column.values, pa.string())
    values = column.values
    null_mask = np.isnan(values) if column.kind == _DOUBLES else values == _NA_INTEGER
    if "levels" in column.attributes:
        labels = pa.array([None, *column.attribute("levels")], pa.string())
        return labels.take(
            pa.array(values, mask=(values < 0) | (values >= len(labels)))
        )
    for class_name in column.attribute("class"):
        if class_name in _UNITS_PER_DAY:
            epoch_days = np.clip(
                np.nan_to_num(values) / _UNITS_PER_DAY[class_name], -1e9, 1e9
            )
            return pa.array(
                np.floor(epoch_days).astype("datetime64[D]").astype(str), mask=null_mask
            )
    return pa.array(values, mask=null_mask).cast(pa.string())

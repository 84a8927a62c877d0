"""Encode and parse WARC 1.1 records (one gzip member each) and locate them from any offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_READ_BYTES = 2**14
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)

# An archive nested in a payload is only visible in uncompressed deflate blocks, which are shorter
# than this. A longer contiguous chain of records therefore cannot be nested in another record.
_MIN_CHAIN_BYTES = 2**16


class Record(NamedTuple):
    """A WARC record: its byte range, header fields keyed by lowercase name, and content block."""

    offset: int
    stop: int
    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP header fields and raw body. A non-HTTP block is returned as the body.

        Accepts bare line feeds, which some servers use to terminate header lines.
        """
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return {}, self.block
        header, *body = re.split(rb"\r?\n\r?\n", self.block, maxsplit=1)
        return _parse_fields(header), b"".join(body)


class CorruptRange(NamedTuple):
    """A byte range from which no record could be read."""

    offset: int
    stop: int


def decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Return the body unchanged if it is not chunked."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        chunk_size = int(size_match[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        offset = size_match.end() + chunk_size
        chunks.append(body[size_match.end() : offset])
    return body


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    record = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def iter_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record | CorruptRange]:
    """Yield the records that start in a byte range. The last may extend well past its end.

    The boundary search only accepts the start of a long record chain, so it skips corrupt bytes and
    the few records just before them. Each split therefore reads on to a boundary that a later split
    will accept. For any choice of splits, each byte belongs to exactly one record or corrupt range.
    """
    offset = _find_first_record_offset(file, file_size, start, stop) if start else 0
    if offset is None:
        return
    while offset < stop or not _starts_record_chain(file, file_size, offset):
        record = _read_record_at(file, offset)
        if record is None:
            record = CorruptRange(
                offset,
                _find_first_record_offset(file, file_size, offset + 1, file_size)
                or file_size,
            )
        yield record
        offset = record.stop


def _find_first_record_offset(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> int | None:
    for buffer_start in range(start, stop, _READ_BYTES):
        file.seek(buffer_start)
        buffer = file.read(min(_READ_BYTES, stop - buffer_start) + len(_GZIP_MAGIC) - 1)
        for magic_match in re.finditer(_GZIP_MAGIC, buffer):
            if _starts_record_chain(
                file, file_size, buffer_start + magic_match.start()
            ):
                return buffer_start + magic_match.start()
    return None


def _starts_record_chain(file: BinaryIO, file_size: int, offset: int) -> bool:
    target_offset = min(offset + _MIN_CHAIN_BYTES, file_size)
    while offset < target_offset and (record := _read_record_at(file, offset)):
        offset = record.stop
    return offset >= target_offset


def _read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Read the gzipped record at ``offset``. Return None if its checksum or header is invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    stop = offset
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            return None
        stop += len(compressed) - len(decompressor.unused_data)
    header, _, remainder = bytes(content).partition(_BLANK_LINE)
    fields = _parse_fields(header)
    block = remainder.removesuffix(_BLANK_LINE)
    declared_length = fields.get("content-length", "")
    if "warc-type" not in fields or declared_length != str(len(block)).zfill(
        len(declared_length)
    ):
        return None
    return Record(offset, stop, fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines that start with whitespace."""
    unfolded = re.sub(
        r"\n[ \t]+", " ", header.decode(errors="replace").replace("\r\n", "\n")
    )
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}

"""Serialize and parse WARC 1.1 records and Zstandard archives (the IIPC's ``.warc.zst`` format).

An archive starts with a skippable frame that holds its dictionary. Each record follows in a separate
frame, so it can be read from its offset using only the dictionary.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from itertools import chain

import zstandard

# Magic numbers: the dictionary's skippable frame, and the lowest of the sixteen reserved for skippable frames.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
# A skippable frame starts with its magic number and the size of its content.
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8

HEADER_TERMINATOR = b"\r\n\r\n"
# Each dictionary is trained on this many bytes of the archive's records, with each record truncated to SAMPLE_BYTES.
TRAINING_BYTES = 2 << 20
SAMPLE_BYTES = 32 << 10
DICTIONARY_BYTES = 64 << 10
# Minimums accepted by the Zstandard dictionary trainer.
MIN_SAMPLES, MIN_DICTIONARY_BYTES = 8, 1024
READ_BYTES = 8 << 10


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header fields and content block."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + HEADER_TERMINATOR
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    fields, body = split_header(record)
    length = int(fields.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[length:] != HEADER_TERMINATOR:
        raise ValueError("A frame does not hold exactly one WARC record.")
    return fields, body[:length]


def build_archives(
    records: Iterator[bytes], archive_bytes: int, level: int
) -> Iterator[bytearray]:
    """Compress records into archives, rolling over at ``archive_bytes`` once all training records are written."""
    while training_records := _take_bytes(records, min(TRAINING_BYTES, archive_bytes)):
        dictionary = _train_dictionary(training_records, level)
        compressed_dict = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress(dictionary.as_bytes())
        archive = bytearray(
            struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        compressor = zstandard.ZstdCompressor(
            level=level, dict_data=dictionary, write_checksum=True
        )
        for count, record in enumerate(chain(training_records, records), start=1):
            archive += compressor.compress(record)
            if len(archive) >= archive_bytes and count >= len(training_records):
                break
        yield archive


def read_archive(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each record. Raises if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        _require_bytes(archive, offset + SKIPPABLE_HEADER_BYTES)
        magic, size = struct.unpack_from(SKIPPABLE_HEADER, archive, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            end = offset + SKIPPABLE_HEADER_BYTES + size
            _require_bytes(archive, end)
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(bytes(archive[end - size : end]))
        else:
            frame = decompressor.decompressobj()
            chunks = []
            end = offset
            while not frame.eof:
                _require_bytes(archive, end + 1)
                chunks.append(frame.decompress(archive[end : end + READ_BYTES]))
                end = min(end + READ_BYTES, len(archive)) - len(frame.unused_data)
            yield offset, end - offset, b"".join(chunks)
        offset = end


def _take_bytes(records: Iterator[bytes], n_bytes: int) -> list[bytes]:
    batch = []
    while n_bytes > 0 and (record := next(records, None)):
        batch.append(record)
        n_bytes -= len(record)
    return batch


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary, repeating samples if there are too few. Fixing ``k`` and ``d`` avoids a parameter search."""
    samples = [record[:SAMPLE_BYTES] for record in records]
    size = min(
        DICTIONARY_BYTES, max(MIN_DICTIONARY_BYTES, sum(map(len, samples)) // 16)
    )
    samples *= -(-MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _create_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = zstandard.ZstdDecompressor().decompressobj().decompress(dict_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )


def _require_bytes(archive: memoryview, end: int) -> None:
    if end > len(archive):
        raise ValueError("The archive ends in the middle of a frame.")

"""Serialisation of WARC 1.1 records and ``.warc.zst`` files.

A file starts with a skippable frame containing a Zstandard dictionary. Each record is a separate frame, which allows
random access, while the dictionary compresses content that records share, such as headers, menus and markup.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_BYTES = 110 * 1024
# Training fails with fewer samples than this, and the dictionary should be much smaller than its training data.
_MIN_TRAINING_SAMPLES = 8
_SAMPLE_TO_DICTIONARY_RATIO = 20

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MISSING_URL_PLACEHOLDER = "urn:kerbside:no-url"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = self.fields | {
            "WARC-Block-Digest": _digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join((f"WARC/1.1\r\n{header}\r\n".encode(), self.block, b"\r\n\r\n"))


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return _MISSING_URL_PLACEHOLDER if url is None else quote(url, _URI_SAFE_CHARS)


def build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return Record(fields, b"software: kerbside\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> Record:
    """Build a response record or, if ``original_id`` is set, a revisit record with HTTP headers but no payload."""
    digest = _digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return Record(fields, http_headers.encode() + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original_id, original_url, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original_url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": str(original_id),
    }
    return Record(fields | revisit_fields, http_headers.encode())


def parse_page_record(record: Record) -> dict:
    """Parse a record from :func:`build_page_record`. For a response, compute the payload size and verify its digest."""
    fields = record.fields
    http_headers, _, payload = record.block.partition(b"\r\n\r\n")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(fields["WARC-Page-ID"]),
        "payload_bytes": (
            int(http_headers.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _MISSING_URL_PLACEHOLDER
            else fields["WARC-Target-URI"]
        ),
        "payload": None if is_revisit else payload,
    }


def start_archive(
    file: BinaryIO, samples: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train a dictionary on sample records, write it to the file, and return a compressor that uses it."""
    dict_size = min(
        max(sum(map(len, samples)) // _SAMPLE_TO_DICTIONARY_RATIO, 1024),
        _DICTIONARY_BYTES,
    )
    training_samples = list(samples) * -(-_MIN_TRAINING_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        dict_size, training_samples, k=256, d=8, level=level
    )
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    file.write(
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )
    return zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def _open_archive(file: BinaryIO) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive does not begin with a dictionary.")
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_record(content: bytes) -> Record:
    header, _, body = content.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(fields["Content-Length"]) + 4
    ):
        raise ValueError("A frame does not hold exactly one record.")
    return Record(fields, body[:-4])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream the records of an archive. A corrupt or truncated frame raises an error."""
    decompressor, buffer = _open_archive(file), b""
    while buffer := buffer or file.read(io.DEFAULT_BUFFER_SIZE):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := file.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError("The archive ends within a record.")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield _parse_record(b"".join(chunks))


def read_record(file: BinaryIO, offset: int, size: int) -> Record:
    """Return the record at ``offset``, reading only the dictionary and that record's frame."""
    decompressor = _open_archive(file)
    file.seek(offset)
    return _parse_record(decompressor.decompress(file.read(size)))

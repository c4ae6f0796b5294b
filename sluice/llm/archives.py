"""Web archives with one Zstandard frame per record and the dictionary in front.

An archive starts with a skippable frame that holds its compression dictionary. Each WARC
record is a frame of its own, so records can be read singly. Pages with equal payloads are
stored once: the page with the smallest id is a ``response``, all others are ``revisit``
records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import read_bytes, shared_folder, stored, write_bytes

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 65_536
FILE_BYTES = 32 << 20      # of uncompressed records, after which an archive is closed
SAMPLE_BYTES = 4 << 20     # of an archive's first records, which train its dictionary
_FIELD = re.compile(rb"([!-9;-~]+):[ \t]*(.*)")


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    few, size = [], 0
    for sample in samples:
        few.append(sample[:16_384])
        size += len(few[-1])
        if size >= SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, few)
    except zstandard.ZstdError:  # too few or too small samples to train on
        return zstandard.ZstdCompressionDict(b"".join(few)[-DICTIONARY_BYTES:].ljust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: list[bytes]) -> Iterator[bytes]:
    """The parts of an archive file: the dictionary frame, then one frame per record."""
    dictionary = _dictionary(records)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True,
                                          write_content_size=True)
    for record in records:
        yield compressor.compress(record)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, found from its header and block headers."""
    try:
        if bytes(data[start:start + 4]) != zstandard.FRAME_HEADER:
            raise ValueError(f"no frame at byte {start}")
        at = start + zstandard.frame_header_size(data[start:start + 18])
        last = False
        while not last:
            head = int.from_bytes(data[at:at + 3], "little")
            if at + 3 > len(data):
                raise ValueError("archive is cut short")
            last, kind, size = bool(head & 1), head >> 1 & 3, head >> 3
            at += 3 + (1 if kind == 1 else size)
        at += 4 * zstandard.get_frame_parameters(data[start:start + 18]).has_checksum
    except zstandard.ZstdError as error:
        raise ValueError(f"bad frame at byte {start}: {error}") from error
    if at > len(data):
        raise ValueError("archive is cut short")
    return at


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record's headers (names in lower case) and block; damage raises ``ValueError``."""
    if len(data) < 8:
        raise ValueError("archive is cut short")
    magic, size = struct.unpack("<II", data[:8])
    if magic != DICTIONARY_MAGIC or 8 + size > len(data):
        raise ValueError("archive does not start with a dictionary frame")
    dictionary = data[8:8 + size]
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    view, at = memoryview(data), 8 + size
    while at < len(data):
        end = _frame_end(view, at)
        try:
            record = reader.decompress(view[at:end])
        except zstandard.ZstdError as error:
            raise ValueError(f"bad frame at byte {at}: {error}") from error
        yield parse_record(record)
        at = end


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record, after checking its version line, fields and length."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or version != b"WARC/1.1":
        raise ValueError("record has no WARC/1.1 header")
    headers = {}
    for line in lines:
        field = _FIELD.fullmatch(line)
        if not field:
            raise ValueError(f"bad header line {line[:80]!r}")
        headers[field[1].decode().lower()] = field[2].decode()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers)
    if missing:
        raise ValueError(f"record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdecimal() or rest[int(headers["content-length"]):] != b"\r\n\r\n":
        raise ValueError("record's length is not its Content-Length")
    return headers, rest[:-4]


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _clean_url(url: str | None) -> str | None:
    """The address with control characters percent-encoded, so it stays on its header line."""
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` if ``refers_to`` names the page stored before."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": _clean_url(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Page-ID": None if page_id is None else str(page_id),
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        return _record(headers, http + payload)
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["X-Refers-To-Page-ID"] = str(refers_to)
    return _record(headers, http)


def _write_batches(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[bytes] = []
        held = 0

        def write() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_bytes(path, write_archive(records))
            return pa.RecordBatch.from_pylist([{"path": path, "records": len(records)}])

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, refers_to = (c[row].as_py() for c in batch.columns)
                records.append(page_record(page_id, url, (html or "").encode(), refers_to, date))
                held += len(records[-1])
                if held >= FILE_BYTES:
                    yield write()
                    records, held = [], 0
        if records:
            yield write()
    return run


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                   folder: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)``; returns ``path, records``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    ``page_id`` is stored whole and the others refer to it; a null page is an empty payload.
    Rows that repeat the smallest id are stored whole each, as are rows without an id.
    """
    folder = folder or shared_folder(pages.sparkSession, "archives")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("payload"))
    # Only payloads seen under several ids are joined back: few rows, and never one hot group.
    repeated = (keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
                .groupBy("payload").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                .where("first < last").select("payload", "first"))
    planned = keyed.join(repeated, "payload", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))
    return stored(planned.mapInArrow(_write_batches(folder, date), "path string, records long"), "archive-files")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda value: None if value is None else int(value)
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows, held = [], 0
            for headers, block in read_archive(read_bytes(path)):
                payload = block.partition(b"\r\n\r\n")[2]
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                whole = headers["warc-type"] == "response"
                if whole and (payload_digest(payload) != digest or len(payload) != int(headers["x-payload-length"])):
                    raise ValueError(f"payload of {headers['warc-record-id']} is damaged")
                rows.append({
                    "page_id": number(headers.get("x-page-id")), "url": headers.get("warc-target-uri"),
                    "payload": payload if whole else None, "payload_bytes": int(headers["x-payload-length"]),
                    "payload_digest": digest, "record_type": headers["warc-type"],
                    "refers_to": number(headers.get("x-refers-to-page-id"))})
                held += len(payload)
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=_READ)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_READ)


_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the listed archives, checked: ids, address, payload, digest and type.

    ``payload`` is null for a revisit; its length and digest are those of the full payload.
    """
    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return files.select("path").repartition(tasks).mapInArrow(
        _read_batches, "page_id long, url string, payload binary, payload_bytes long, "
                       "payload_digest string, record_type string, refers_to long")

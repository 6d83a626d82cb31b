"""Web pages in Zstandard-compressed WARC archives: writing them and reading them back.

An archive starts with a skippable frame that holds a compression dictionary.  Every record
follows as a frame of its own, so records can be read one by one.  A page whose payload was
already stored becomes a ``revisit`` record, which has the payload's digest and names the record
that holds it.

Archives are written and read by Spark, so they can lie in any store that it reaches.  A task
closes an archive when its records reach a set size, which bounds what a reader must hold.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.texts import map_texts, text_bytes
from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import checkpoint_folder, cut_lineage
from tallyframe.sources.tables import read_table

# Payloads below this size are stored each time.
LEAST_SHARED_BYTES = 100
# Records of one archive before compression; a larger record has an archive of its own.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES, SAMPLE_BYTES, SAMPLE_RECORDS = 32 << 10, 8 << 10, 400
# Compressed bytes handed to the decompressor at a time.
READ_BYTES = 16 << 10
# First four bytes of the frame with the dictionary, of any skippable frame, of a dictionary
# and of compressed data, as little-endian numbers.
DICTIONARY_FRAME, SKIPPABLE_FRAMES, DICTIONARY, COMPRESSED = 0x184D2A5D, range(0x184D2A50, 0x184D2A60), 0xEC30A437, 0xFD2FB528
# Spark ends every archive with this text: a skippable frame without content.
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
RECORD_URI = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED_HEADERS = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def number(data: bytes, at: int) -> int:
    return int.from_bytes(data[at : at + 4], "little")


def record(key: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A WARC record of a page: a response, or a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_URI}{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"{RECORD_URI}{key}",
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_URI}{first}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """The records as one archive, with a dictionary learned from some of them."""
    samples = [r[:SAMPLE_BYTES] for r in records[:: len(records) // SAMPLE_RECORDS + 1]]
    try:
        learned = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # Too few or too short records to learn from.
        learned = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True)
    frames = [compressor.compress(r) for r in records]
    if learned is not None:
        content = zstandard.ZstdCompressor().compress(learned.as_bytes())
        frames.insert(0, DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
    return b"".join(frames)


def stored_before(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``digest, first`` for every payload that several pages share: the smallest of their ids."""
    payload = F.coalesce(payload_col, F.lit(""))
    large = pages.where(F.octet_length(payload) >= LEAST_SHARED_BYTES)
    shared = large.groupBy(F.unhex(F.sha2(payload, 256)).alias("digest")).agg(F.min(id_col).alias("first"), F.count("*").alias("pages"))
    return cut_lineage(shared.where("pages > 1").select("digest", "first"))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write a record for every row of ``pages`` to archives in ``folder``, a new one.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the smallest
    id is stored and the others revisit it; rows that repeat that id are stored again.  A null
    payload is empty.  A null url is written as the record's own name, and characters that a URL
    can't hold are escaped.  ``date`` is when the pages were fetched.  Ids are whole numbers;
    other columns are not read.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("key"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    shared = stored_before(rows, "key", "payload")
    digest = F.unhex(F.sha2(F.coalesce("payload", F.lit("")), 256))
    dated = join_dimension(rows.withColumn("digest", digest), shared, "digest", "left")
    known = dated.select("payload", "key", "url", F.when(F.col("first") != F.col("key"), F.col("first")).alias("first"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            others = (batch.column(i).to_pylist() for i in (1, 2, 3))
            for payload, key, url, first in zip(text_bytes(batch.column(0)), *others):
                new = record(key, url, payload, first, date)
                if records and size + len(new) > ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(records)], pa.binary())], ["archive"])
                    records, size = [], 0
                records.append(new)
                size += len(new)
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([archive(records)], pa.binary())], ["archive"])

    # A row is an archive and becomes a file of its own, byte for byte.
    archives = map_texts(known, write, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive, each from a frame of its own."""
    at, dictionary = 0, None
    if len(data) >= 8 and number(data, 0) == DICTIONARY_FRAME:
        at = 8 + number(data, 4)
        content = data[8:at]
        if number(content, 0) == COMPRESSED:
            content = zstandard.ZstdDecompressor().decompress(content)
        if number(content, 0) != DICTIONARY:
            raise ValueError("the archive's first frame holds no dictionary")
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    view = memoryview(data)
    while at < len(data):
        if number(data, at) in SKIPPABLE_FRAMES:
            at += 8 + number(data, at + 4)
            continue
        frame, content = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive's last frame is cut off")
            content.append(frame.decompress(view[at : at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(data)) - len(frame.unused_data)
        yield b"".join(content)


def headers(lines: bytes) -> dict[str, str]:
    return {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines.decode().split("\r\n"))}


def parsed(data: bytes) -> dict:
    """The fields of a WARC record, after checks of its headers and lengths."""
    head, end, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not end or not re.fullmatch(rb"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    fields = headers(lines)
    if missing := [name for name in NEEDED_HEADERS if not fields.get(name)]:
        raise ValueError(f"a record lacks {', '.join(missing)}")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']} isn't as long as it says")
    found = {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI")}
    found |= {"date": fields["WARC-Date"], "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None}
    block = rest[:length]
    if fields.get("Content-Type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(headers(http.partition(b"\r\n")[2]).get("Content-Length", len(payload)))
    else:
        payload, size = block, length
    digest = fields.get("WARC-Payload-Digest", "")
    if found["record_type"] == "revisit":
        payload = None
    else:
        own = f"sha256:{sha256(payload).hexdigest()}"
        if size != len(payload) or (digest.startswith("sha256:") and digest != own):
            raise ValueError(f"{fields['WARC-Record-ID']} holds another payload than it says")
        digest = own
    return found | {"payload_bytes": size, "payload_digest": digest.removeprefix("sha256:"), "payload": payload}


RECORD_TYPES = {
    "record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "date": pa.string(), "refers_to": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: ``record_id, record_type, url, date,
    refers_to, payload_bytes, payload_digest, payload``.

    A revisit has the size and SHA-256 of the payload that it refers to, but no payload of its
    own.  A record whose headers, lengths or digest don't hold ends the job with an error.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for content in frames(data.as_py()):
                    rows.append(parsed(content))
                    size += len(content)
                    if size > ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(RECORD_TYPES))
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(RECORD_TYPES))

    schema = ", ".join(f"{name} {'bigint' if t == pa.int64() else t}" for name, t in RECORD_TYPES.items())
    return map_texts(spark.read.format("binaryFile").load(folder).select("content"), read, schema)


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written archives tells of it."""
    folder = f"{checkpoint_folder(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    key = F.substring_index("record_id", ":", -1).cast("bigint")
    first = F.substring_index("refers_to", ":", -1).cast("bigint")
    return read_archives(spark, folder).select(
        key.alias("page_id"), "payload_bytes", "payload_digest", "record_type", first.alias("refers_to"), "url"
    )

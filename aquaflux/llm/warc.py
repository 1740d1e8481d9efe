"""WARC archives with one Zstandard dictionary for many small records.

An archive starts with a skippable frame that holds the dictionary, followed
by one Zstandard frame for each record, so any record can be read alone and
any reader of ``.warc.zst`` files finds what it needs in the file itself. Pages
with equal payloads are archived once; the others are revisit records.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.llm.staging import Staging
from aquaflux.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that .warc.zst readers expect first
RECORDS = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def plan_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Decide which pages are archived in full and which refer to another page.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is the response (of rows that repeat that id, one); the
    others revisit it. Smaller payloads are always responses. Null html is an
    empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"),
                        F.monotonically_increasing_id().alias("row")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    large = F.col("payload_bytes") >= least_bytes
    copies = (rows.where(large).groupBy("payload_digest")
              .agg(F.max(F.struct(F.coalesce("page_id", F.lit(-(2**63))).alias("order"), "page_id", "row")).alias("original"),
                   F.count(F.lit(1)).alias("n"))
              .where("n > 1").select(F.col("payload_digest").alias("digest"), "original"))
    revisits = large & F.col("original").isNotNull() & (F.col("original.row") != F.col("row"))
    return rows.join(copies, F.col("payload_digest") == F.col("digest"), "left").select(
        "page_id", "url", F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")).alias("payload"), "payload_bytes", "payload_digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("original.page_id")).alias("refers_to"))


def _record(page_id, url, payload, size, digest, kind, refers_to) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {size}"]
    if page_id is not None:
        lines.append(f"WARC-Page-ID: {page_id}")
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=-._~''')}")
    if kind == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        if refers_to is not None:
            lines.append(f"WARC-Refers-To-Page-ID: {refers_to}")
        block = b""
    else:
        lines.append("Content-Type: application/http; msgtype=response")
        block = _HTTP + payload
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: DataFrame, samples: int = 1000, size: int = 65536) -> bytes:
    """A Zstandard dictionary from at most ``samples`` archived records, or b"" if there are too few.

    The records are picked by a hash of their payload; of each, the first 16 KB count.
    """
    full = records.where("record_type = 'response'")
    n = full.count()
    place = F.pmod(F.xxhash64("payload_digest"), F.lit(1 << 30)) / float(1 << 30)
    drawn = full.where(place < min(1.0, 2.0 * samples / max(n, 1))).select(
        "page_id", "url", F.substring("payload", 1, 16384).alias("payload"), "payload_bytes", "payload_digest",
        "record_type", "refers_to").limit(samples).collect()
    texts = [_record(*r) for r in drawn]
    if len(texts) < 8:
        return b""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, texts)) // 8), texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # records too alike or too small to learn from
        return b""


def write_archives(records: DataFrame, folder: str, dictionary: bytes, level: int = 3) -> DataFrame:
    """Write records to ``.warc.zst`` files under ``folder``, one for each task that has rows.

    ``folder`` is any location the executors share and pyarrow can open.
    Returns ``file`` and ``records``. A repeated task writes a file of its own,
    which the returned list then names instead.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        file, name, n = None, f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    store, path = pa.fs.FileSystem.from_uri(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    file = store.open_output_stream(path)
                    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                file.write(encoder.compress(_record(*row)))
                n += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([n], pa.int64())})

    return records.mapInArrow(write, "file string, records bigint")


def _frames(stream, dictionary: bytes | None) -> Iterator[bytes]:
    """The content of each frame after the dictionary's, one at a time."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decoder, part, data = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), [], b""
    while data := data or stream.read(1 << 20):
        part.append(decoder.decompress(data))
        data = decoder.unused_data if decoder.eof else b""
        if decoder.eof:
            yield b"".join(part)
            decoder, part = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
    if any(part):
        raise ValueError("the archive ends within a record")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if kind == "response":
        payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name]) if name in fields else None
    return (number("WARC-Page-ID"), fields.get("WARC-Target-URI"), payload, number("WARC-Payload-Length"), digest, kind,
            number("WARC-Refers-To-Page-ID"))


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``file``, each payload checked against its digest.

    ``payloads=False`` leaves the payloads out of the result (null).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = pa.fs.FileSystem.from_uri(name)
                with store.open_input_stream(path) as stream:
                    magic, size = struct.unpack("<II", stream.read(8))
                    if magic != DICTIONARY_FRAME:
                        raise ValueError(f"no dictionary frame in {name}")
                    rows, held = [], 0
                    for record in _frames(stream, stream.read(size)):
                        row = _parse(record)
                        held += len(row[2] or b"") if payloads else 100
                        rows.append(row if payloads else (*row[:2], None, *row[3:]))
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return files.select("file").mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) under a shared folder; returns the table of files."""
    folder = folder or work_dir(spark, "warc")
    if folder.startswith("/"):
        folder = f"file://{folder}"
    records = plan_records(pages)
    files = write_archives(records, folder, train_dictionary(records))
    return Staging(spark).write(files, "warc-files")

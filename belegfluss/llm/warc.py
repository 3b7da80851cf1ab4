"""Web archives (WARC 1.1) with a compression dictionary of their own.

Each archive begins with a skippable Zstandard frame that holds a dictionary
built from the archive's own records. Every record follows as a frame
of its own, so it can be read alone. Any reader of ``.warc.zst`` files can open
them; Spark names them ``.txt``, because its text sink writes them.

That sink ends each row with a separator, which here is an empty skippable frame and
means nothing to readers. So Spark's own commit takes care of lost executors, on any file system.

Pages with the same payload are stored once. The others become revisit records,
which have the HTTP header but no payload, and name the record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from belegfluss.llm.storage import settle
from belegfluss.workspace import run_dir

#: Magic number of the skippable frame with the dictionary, as .warc.zst files have it, and an empty frame of another kind.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
#: Record ids are this and the page's key; a page without a key has the last part only.
_ID, _NO_KEY = "urn:page:", "urn:page-without-key"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads that more than this share of all copies have are told to every task: at most as many as the share's inverse.
_FREQUENT = 0.001
_LEVEL, _DICTIONARY_BYTES = 6, 64 << 10
_READ = pa.schema([("page", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])


def _record_id(key: str | None) -> str:
    return f"<{_NO_KEY if key is None else _ID + quote(key, safe='')}>"


def _key(record_id: str | None) -> str | None:
    inner = (record_id or "").strip("<>")
    return unquote(inner[len(_ID):]) if inner.startswith(_ID) else None


def _record(key: str | None, url: str | None, payload: bytes, digest: str, n_bytes: int, revisits: bool, first: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if revisits else "response"), ("WARC-Record-ID", _record_id(key)), ("WARC-Date", date),
              ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if revisits:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(first))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def _archive(records: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=1000, d=8)
    except zstandard.ZstdError:
        # Too little to choose from: the records themselves serve as the dictionary.
        dictionary = zstandard.ZstdCompressionDict(b"".join(records)[:_DICTIONARY_BYTES])
    held = zstandard.ZstdCompressor(level=_LEVEL).compress(dictionary.as_bytes())
    packer = zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(held)), held, *map(packer.compress, records)])


def _firsts(pages: DataFrame, least_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The smallest key of each payload that several pages have (digest, first): those of
    the most frequent payloads, which are few, and all others."""
    spark = pages.sparkSession
    copied = settle(pages.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                    .where("n > 1"), run_dir(spark, "warc_copies"))
    limit = _FREQUENT * (copied.agg(F.sum("n")).first()[0] or 0)
    return copied.where(F.col("n") > limit).drop("n"), copied.where(F.col("n") <= limit).drop("n")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: datetime | None = None, least_bytes: int = 0, archive_bytes: int = 32 << 20) -> None:
    """Write one record for each row into archives below the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest key is
    a response and the others revisit it; rows that repeat that key are responses, too. A null payload is empty.
    A null key is never the smallest; such a page is a response if no other has its payload. A null URL becomes
    about:blank. ``date`` is the time of the crawl, now if not given. An archive holds some ``archive_bytes``
    before compression, or one longer record. No rows give no archives. Other columns are not read."""
    text = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), text.alias("payload"),
                        F.unhex(F.sha1(text)).alias("digest"), F.length(text).cast("long").alias("n_bytes"))
    frequent, others = _firsts(rows, least_bytes)
    revisits = lambda first: F.col(first).isNotNull() & ~F.col(first).eqNullSafe(F.col("key"))
    known = rows.join(F.broadcast(frequent.withColumnRenamed("first", "common")), "digest", "left")
    # Copies of frequent payloads look for nothing more: they leave their payload behind and are dealt out by their key.
    wanted = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.sha1(F.col("key").cast("string")).cast("binary"))
    found = (known.withColumns({"wanted": wanted, "payload": F.when(~revisits("common"), F.col("payload"))})
             .join(others.select(F.col("digest").alias("wanted"), "first"), "wanted", "left")
             .withColumn("first", F.coalesce("common", "first")))
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                page, address, body, digest, n_bytes, again, first = (x.as_py() for x in row)
                records.append(_record(page, address, b"" if again else body, base64.b32encode(digest).decode(), n_bytes, again, first, stamp))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": pa.array([_archive(records)], pa.binary())})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"archive": pa.array([_archive(records)], pa.binary())})

    (found.select(F.col("key").cast("string"), "url", "payload", "digest", "n_bytes", revisits("first").alias("again"), F.col("first").cast("string"))
     .mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path))


def _dictionary(content: bytes) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """An archive's dictionary, if it has one, and the place of its first record."""
    magic, size = struct.unpack("<II", content[:8])
    if magic != DICTIONARY_FRAME:
        return None, 0
    held = content[8:8 + size]
    if held.startswith(zstandard.FRAME_HEADER):
        held = zstandard.ZstdDecompressor().decompress(held)
    return zstandard.ZstdCompressionDict(held), 8 + size


def _header(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to an empty line, by name in lower case."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def records_of(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record of an archive."""
    dictionary, start = _dictionary(content)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(unpacker.stream_reader(memoryview(content)[start:], read_across_frames=True), 1 << 16)
    while stream.readline():
        fields = _header(stream)
        block = io.BufferedReader(io.BytesIO(stream.read(int(fields["content-length"]))))
        block.readline()
        yield fields, _header(block), block.read()
        stream.read(4)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record that ``write_archives`` wrote below ``path``: page (its key, as a string), url,
    record_type, payload_bytes and payload_digest of the full payload, refers_to (the page that has the
    payload, for revisits) and, if asked for, the payload, null for revisits.

    Digests and lengths of responses are those of the payload as read, so that damage shows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, http, payload in records_of(content.as_py()):
                    again = fields["warc-type"] == "revisit"
                    digest = (fields["warc-payload-digest"].removeprefix("sha1:") if again
                              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                    rows.append((_key(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"],
                                 int(http["content-length"]) if again else len(payload), digest, _key(fields.get("warc-refers-to")),
                                 payload if payloads and not again else None))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _READ.types)], schema=_READ)

    files = spark.read.format("binaryFile").load(path).select("content")
    read = files.mapInArrow(run, from_arrow_schema(_READ))
    return read if payloads else read.drop("payload")

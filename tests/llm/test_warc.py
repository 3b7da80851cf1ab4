"""Archives are written, read back and compared with the made-up pages."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import uuid
from collections import Counter

import zstandard

from belegfluss.llm import warc
from belegfluss.workspace import shared_dir

_random = random.Random(4)
BODIES = [f"<html><title>{i}</title><nav>Start | Impressum | Kontakt</nav>" + " ".join(_random.choices(["Öl", "Tee", "Brot", "Salz"], k=80)) for i in range(300)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, key string, first int")


def folder(spark):
    return f"{shared_dir(spark)}/{uuid.uuid4().hex}"


def test_every_page_comes_back(spark):
    rows = [(i, f"http://a.example/{i}?q=ä b", t) for i, t in enumerate(BODIES)]
    rows += [(1000 + i, None, BODIES[5]) for i in range(400)] + [(2000, "http://a.example/\r\nX: y", None), (2001, "u", ""), (None, "u", BODIES[7]),
             (None, "u", "allein"), (2002, "u", "WARC/1.1\r\n\r\n" + warc.EMPTY_FRAME), (2003, "u", "lang " * 100_000), (3, "again", BODIES[3])]
    path = folder(spark)
    warc.write_archives(frame(spark, rows).repartition(3), path, archive_bytes=100_000)
    got = warc.read_archives(spark, path).collect()
    first = {}
    for page, _, text in rows:
        first.setdefault(text or "", set()).add(page)
    first = {t: min((p for p in pages if p is not None), default=None) for t, pages in first.items()}
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    name = lambda page: None if page is None else str(page)
    want = Counter()
    for page, _, text in rows:
        text = text or ""
        again = page != first[text]
        want[name(page), "revisit" if again else "response", len(text.encode()), digest(text), name(first[text]) if again else None,
             None if again else text.encode()] += 1
    assert Counter((r.page, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got) == want


def test_short_payloads_are_all_stored(spark):
    path = folder(spark)
    warc.write_archives(frame(spark, [(1, "u", "kurz"), (2, "u", "kurz"), (3, "u", "länger als zehn"), (4, "u", "länger als zehn")]), path, least_bytes=10)
    assert sorted((r.page, r.refers_to) for r in warc.read_archives(spark, path).collect() if r.refers_to) == [("4", "3")]


def test_an_archive_is_plain_zstandard_with_its_dictionary_in_front(spark):
    path = folder(spark)
    warc.write_archives(frame(spark, [(i, "u", t) for i, t in enumerate(BODIES)]).coalesce(1), path)
    content = bytes(spark.read.format("binaryFile").load(path).first().content)
    magic, size = (int.from_bytes(content[k:k + 4], "little") for k in (0, 4))
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(content[8:8 + size]))
    assert dictionary.dict_id()
    text = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert text.count(b"WARC-Type: response") == 300
    without = sum(len(zstandard.ZstdCompressor(level=6).compress(t.encode())) for t in BODIES)
    assert len(content) < without


def test_no_pages_give_no_records(spark):
    path = folder(spark)
    warc.write_archives(frame(spark, [(1, "u", "x")]).where("false"), path)
    assert warc.read_archives(spark, path).count() == 0

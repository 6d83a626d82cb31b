"""Web archives: exact round trips, revisits, and records that don't hold what they say."""

from __future__ import annotations

from hashlib import sha256

import pytest
import zstandard

from tallyframe.llm.web_archives import ARCHIVE_BYTES, archive, frames, pages_archived, parsed, read_archives, record, write_archives

DATE = "2023-06-01T00:00:00Z"


def test_round_trip_and_revisits(spark, tmp_path):
    page, other = "<p>" + "words of a page " * 20 + "é漢</p>", "<h1>" + "x" * 100
    # Made-up pages: shared, short, null and very long payloads, odd urls and a repeated row.
    rows = [(7, "http://a.com/é x", page), (3, None, page), (9, "", page), (1, "http://b\r\nWARC-Type: x", "short"), (2, "u", "short")]
    rows += [(4, "u", None), (5, "u", ""), (6, "http://long", "ab" * ARCHIVE_BYTES), (8, "u", other), (8, "u", other), (10, "u", other), (11, "u", "é" * 50)]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    write_archives(pages, str(tmp_path / "archives"))
    found = read_archives(spark, str(tmp_path / "archives")).collect()
    assert len(found) == len(rows)
    stored = {r.record_id: r for r in found if r.record_type == "response"}
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in found:
        text = texts[int(r.record_id.rsplit(":", 1)[1])]
        assert (r.payload_bytes, r.payload_digest) == (len(text), sha256(text).hexdigest())
        assert bytes((stored[r.refers_to] if r.refers_to else r).payload) == text
    revisits = {r.record_id: r.refers_to for r in found if r.record_type == "revisit"}
    assert revisits == {"urn:record:7": "urn:record:3", "urn:record:9": "urn:record:3", "urn:record:10": "urn:record:8"}
    assert {r.url for r in found} >= {"http://a.com/%C3%A9%20x", "urn:record:3", "http://b%0D%0AWARC-Type:%20x"}


def test_archives_start_with_a_dictionary_that_helps():
    records = [record(i, "http://a.com", f"<html><p>page number {i} says {i * i}</p></html>".encode() * 3, None, DATE) for i in range(500)]
    packed = archive(records)
    assert int.from_bytes(packed[:4], "little") == 0x184D2A5D
    assert list(frames(packed)) == records
    plain = zstandard.ZstdCompressor(level=3)
    assert len(packed) < sum(len(plain.compress(r)) for r in records)
    assert list(frames(archive(records[:1]))) == records[:1] and list(frames(b"")) == []


def test_any_zstandard_program_reads_the_frames():
    records = [record(i, None, b"text", None, DATE) for i in range(3)]
    reader = zstandard.ZstdDecompressor().stream_reader(archive(records), read_across_frames=True)
    assert reader.read() == b"".join(records)


@pytest.mark.parametrize("change", [
    (b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date: 2", b"WARC-Day: 2"), (b"page", b"pages"), (b"page", b"PAGE"), (b"\r\n\r\n", b"\r\n"),
])
def test_faulty_records_are_refused(change):
    good = record(1, "http://a.com", b"the page", None, DATE)
    assert parsed(good)["payload"] == b"the page"
    with pytest.raises(ValueError):
        parsed(good.replace(*change))


def test_cut_archives_are_refused():
    with pytest.raises(ValueError):
        list(frames(archive([record(1, None, b"text", None, DATE)])[:-3]))


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_pages_archived(spark, data_root):
    found = {r.page_id: r for r in pages_archived(spark, f"{data_root}/sf0.01").collect()}
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()
    assert len(found) == len(pages)
    texts = {p.page_id: (p.html or "").encode() for p in pages}
    first: dict = {}
    for page_id in sorted(texts):
        text, got = texts[page_id], found[page_id]
        same = first.setdefault(text, page_id) if len(text) >= 100 else page_id
        want = ("response", None) if same == page_id else ("revisit", same)
        assert (got.record_type, got.refers_to) == want
        assert (got.payload_bytes, got.payload_digest) == (len(text), sha256(text).hexdigest())

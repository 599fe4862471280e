"""Archives: an exact round trip of pages, revisits, and rejected damage."""

from __future__ import annotations

from hashlib import sha1

import pytest
import zstandard

from flowlake.llm import warc


def test_round_trip(spark, scratch_dir):
    big = "<p>naïve 🙂</p>" * 200
    pages = [(i, f"http://a.example/{i}?q=ü x", f"<html>{i} {'text ' * (i % 90)}\n</html>") for i in range(900)]
    pages += [(1000, "u", big), (1001, None, big), (1002, "u", big), (2000, "u", "same"), (2001, "u", "same"), (2002, "u", None), (None, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(table, f"{scratch_dir}/w")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        revisit = page_id in (1000, 1001)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1002) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch_dir}/w").collect()]
    assert any(f[:4] == warc.DICTIONARY_FRAME.to_bytes(4, "little") for f in files)


def test_damage_is_reported():
    good = warc._record(1, "http://a.example", b"abc", sha1(b"abc").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), b"GET / HTTP/1.1\r\n\r\n"):
        with pytest.raises((ValueError, KeyError)):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor().compress(good)
    assert list(warc.read_frames(frame + warc.EMPTY_FRAME.encode() + frame)) == [good, good]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_frames(frame[:-3]))


@pytest.mark.parametrize("large_bytes", [1 << 30, 10])
@pytest.mark.parametrize("dictionary", ["none", "plain", "compressed"])
def test_archives_from_elsewhere(spark, scratch_dir, monkeypatch, dictionary, large_bytes):
    # A made-up archive as other tools write it: several record types, random ids, and few digests.
    monkeypatch.setattr(warc, "LARGE_BYTES", large_bytes)
    page = b"<html>" + bytes(range(256)) * 2000
    digest = b"WARC-Payload-Digest: sha1:" + sha1(page).hexdigest().upper().encode()
    http = b"Content-Type: application/http;\r\n msgtype="
    parts = [
        ("warcinfo", b"Content-Type: application/warc-fields", b"software: a crawler\r\n", b"software: a crawler\r\n"),
        ("request", http + b"request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", b""),
        ("response", http + b"response\r\n" + digest, b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\n" + page, page),
        ("resource", b"WARC-Payload-Digest: md5:00", b"plain", b"plain"),
        ("revisit", b"WARC-Refers-To: <urn:uuid:2>", b"", None),
    ]
    records = [
        b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:%d>\r\n%s\r\nContent-Length:%d\r\n\r\n%s\r\n\r\n" % (kind.encode(), i, more, len(block), block)
        for i, (kind, more, block, _) in enumerate(parts)
    ]
    shared = b"".join(records[:2]) * 9
    stored = zstandard.ZstdCompressor().compress(shared) if dictionary == "compressed" else shared
    head = warc.DICTIONARY_FRAME.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored
    trained = None if dictionary == "none" else zstandard.ZstdCompressionDict(shared)
    frames = [zstandard.ZstdCompressor(dict_data=trained).compress(r) for r in records]
    with open(f"{scratch_dir}/crawl.warc.zst", "wb") as f:
        f.write((b"" if trained is None else head) + b"".join(frames))
    got = sorted(warc.read_archives(spark, scratch_dir).collect(), key=lambda r: r.record_id)
    assert [(r.record_type, r.record_id) for r in got] == [(p[0], f"<urn:uuid:{i}>") for i, p in enumerate(parts)]
    assert [None if r.payload is None else bytes(r.payload) for r in got] == [p[3] for p in parts]
    assert [r.payload_digest for r in got] == [None if p[3] is None else sha1(p[3]).hexdigest() for p in parts]
    assert got[4].refers_to_id == "<urn:uuid:2>" and {r.page_id for r in got} == {None}


def test_empty_table(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0

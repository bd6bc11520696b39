import hashlib
import os

import zstandard

from tripwright.llm import web_archives


def test_pages_read_back(spark, scratch):
    long, longer = "é" * 600, "<p>" * 500
    pages = [(1, "http://a.example/\r\nx y", long), (5, None, long), (3, "http://c.example", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", longer), (8, "u", "")]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, file string")
    index = web_archives.write_archives(df, scratch)
    found = {r.page_id: r for r in web_archives.read_records(index, scratch).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        revisit = page in (1, 3)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    assert [r.page_id for r in web_archives.read_records(index.where("page_id = 7"), scratch).collect()] == [7]
    for name in os.listdir(scratch):  # any decoder reads the whole file and skips the seek table
        with open(f"{scratch}/{name}", "rb") as file:
            assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1")
    assert web_archives.read_records(web_archives.write_archives(df.limit(0), scratch), scratch).count() == 0


def test_frames_are_independent():
    bundle, data, places = web_archives.Bundle(), b"", []
    for i in range(40):
        frame, offset, ready = bundle.add(web_archives.make_record(i, "u", bytes([i]) * 100_000, None, "2022-01-01T00:00:00Z"))
        places.append((frame, offset))
        data += ready
    data += bundle.close_frame()
    assert len(bundle.frames) == 4
    starts = [sum(size for size, _ in bundle.frames[:i]) for i in range(4)]
    frame, offset = places[25]
    text = zstandard.decompress(data[starts[frame] : starts[frame] + bundle.frames[frame][0]])
    assert web_archives.parse_record(text, offset)[1] == bytes([25]) * 100_000

"""Archives read back exactly, whole and by single records."""

from __future__ import annotations

import hashlib

import zstandard

from vigilo.llm import warc


def test_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\n</p>" * 200
    rows = [(1, "http://a", big), (2, None, big), (3, "http://c d\r\n", big + "x"), (4, "u", None), (5, "u", ""), (6, "u", "small"), (7, "u", "small"), (9, "u", big), (None, "u", big), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, tmp_path.as_uri(), frame_bytes=3000, file_bytes=4000)
    records = warc.read_archives(index).collect()
    assert sorted((r.record_type, r.payload_bytes) for r in records if r.page_id is None) == [("response", 0), ("response", len(big.encode()))]
    got = {r.page_id: r for r in records}
    for i, _, html in rows[:-2]:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].refers_to == (9 if i in (1, 2) else None)
        assert got[i].record_type == ("revisit" if i in (1, 2) else "response")
        assert got[i].payload is None if i in (1, 2) else bytes(got[i].payload) == data
    assert [r.page_id for r in warc.read_archives(index.where("page_id = 6")).collect()] == [6]
    for file in tmp_path.glob("*.zst"):  # any Zstandard reader gets the records in order
        with zstandard.ZstdDecompressor().stream_reader(file.open("rb"), read_across_frames=True) as f:
            assert f.read().startswith(b"WARC/1.1\r\n")
    assert warc.read_archives(warc.write_archives(pages.limit(0), tmp_path.as_uri())).count() == 0

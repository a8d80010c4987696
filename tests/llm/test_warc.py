"""Archives: round trips, revisits, framing and damage."""

import base64
import gzip
import hashlib
import io

import pytest

from pitchside.llm.warc import read_archives, read_records, record, write_archives

DATE = "2020-01-01T00:00:00Z"


@pytest.mark.parametrize("chunk", [1, 7, 1 << 18])
def test_records_are_members_and_survive_any_chunk_size(chunk):
    pages = [("1", "http://a/\r\nx", b"", None), (None, None, b"\r\n\r\nWARC/1.1\r\n\r\n" * 9, None), ("é 2", "u", b"z" * 5000, "1")]
    members = [record(*p, DATE) for p in pages]
    assert all(gzip.decompress(m).startswith(b"WARC/1.1\r\n") for m in members)
    got = list(read_records(io.BytesIO(b"".join(members)), chunk))
    assert [(r[0], r[3], r[5], r[6]) for r in got] == [("1", 0, None, b""), (None, 144, None, pages[1][2]), ("é 2", 5000, "1", None)]


def test_damage_is_found():
    good = record("1", "u", b"some page", None, DATE)
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(good[:-12])))
    for old, new in ((b"some", b"same"), (b"Content-Length: 9", b"Content-Length: 8")):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good).replace(old, new)))))


def test_round_trip_of_a_table(spark):
    rows = [(i, f"http://h/{i}", ["<p>ä</p>", "", None, f"own {i}", "x" * 300000][i % 5]) for i in range(60)] + [(None, None, "<p>ä</p>"), (59, "again", "x" * 300000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = read_archives(write_archives(pages)).collect()
    payload = lambda h: (h or "").encode()
    full = {}
    for i, _, h in rows:
        full[payload(h)] = max(i if i is not None else -1, full.get(payload(h), -1))
    expected = []
    for i, url, h in rows:
        p = payload(h)
        new = i == full[p]
        expected.append((str(i), "response" if new else "revisit", url, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                         None if new else str(full[p]), p if new else None))
    key = lambda r: tuple(map(str, r))
    assert sorted([(str(r[0]), *r[1:6], None if r[6] is None else bytes(r[6])) for r in got], key=key) == sorted(expected, key=key)
    assert read_archives(write_archives(pages.limit(0))).count() == 0
    assert read_archives(write_archives(pages, least_bytes=1 << 30)).where("record_type = 'revisit'").count() == 0

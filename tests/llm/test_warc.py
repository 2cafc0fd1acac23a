import base64
import gzip
import hashlib
from collections import defaultdict

import pytest

from skyfold.llm.warc import VERSION, page_report, read_records, write_pages

DATE = "2025-01-01T00:00:00Z"
HTML = [None, "", "<p>é</p>", "<p>é</p>", "漢字" * 40_000, "漢字" * 40_000, "a" * 9000 + "é" * 9000, VERSION * 3, f"x\r\n\r\n{VERSION}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
        "0\r\n\r\n", "line\nline\r", "\r\n" * 20_000, "\x00"]


def expected(rows, least=0):
    same = defaultdict(list)
    for page, html in rows:
        same[html or ""].append(page)
    for page, html in rows:
        data = (html or "").encode()
        latest = max(same[html or ""])
        revisit = len(data) >= least and latest != page
        yield page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", latest if revisit else None, True


@pytest.mark.parametrize("least, segment", [(0, 32768), (5, 100), (10**9, 5000)])
def test_pages_are_read_back(spark, tmp_path, least, segment):
    rows = [(i, h) for i, h in enumerate(HTML)] + [(100, HTML[6]), (100, HTML[6])]
    pages = spark.createDataFrame([(i, "http://a b/\r\né", h, 1) for i, h in rows], "page_id long, url string, html string, latest int").repartition(3)
    write_pages(pages, str(tmp_path / "w"), DATE, segment, least)
    key = lambda r: (r[0], r[3])
    assert sorted(map(tuple, page_report(read_records(spark, str(tmp_path / "w"))).collect()), key=key) == sorted(expected(rows, least), key=key)


def test_long_pages_that_share_an_id_or_have_none(spark, tmp_path):
    rows = [(page, f"http://{host}", letter * 100_000) for page in (None, 7) for host, letter in (("a", "a"), ("b", "b"), ("c", "b"))]
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), DATE, min_revisit_bytes=10**9)
    records = read_records(spark, str(tmp_path / "w"))
    found = records.collect()
    assert sorted((r.uri, bytes(r.payload).decode(), r.complete) for r in found) == sorted((url, html, True) for _, url, html in rows)
    assert sorted(r.page_id or 0 for r in page_report(records).collect()) == [0, 0, 0, 7, 7, 7]


def test_revisits_refer_to_a_record(spark, tmp_path):
    rows = [(None, "http://n", "x"), (1, "http://a", "x"), (2, None, "x"), (2, "http://b", "x")]
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), DATE)
    found = read_records(spark, str(tmp_path / "w")).collect()
    referred = {r.refers_to for r in found if r.type == "revisit"}
    assert len(found) == 4 and len(referred) == 1 and referred < {r.id for r in found if r.type == "response"}


def test_empty_table(spark, tmp_path):
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"), DATE)
    assert read_records(spark, str(tmp_path / "w")).collect() == []


def test_foreign_and_damaged_records(spark, tmp_path):
    """Archives from elsewhere: binary payloads, segments in any order and file, missing ones and a cut end."""
    def record(head, block, stated=None):
        return VERSION.encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"Content-Length: %d\r\n\r\n" % (stated or len(block)) + block + b"\r\n\r\n"

    def segment(origin, n, block, total=None):
        head = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": f"<{origin}>", "WARC-Segment-Number": n}
        return record(head | ({"WARC-Segment-Total-Length": total} if total else {}), block)

    first = lambda name, block: record({"WARC-Type": "resource", "WARC-Record-ID": f"<{name}>", "WARC-Segment-Number": 1}, block)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(
        record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<i>"}, b"software: x") + record({"WARC-Type": "resource", "WARC-Record-ID": "<b>"}, bytes(range(256)))
        + segment("s", 3, b"cc", 6) + first("s", b"aa") + first("gap", b"aa") + segment("gap", 3, b"cc", 6) + record({"WARC-Type": "resource", "WARC-Record-ID": "<cut>"}, b"abc", 99)
    ))
    (tmp_path / "b.warc").write_bytes(segment("s", 2, b"bb") + record({"WARC-Type": "response", "WARC-Record-ID": "<plain>"}, b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nbody"))
    found = {r.id: (r.payload and bytes(r.payload), r.complete) for r in read_records(spark, str(tmp_path)).collect()}
    assert found == {"i": (b"software: x", True), "b": (bytes(range(256)), True), "s": (b"aabbcc", True), "gap": (b"aacc", False), "cut": (b"", False), "plain": (b"body", True)}


@pytest.mark.parametrize("version", ["WARC/1.0", "WARC/1.1", "WARC/0.18"])
@pytest.mark.parametrize("end", [b"\r\n\r\n", b"\n", b""])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_every_version_is_read(spark, tmp_path, version, end, pack):
    blocks = {"a": b"x", "b": b"line\n", "c": f"\n{version}\r\n".encode() * 1000, "d": b"", "e": b"last"}
    records = [f"{version}\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + end for name, block in blocks.items()]
    (tmp_path / ("a.warc" + ".gz" * (pack is not bytes))).write_bytes(b"".join(map(pack, records)))
    found = read_records(spark, str(tmp_path)).collect()
    assert len(found) == len(blocks) and {r.id: bytes(r.payload) for r in found if r.complete} == blocks


def test_records_after_one_without_a_length(spark, tmp_path):
    """The first record is damaged on purpose."""
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\r\nWARC-Record-ID: <a>\r\n\r\nx\r\n\r\nWARC/1.0\r\nWARC-Record-ID: <b>\r\nContent-Length: 1\r\n\r\ny\r\n\r\n")
    assert {(r.id, r.complete) for r in read_records(spark, str(tmp_path)).collect()} == {("a", False), ("b", True)}

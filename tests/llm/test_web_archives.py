"""Archives read back against the pages that went in, whole and by small byte ranges."""

import base64
import gzip
import hashlib
import random

import pytest

from folio.llm import web_archives

COLUMNS = ("page_id", "record_type", "refers_to_page", "payload_bytes", "payload_digest")


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, NULLs, an empty and a very long one, a repeated row, a url with a line end."""
    pick = random.Random(3)
    long = "".join(chr(pick.randrange(32, 0x2000)) for _ in range(300_000))
    return [(7, "u7", "<p>a</p>"), (3, "u3", "<p>a</p>"), (9, None, "<p>a</p>"), (1, "u\r\n1", None), (2, "u2", ""),
            (4, "u4", long), (5, "u5", "b\r\n\r\nc"), (5, "u5", "b\r\n\r\nc"), (None, "x", "<p>a</p>"), (-8, "y", "é"),
            *((100 + i, f"v{i}", f"{i % 40} WARC/1.1") for i in range(300))]


@pytest.fixture(scope="module")
def archives(spark, rows, tmp_path_factory):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS first", "2 AS id")
    return web_archives.write_archives(pages.coalesce(2), str(tmp_path_factory.mktemp("warc")))


def expected(rows):
    out = []
    for page_id, _, html in rows:
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        first, data = min(same, default=None), (html or "").encode()
        revisit = first is not None and first != page_id
        out.append((page_id, "revisit" if revisit else "response", first if revisit else None, len(data),
                    base64.b32encode(hashlib.sha1(data).digest()).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("range_bytes", [1 << 26, 997])
def test_every_record_is_read_once(archives, rows, range_bytes):
    got = web_archives.read_archives(archives, range_bytes=range_bytes).collect()
    assert sorted((tuple(r[c] for c in COLUMNS) for r in got), key=str) == expected(rows)
    assert all(r.intact for r in got)


def test_payloads_and_urls_come_back(archives, rows):
    got = web_archives.read_archives(archives, with_payload=True).where("record_type = 'response'").collect()
    texts = {page_id: html or "" for page_id, _, html in rows}
    assert all(r.payload.decode() == texts[r.page_id] for r in got)
    assert {r.page_id: r.url for r in got}[1] == "u%0D%0A1"


def test_archives_are_plain_gzip_and_small_payloads_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "a", "xy"), (3, "a", "xyz"), (4, "a", "xyz")],
                                  "page_id long, url string, html string")
    files = web_archives.write_archives(pages, str(tmp_path / "w"), least_bytes=3)
    kinds = {r.page_id: r.record_type for r in web_archives.read_archives(files).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    text = b"".join(gzip.open(f.path.removeprefix("file://")).read() for f in files.collect())
    assert text.count(b"WARC-Type:") == 4


def test_damage_costs_one_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, "a", f"page {i} " * 500) for i in range(20)],
                                  "page_id long, url string, html string").coalesce(1)
    files = web_archives.write_archives(pages, str(tmp_path / "w"))
    places = {r.page_id: r.offset for r in web_archives.read_archives(files).collect()}
    path = files.first().path.removeprefix("file://")
    data = bytearray(open(path, "rb").read())
    data[places[8] - 12:places[8] - 4] = b"\xff" * 8
    damaged = str(tmp_path / "damaged.warc.gz")
    with open(damaged, "wb") as handle:
        handle.write(data)
    got = web_archives.read_archives(spark.createDataFrame([("file://" + damaged, len(data))], "path string, bytes long"))
    assert {r.page_id for r in got.where("intact").collect()} == set(range(20)) - {7}


def test_no_pages_give_no_records(archives, spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(none, str(tmp_path / "w"))).count() == 0

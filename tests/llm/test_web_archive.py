"""Pages written to WARC files and read back."""

from __future__ import annotations

import hashlib

import pytest

from lexitide.llm import web_archive

# Made up for the test: a page that holds a whole record, and others with parts of one.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 4\r\n\r\nfake"
HOSTILE = [INNER, f"{INNER}\r\n\r\n", f"{INNER}\r\n\r\n" * 5, f"a{INNER}\r\n\r\n{INNER}", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n" * 3, "\r\n\r\nWARC/1.1\r\n\r\n"]


def pages(n):
    copy = "copy é " * 30
    rows = [(1, "http://a/b c\r\nX: y", "short"), (2, None, "short"), (3, "u", None), (4, "é", ""), (5, "u", copy), (9, "u", copy), (7, "u", copy)]
    rows += [(5, "u", copy), (None, "u", copy), (None, "u", "alone" * 40), (-3, "u", "x" * 99), (-4, "u", "x" * 99), (11, "u", "long " * 50_000)]
    return rows + [(100 + i, f"u{i}", f"{i} " * (i % 70) + "ü\r\n") for i in range(n)]


def expected(rows):
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    first = {}
    for i, p in payloads:
        if i is not None and len(p) >= 100:
            first[p] = min(i, first.get(p, i))
    out = []
    for i, p in payloads:
        revisit = p in first and first[p] != i
        out.append((i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if revisit else "response", first[p] if revisit else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("split", [300, 5_000, 1 << 27])
@pytest.mark.parametrize("hostile", [False, True])
def test_pages_come_back_from_files_read_in_parts(spark, scratch, split, hostile):
    rows = pages(60) + [(1000 + i, "u", html) for i, html in enumerate(HOSTILE * 3)] * hostile
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    table.selectExpr("*", "1 AS part", "2 AS digest").write.parquet(f"{scratch}/pages.parquet")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        got = [tuple(r) for r in web_archive.archived_pages(spark, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got, key=repr) == expected(rows)


def test_payloads_and_urls(spark, scratch):
    table = spark.createDataFrame(pages(3), "page_id long, url string, html string")
    web_archive.write_archives(table, "page_id", "url", "html", f"{scratch}/w")
    got = {r.record_id: r for r in web_archive.read_archives(spark, f"{scratch}/w").collect()}
    assert got["<urn:page:1>"].url == "http://a/b%20c%20%20X:%20y" and got["<urn:page:2>"].url is None
    assert bytes(got["<urn:page:102>"].payload).decode() == "2 2 ü\r\n" and got["<urn:page:9>"].payload is None


def test_damaged_and_empty_files(spark, scratch):
    record = "WARC/1.1\r\nWARC-Record-ID: %s\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    files = {
        "cut": record % "a" + (record % "b")[:-6],
        "wrong": record % "c" + (record % "d").replace("ok", "longer") + record % "e",
        "late": "Content-Length: 1\r\n\r\nx" + record % "f",
        "empty": "",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.warc", "w", newline="") as file:
            file.write(text)
    got = sorted((r.record_id, bytes(r.payload)) for r in web_archive.read_archives(spark, f"{scratch}/*.warc").collect())
    assert got == [("a", b"ok"), ("c", b"ok"), ("d", b"lo")]


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert web_archive.archived_pages(spark, scratch).isEmpty()

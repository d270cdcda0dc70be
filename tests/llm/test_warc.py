import base64
import gzip
import hashlib
import random

from spokes.llm.warc import assemble_captures, metadata_field, page_captures, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def rows():
    rng = random.Random(11)
    # Made up for the test: payloads that look like records, and odd urls.
    some = ["", "<p>é</p>", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "\r\n\r\n", "a" * 100_000, "\x00\x1f\x8b"]
    pages = [(k, rng.choice(["http://a.example/x?y=1#z", "http://b.example", "", "no url\r\nWARC-Type: x", "http://[odd"]), rng.choice([*some, f"own {k}"]), "mine") for k in range(80)]
    return [*pages, (100, None, None, None)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back(spark, tmp_path):
    pages = rows()
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    largest = {}
    for page_id, _, html, _ in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    expected = set()
    for page_id, _, html, _ in pages:
        first = largest[html or ""]
        kind = ("response", None) if first == page_id else ("revisit", first)
        expected.add((page_id, len((html or "").encode()), digest(html), *kind))
    found = page_captures(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(pages)


def test_captures_are_whole_and_nested(spark, tmp_path):
    pages = {page_id: (url, html or "") for page_id, url, html, _ in rows()}
    manifest = write_archives(spark.createDataFrame(rows(), SCHEMA), f"{tmp_path}/archives")
    captures = assemble_captures(read_archives(manifest)).withColumn("page_id", metadata_field("metadata", "page-id").cast("bigint")).collect()
    assert len(captures) == len(pages) and manifest.groupBy().sum("n_records").first()[0] == 3 * len(pages)
    by_id = {r.capture_id: r for r in captures}
    for r in captures:
        url, html = pages[r.page_id]
        stored = r if r.response.record_type == "response" else by_id[r.response.refers_to]
        assert bytes(stored.response.payload).decode() == html
        assert len(r.requests) == len(r.metadata) == 1 and r.requests[0].http_head.startswith("GET ")
        assert r.response.target_uri == (url and url.replace("\r\n", "%0D%0A").replace(" ", "%20"))
    with gzip.open(manifest.first().path.removeprefix("file://")) as archive:
        assert archive.readline() == b"WARC/1.1\r\n"


def test_missing_and_repeated_records(spark, tmp_path):
    manifest = write_archives(spark.createDataFrame([(1, "http://a.example", "x", "")] * 2 + [(2, "u", "y", "")], SCHEMA), f"{tmp_path}/archives")
    records = read_archives(manifest)
    assert records.count() == 9 and assemble_captures(records).count() == 2
    lone = assemble_captures(records.filter("record_type <> 'response'")).collect()
    assert [(r.response, len(r.requests), len(r.metadata)) for r in lone] == [(None, 1, 1)] * 2
    assert [(len(r.requests), len(r.metadata)) for r in assemble_captures(records.filter("record_type = 'response'")).collect()] == [(0, 0)] * 2


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert page_captures(spark, str(tmp_path)).count() == 0

"""WARC archives: written per page, read back record by record, assembled by capture.

A capture is stored as three records: the request, the response (or a revisit, if an equal payload is stored
elsewhere) and metadata. Request and metadata name the response in ``WARC-Concurrent-To``; that
identifier brings them together again, in whatever order and archive they stand. Each
record is a gzip member of its own.

Each task writes an archive of its own under a new name and reports it once it is complete;
archives that a lost or repeated task left behind are not in the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.session import work_root

#: Pages carry no time of capture.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION = 4
_BATCH_BYTES = 8 << 20

RECORD_TYPE = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string,"
    " http_head string, payload binary, payload_bytes bigint, payload_digest string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write a capture of each row (page_id, url, html); return the manifest (path, n_records).

    Of equal payloads the one with the largest page_id is stored, the others are revisits that refer to it. A null
    html is an empty payload; a null url leaves out the header. Control characters in a url are
    percent-encoded. Rows that repeat page_id and html make repeated records. Other columns are not read.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"))
    prints = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("print"), F.length(F.col("html").cast("binary")).alias("size"))
    stored = prints.groupBy("print", "size").agg(F.max("page_id").alias("stored_as"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written and read back, so that Spark knows its size when it chooses how to join it with the pages.
    prints.join(stored, ["print", "size"]).filter("page_id <> stored_as").select("page_id", "stored_as").distinct().write.parquet(f"{folder}/revisits")
    revisits = pages.sparkSession.read.schema("page_id bigint, stored_as bigint").parquet(f"{folder}/revisits")
    manifest = pages.join(revisits, "page_id", "left").mapInArrow(lambda batches: _write(batches, folder, date), "path string, n_records bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, name = fs.FileSystem.from_uri(folder)
    file, n_records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
    store.create_dir(name, recursive=True)
    with store.open_output_stream(f"{name}/{file}", compression=None) as out:
        for batch in batches:
            for page_id, url, html, stored_as in zip(*(batch.column(c) for c in ("page_id", "url", "html", "stored_as"))):
                for record in _capture(page_id.as_py(), url.as_py(), html.as_py().encode(), stored_as.as_py(), date):
                    out.write(gzip.compress(record, _COMPRESSION, mtime=0))
                    n_records += 1
    if n_records:
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{file}"]), pa.array([n_records])], ["path", "n_records"])


def _capture(page_id: int | None, url: str | None, payload: bytes, stored_as: int | None, date: str) -> Iterator[bytes]:
    """The three records of a page."""
    digest = payload_digest(payload)
    record_id = lambda page, kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}/{kind}')}>"
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    place = urlsplit(re.sub(r"[\[\]]", "", uri or ""))
    response = record_id(page_id, "response")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    request = f"GET {place.path or '/'}{'?' * bool(place.query)}{place.query} HTTP/1.1\r\nHost: {place.netloc}\r\n\r\n"
    revisit = {} if stored_as is None else {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": record_id(stored_as, "response")}
    fields = f"page-id: {page_id}\r\n" + ("" if stored_as is None else f"stored-as-page: {stored_as}\r\n")
    concurrent = {"WARC-Concurrent-To": response}
    http = "application/http; msgtype="
    yield _record("request", record_id(page_id, "request"), uri, date, http + "request", request.encode(), concurrent)
    yield _record(
        "response" if stored_as is None else "revisit", response, uri, date, http + "response",
        head + payload if stored_as is None else head, revisit | {"WARC-Payload-Digest": f"sha1:{digest}"},
    )
    yield _record("metadata", record_id(page_id, "metadata"), uri, date, "application/warc-fields", fields.encode(), concurrent)


def _record(kind: str, record_id: str, uri: str | None, date: str, content_type: str, block: bytes, more: dict[str, str]) -> bytes:
    about = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date} | ({} if uri is None else {"WARC-Target-URI": uri})
    about |= more | {"Content-Type": content_type, "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in about.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives that ``path`` names; see ``RECORD_TYPE``.

    Archives are read as streams, each by a task of its own and a record at a time. ``payload`` is what follows the HTTP head, or the whole block
    of a record without one. Size and digest of a response are those of the payload read; a revisit has none, and
    gives those of the payload it stands for.
    """
    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(_read, RECORD_TYPE)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"binary": pa.binary(), "bigint": pa.int64()}.get(kind, pa.string())) for name, kind in (x.split() for x in RECORD_TYPE.split(","))])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
                for record in _records(archive):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _head(archive: gzip.GzipFile) -> dict[str, str]:
    fields = {}
    while (line := archive.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(archive: gzip.GzipFile) -> Iterator[dict]:
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        about = _head(archive)
        block = archive.read(int(about["content-length"]))
        head, payload = "", block
        if about.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            head = head.decode("utf-8", "replace")
        if about["warc-type"] == "revisit":
            full_size = re.search(r"(?im)^content-length:\s*(\d+)", head)
            n_bytes, digest = full_size and int(full_size[1]), about.get("warc-payload-digest", "").removeprefix("sha1:") or None
        else:
            n_bytes, digest = len(payload), payload_digest(payload)
        yield {
            "record_id": about["warc-record-id"], "record_type": about["warc-type"], "concurrent_to": about.get("warc-concurrent-to"),
            "refers_to": about.get("warc-refers-to"), "target_uri": about.get("warc-target-uri"), "date": about.get("warc-date"),
            "http_head": head, "payload": payload, "payload_bytes": n_bytes, "payload_digest": digest,
        }


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row (capture_id, response, requests, metadata) per capture.

    Requests and metadata join the response whose id they name as concurrent. All three kinds come together in one
    grouping by that id, an outer join that reads the archives once: a response without the others has
    empty lists, and others whose response is missing have a null one. Repeated records count once.
    """
    of_kind = lambda *kinds: F.when(F.col("record_type").isin(*kinds), F.struct(*records.columns))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(of_kind("response", "revisit"), ignorenulls=True).alias("response"),
        F.array_distinct(F.collect_list(of_kind("request"))).alias("requests"),
        F.array_distinct(F.collect_list(of_kind("metadata"))).alias("metadata"),
    )


def metadata_field(metadata: Column | str, name: str) -> Column:
    """A field of a capture's first metadata record, or null."""
    text = F.get(metadata, 0)["payload"].cast("string")
    return F.nullif(F.regexp_extract(text, rf"(?m)^{re.escape(name)}: ([^\r\n]*)", 1), F.lit(""))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, and describe each page's capture as read back from them."""
    manifest = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{work_root(spark)}/archives-{uuid.uuid4().hex}")
    records = read_archives(manifest)
    fields_only = F.when(F.col("record_type") == "metadata", F.col("payload"))  # the pages themselves need not be dealt out
    captures = assemble_captures(records.withColumn("payload", fields_only))
    return captures.select(
        metadata_field("metadata", "page-id").cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        metadata_field("metadata", "stored-as-page").cast("bigint").alias("refers_to"),
    )

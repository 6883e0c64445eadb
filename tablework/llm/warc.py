"""Write web pages as sharded WARC archives, and read them back.

Records are sorted by page id into ranges, one task each. A task rolls to a new gzip file once the current one has
reached its compressed size, one gzip member per record. Headers and digests are made anew from the payload. Files
are written under temporary names that carry the task attempt; the attempts that Spark accepts report their files in
a manifest, and only files of the manifest get their final names. A lost or repeated task therefore leaves nothing
that a reader would see. Equal input gives equal archives.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import new_run_dir

_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit carries the HTTP header only, which still states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = lambda page: uuid.uuid5(_NAMESPACE, f"page:{page}")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{name(page_id)}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Page-ID": "" if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:uuid:{name(refers_to)}>", "X-Refers-To-Page-ID": str(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def first_holders(pages: DataFrame, least: int) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload an earlier page holds already."""
    held = (pages.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull())
            .select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest")))
    first = (held.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .where("refers_to < last").select("digest", "refers_to"))
    # dealt anew, so that the join may split a payload that very many pages hold
    first = first.repartition(held.sparkSession.sparkContext.defaultParallelism)
    return held.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, file_size: int = 256_000_000, least: int = 100) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as one record below ``folder``; return the manifest.

    Payloads are the html in UTF-8; null counts as empty. Of equal payloads of at least ``least`` bytes, the smallest
    page_id becomes the response and the others revisit it. Pages without an id are always responses, as are rows
    that repeat a response's id. ``folder`` is a URI that executors reach through Arrow's file systems and should be
    new. Files roll after ``file_size`` compressed bytes. The manifest (path, records, bytes, first and last page_id)
    is also written to ``folder``/manifest.
    """
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    marks = first_holders(pages, least).select("page_id", F.lit("").alias("url"), F.lit("").alias("html"), "digest", "refers_to")
    parts = max(1, pages.sparkSession.sparkContext.defaultParallelism, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # each page's mark, if any, sorts right before the page itself: one exchange serves both
    rows = (marks.union(pages.select("page_id", "url", "html", F.lit(None).cast("string"), F.lit(None).cast("long")))
            .withColumn("spread", F.when(F.col("page_id").isNull(), F.xxhash64("html")))
            .repartitionByRange(parts, "page_id", "spread")
            .sortWithinPartitions("page_id", F.col("digest").isNull(), "url", "html").drop("spread"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task, made = TaskContext.get(), []
        out, size, marked = None, 0, {}
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is not None:
                    marked = {**(marked if marked.get("page") == page_id else {"page": page_id}), digest: refers_to}
                    continue
                payload = html.encode("utf-8", "surrogatepass")
                digest = hashlib.sha256(payload).hexdigest()
                first = marked.get(digest) if marked.get("page") == page_id else None
                if out is None:
                    name = f"pages-{task.partitionId():06d}-{len(made):04d}.warc.gz"
                    made.append([name, f"{name}.{task.taskAttemptId()}.tmp", 0, 0, page_id, page_id])
                    out, size = store.open_output_stream(f"{root}/{made[-1][1]}", compression=None), 0
                member = gzip.compress(_record(page_id, url, payload, digest, first), 6, mtime=0)
                out.write(member)
                size += len(member)
                made[-1][2:] = [made[-1][2] + 1, size, made[-1][4], page_id]
                if size >= file_size:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        columns = list(zip(*made)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("path").to_pylist(), batch.column("temporary").to_pylist()):
                if store.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:  # else renamed by a lost attempt
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch.select([n for n in names if n != "temporary"])

    names = ["path", "temporary", "records", "bytes", "first_page", "last_page"]
    types = [pa.string(), pa.string(), *[pa.int64()] * 4]
    schema = "path string, temporary string, records long, bytes long, first_page long, last_page long"
    spark = pages.sparkSession
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/written")
    (spark.read.schema(schema).parquet(f"{folder}/written")
     .mapInArrow(commit, schema.replace("temporary string, ", "")).write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def _parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: headers and block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder`` that the manifest lists: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and html (null for revisits). A block that does not match its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in _parse(stream):
                        if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        stated = int(http.rpartition(b"Content-Length: ")[2])
                        number = lambda name: int(headers[name]) if headers.get(name) else None
                        rows.append((number("X-Page-ID"), headers["WARC-Target-URI"], kind, number("X-Refers-To-Page-ID"), stated,
                                     digest, payload.decode("utf-8", "surrogatepass") if kind == "response" else None))
                        size += len(block)
                        if size > 16_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return spark.read.parquet(f"{folder}/manifest").select("path").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to a new folder (by default under the checkpoint folder) and return the records read back."""
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)

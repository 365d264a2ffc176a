"""Write web pages as WARC archives and read them back.

Records are dealt to shards by range of their key and sorted; a shard begins a new file when
the compressed records reach the file size. Files are written under temporary names, moved to
their final ones, and count only once the manifest lists them. The same rows give the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import config

LINE = "\r\n"
#: Stands for a null key in the archives and ranks below every other one.
NO_KEY = -(1 << 63)


def _record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One gzip member with a record; members can be read one by one."""
    head = "".join(f"{k}: {v}{LINE}" for k, v in ({"WARC-Type": kind} | headers | {"Content-Length": len(block)}).items())
    return gzip.compress(f"WARC/1.1{LINE}{head}{LINE}".encode() + block + b"\r\n\r\n", 6, mtime=0)


#: Closes every file. Spark's text writer puts it after each row, and each row is one file.
END_OF_FILE = _record("metadata", {"WARC-Record-ID": "<urn:archive:end>", "WARC-Date": "1970-01-01T00:00:00Z"}, b"")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_record(key: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """A response with regenerated HTTP headers, or a revisit that names the page with the payload."""
    payload = (html or "").encode()
    digest = payload_digest(payload)
    uri = "".join(c if 33 <= ord(c) < 127 else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    headers: dict[str, object] = {
        "WARC-Record-ID": f"<urn:page:{key}:{digest}>", "WARC-Date": date, "WARC-Target-URI": uri,
        "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
        "Archive-Payload-Length": len(payload),
    }
    http = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: {len(payload)}{LINE}{LINE}".encode()
    if refers_to is None:
        return _record("response", headers, http + payload)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record("revisit", headers | {"WARC-Profile": profile, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}, http)


def _key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_KEY)).alias("_key")


def _revisits(pages: DataFrame, key: str, html: str, min_bytes: int) -> DataFrame:
    """Key and digest of the pages whose payload a page with a larger key has too."""
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    digests = pages.select(_key(key), F.sha1(payload).alias("_sha1"), F.octet_length(payload).alias("_bytes"))
    digests = digests.where(F.col("_bytes") >= min_bytes).select("_key", "_sha1")
    last = digests.groupBy("_sha1").agg(F.max("_key").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return digests.join(last, "_sha1").where("_key < _last").distinct()


def _shard_bounds(pages: DataFrame, key: str, shards: int, sample: int) -> np.ndarray:
    """Keys that cut the pages into about equal shards. They come from the keys with the
    smallest hashes, about ``sample`` of them at any size, so a rerun cuts at the same keys."""
    n = pages.count()
    share = min(1.0, sample / max(n, 1))
    picked = pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))).select(key).where(F.col(key).isNotNull())
    keys = np.sort(np.array([row[0] for row in picked.collect()], np.int64))
    return keys[[len(keys) * i // shards for i in range(1, shards)]] if len(keys) else keys


def write_archives(
    pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html", name: str = "PAGES",
    date: str = "2026-01-01T00:00:00Z", file_bytes: int = 32 << 20, min_bytes: int = 0, shards: int | None = None, sample: int = 20_000,
) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and return the manifest.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest key is a
    response and the others revisit it. Null payloads are empty, null addresses become
    about:blank, and null keys rank lowest. Repeated rows give repeated records.
    A file closes at the first record with which it reaches ``file_bytes``.
    """
    spark = pages.sparkSession
    shards = shards or config.shuffle_partitions(spark)
    bounds = _shard_bounds(pages, key, shards, sample)

    def numbered(batches):
        for batch in batches:
            shard = pa.array(np.searchsorted(bounds, batch.column(0).to_numpy(zero_copy_only=False), side="right").astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], names=["_key", "_url", "_html", "_sha1", "_last", "_shard"])

    rows = pages.select(_key(key), F.col(url).alias("_url"), F.col(html).alias("_html"))
    rows = rows.withColumns({"_sha1": F.lit(None).cast("string"), "_last": F.lit(None).cast("long")})
    facts = _revisits(pages, key, html, min_bytes).select(
        "_key", F.lit(None).cast("string").alias("_url"), F.lit(None).cast("string").alias("_html"), "_sha1", "_last"
    )
    # What a page revisits travels beside it and sorts before it, so pages move only once.
    both = facts.union(rows).mapInArrow(numbered, "_key long, _url string, _html string, _sha1 string, _last long, _shard int")
    dealt = both.repartitionById(shards, "_shard").sortWithinPartitions("_key", F.col("_sha1").isNull(), "_url", "_html")

    def files(batches) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        owner, members, size = None, [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["file"])

        for batch in batches:
            for row in range(batch.num_rows):
                page, address, body, sha1, last = (batch.column(i)[row].as_py() for i in range(5))
                if page != owner:
                    owner, known = page, {}
                if sha1 is not None:
                    known[bytes.fromhex(sha1)] = last
                    continue
                refers_to = known.get(hashlib.sha1((body or "").encode()).digest()) if known else None
                members.append(_page_record(page, address, body, refers_to, date))
                size += len(members[-1])
                if size >= file_bytes:
                    yield close()
                    members, size = [], 0
        if members:
            yield close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    root, temporary = hadoop.Path(folder), hadoop.Path(folder, "_writing")
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(root):
        raise FileExistsError(f"{folder} already exists")
    content = dealt.mapInArrow(files, "file binary").select(F.col("file").cast("string").alias("value"))
    writer = content.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", END_OF_FILE.decode("latin-1"))
    writer.text(temporary.toString())

    parts = sorted((s for s in store.listStatus(temporary) if s.getPath().getName().startswith("part-")), key=lambda s: _order(s.getPath().getName()))
    manifest = []
    for i, part in enumerate(p for p in parts if p.getLen()):
        final = f"{name}-{i:08d}.warc.gz"
        if not store.rename(part.getPath(), hadoop.Path(root, final)):
            raise OSError(f"{final} could not be put in place")
        manifest.append((final, part.getLen()))
    store.delete(temporary, True)
    spark.createDataFrame(manifest, "file string, bytes long").coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.schema("file string, bytes long").parquet(f"{folder}/manifest")


def _order(part: str) -> tuple[str, str]:
    """Task and file number in the name of a part file."""
    return part.split("-")[1], part.rsplit("-", 1)[1]


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one gzip member at a time."""
    while archive:
        member = zlib.decompressobj(wbits=31)
        data = member.decompress(archive)
        archive = member.unused_data
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split(LINE)[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record of the files in the manifest: key, url, payload (null for
    revisits), its length and digest, record type and the key of the page a revisit refers to.

    A response whose payload doesn't match its digest raises an error.
    """
    files = [row["file"] for row in spark.read.parquet(f"{folder}/manifest").select("file").collect()]
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if not files:
        return spark.createDataFrame([], schema)
    archives = spark.read.format("binaryFile").load([f"{folder}/{file}" for file in files]).select("content")

    def page(uri: str) -> int | None:
        number = int(uri.split(":")[2])
        return None if number == NO_KEY else number

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_records(content.as_py()):
                    if headers["WARC-Type"] == "metadata":
                        continue
                    payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                    refers_to = headers.get("WARC-Refers-To")
                    rows.append(
                        (page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], payload, int(headers["Archive-Payload-Length"]), digest,
                         headers["WARC-Type"], page(refers_to) if refers_to else None)
                    )
                    size += len(block)
                    if size > 1 << 22:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.mapInArrow(run, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

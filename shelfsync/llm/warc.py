"""Sharded WARC archives of crawled pages, written and read back.

Records are sorted by page id and dealt to shards of about equal size, however
the ids are spread. Every shard rolls its files by compressed size, and files
get their final names only when all are complete; a manifest then lists them.
The same pages always give the same files, however often a task runs.

Of pages with equal payloads the one with the largest id keeps the payload in
a response record; the others become revisit records that refer to it.

Defined results: a null payload is empty; null page ids sort first and refer
to "null"; of rows that repeat id and payload one is the response and the rest
revisit it; no pages give a manifest without files; other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.rows import range_of, range_starts
from shelfsync.session import reliable_checkpoint

# Payload bytes of a shard; more where a run would make over MAX_SHARDS.
SHARD_BYTES = 32 << 20
MAX_SHARDS = 10_000
# Compressed bytes after which a file is closed; more for payloads of over
# MAX_FILES times as much. 100 TB give files of 1 GB.
FILE_BYTES = 4 << 20
MAX_FILES = 100_000
# Payload bytes from which equal payloads are stored once.
LEAST_REVISIT_BYTES = 0
DATE = "1970-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

MANIFEST = "file string, temporary string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_digest string, payload_bytes bigint, payload binary")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, copy: int, url: str | None, payload: bytes,
           refers_to: str | None, date: str = DATE) -> bytes:
    """One WARC record with headers and digests made anew, as a gzip member."""
    body = b"" if refers_to else payload
    block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload) + body
    name = "null" if page_id is None else str(page_id)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <urn:page:{name}:{copy}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}:0>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n",
                         6, mtime=0)


def _shards(digests: DataFrame, wanted: int) -> tuple[list[Column], list[tuple]]:
    """Columns that name the range of a record, and (range, part, shard) of each.

    Neighbouring ranges of ids share a shard until it is full. One id that
    fills a shard alone, such as null, is dealt on by the start of the digest.
    """
    number = range_of(F.col("page_id"), range_starts(digests, "page_id", F.col("size"),
                                                     wanted // 2))
    full = [row[0] for row in digests.groupBy(number).agg(F.sum("size").alias("held"))
            .filter(F.col("held") > wanted).collect()]
    part = F.when(number.isin(full), F.substring("digest", 1, 3)).otherwise("")
    filled, shards, last = 0, [], -1
    for *at, size in sorted(digests.groupBy(number, part).agg(F.sum("size")).collect()):
        if filled >= wanted or last < 0:
            filled, last = 0, last + 1
        shards.append((*at, last))
        filled += size
    return [number.alias("range"), part.alias("part")], shards


def write_archives(pages: DataFrame, folder: str,
                   least_revisit_bytes: int = LEAST_REVISIT_BYTES,
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns the manifest.

    ``folder`` must be new and visible to every executor. A payload is
    shuffled once, to its place in the order. Which record repeats which is
    worked out on digests, first within partitions, so a payload that a third
    of all pages share costs no more than others.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"),
                           F.octet_length(payload).cast("bigint").alias("size"))
    digests = reliable_checkpoint(digests)
    total = digests.agg(F.sum("size")).first()[0] or 0
    file_bytes = max(file_bytes, total // MAX_FILES)
    place, shards = _shards(digests, max(shard_bytes, total // MAX_SHARDS))
    shard_of = pages.sparkSession.createDataFrame(shards, "range int, part string, shard int")
    repeated = (digests.filter(F.col("size") >= least_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
                .filter("pages > 1").drop("pages"))
    marks = (digests.join(repeated, "digest").distinct()
             .select("page_id", "digest", F.lit(0).alias("kind"), "refers_to",
                     F.lit(None).cast("string").alias("url"),
                     F.lit(None).cast("string").alias("html")))
    rows = marks.unionByName(pages.select(
        "page_id", F.sha1(payload.cast("binary")).alias("digest"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("refers_to"), F.col("url").cast("string").alias("url"),
        payload.alias("html")))
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(temporary)
        done, out, part, mark, copies = [], None, None, None, 0
        attempt = uuid.uuid4().hex

        for batch in batches:
            for row in batch.itertuples(index=False):
                page = None if pd.isna(row.page_id) else int(row.page_id)
                if row.kind == 0:
                    target = "null" if pd.isna(row.refers_to) else str(int(row.refers_to))
                    mark, copies = (page, row.digest, target), 0
                    continue
                repeats = mark is not None and mark[:2] == (page, row.digest)
                first = not repeats or (copies == 0 and mark[2] == str(
                    "null" if page is None else page))
                data = record(page, copies if repeats else 0, row.url, row.html.encode(),
                              None if first else mark[2])
                copies += 1
                if part is None or part[0] != row.shard or done[-1][3] >= file_bytes:
                    if out is not None:
                        out.close()
                    part = (row.shard, part[1] + 1 if part and part[0] == row.shard else 0)
                    name = f"pages-{part[0]:05d}-{part[1]:05d}.warc.gz"
                    store.create_dir(f"{base}/{attempt}", recursive=True)
                    out = store.open_output_stream(f"{base}/{attempt}/{name}", compression=None)
                    done.append([name, f"{temporary}/{attempt}/{name}", 0, 0])
                out.write(data)
                done[-1][2] += 1
                done[-1][3] += len(data)
        if out is not None:
            out.close()
        yield pd.DataFrame(done, columns=["file", "temporary", "records", "bytes"])

    written = reliable_checkpoint(
        rows.select("*", *place).join(F.broadcast(shard_of), ["range", "part"])
        .drop("range", "part")
        .repartitionById(shards[-1][-1] + 1 if shards else 1, "shard")
        .sortWithinPartitions("page_id", "digest", "kind").mapInPandas(write, MANIFEST))
    return _commit(written, folder, temporary)


def _commit(written: DataFrame, folder: str, temporary: str) -> DataFrame:
    """Give complete files their final names, then write the manifest.

    A file that an earlier attempt has moved already is left where it is.
    """
    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                source = fs.FileSystem.from_uri(row.temporary)[1]
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, f"{base}/{row.file}")
            yield batch.drop(columns="temporary")

    manifest = f"{folder}/manifest.parquet"
    (written.mapInPandas(publish, "file string, records bigint, bytes bigint")
     .write.parquet(manifest))
    store, base = fs.FileSystem.from_uri(temporary)
    if store.get_file_info(base).type != fs.FileType.NotFound:
        store.delete_dir(base)
    return written.sparkSession.read.parquet(manifest)


def _parse(stream: gzip.GzipFile) -> Iterator[tuple]:
    """Records of an archive, read one after the other."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])

        def page(field: str) -> int | None:
            name = head[field].split(":")[2] if field in head else "null"
            return None if name == "null" else int(name)

        yield (page("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"],
               page("WARC-Refers-To"), head["WARC-Payload-Digest"].removeprefix("sha1:"), size,
               None if "WARC-Refers-To" in head else payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        names = RECORDS.replace(",", "").split()[::2]
        for batch in batches:
            for file in batch["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{base}/{file}", compression=None) as raw:
                    for row in _parse(gzip.GzipFile(fileobj=raw)):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > SHARD_BYTES or len(rows) == 10_000:
                            yield _frame(rows, names)
                            rows, held = [], 0
                yield _frame(rows, names)

    manifest = spark.read.parquet(f"{folder}/manifest.parquet")
    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

"""Web archives: writing WARC files, and making compressed ones seekable.

An archive that was compressed as one gzip stream can only be read from its
start. :func:`normalise_archives` inflates each one once, gives every record a gzip
member of its own and writes an index of the members beside the archive, so
that any record can be read by its offset.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.text import free_name
from tierforge.operators.lookup import size_checked_broadcast
from tierforge.session import scratch_path

# Bytes inflated at a time; memory holds these and one record.
CHUNK = 4 << 20
GZIP = 16 + zlib.MAX_WBITS
RECORD_END = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"
PAGE_URN = "urn:x-page:"

INDEX_TYPE = "offset bigint, length bigint, type string, record_id string"
RECORD_TYPE = "headers map<string,string>, http map<string,string>, payload binary"
# Compressed bytes that one task reads back.
TASK_BYTES = 64 << 20
_FIELDS = pa.map_(pa.string(), pa.string())
Batches = Iterator[pa.RecordBatch]


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, as WARC headers have it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copy(pages: DataFrame, name: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``name``: the page that holds the same payload, null where a page has its own.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the
    largest id holds it. Null html counts as empty, and repeated rows of a page
    hold the payload each.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    key, holder = free_name(pages, "payload_key"), free_name(pages, "payload_holder")
    keyed = pages.withColumn(key, F.when(F.octet_length(html) >= least_bytes, F.sha2(html, 256)))
    holders = (keyed.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.max("page_id").alias(holder), F.count("*").alias("copies")).where("copies > 1").drop("copies").checkpoint())
    return (keyed.join(size_checked_broadcast(holders), key, "left")
            .withColumn(name, F.when(F.col("page_id") < F.col(holder), F.col(holder))).drop(key, holder))


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html), one gzip stream per task.

    Equal payloads are stored once, and the other pages become revisit records
    that refer to it. Both kinds name the payload's digest and its length. Pages
    without a url get their id as address; characters a header cannot hold are escaped.
    """
    holder = free_name(pages, "holder")
    html = F.coalesce(F.col("html"), F.lit(""))
    revisit = F.col(holder).isNotNull()
    page = F.concat(F.lit(PAGE_URN), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), page, F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), page)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(html.cast("binary")))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{PAGE_URN}"), F.col(holder).cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    # The writer ends every row with a line feed, which is the last byte of a record.
    record = F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block, F.lit("\r\n\r"))
    (with_first_copy(pages, holder, least_bytes).select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(path))


def read_headers(head: bytes) -> dict[str, str]:
    """Header fields of a record; names are compared without regard to case, so they are lower-cased."""
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode(): value.strip().decode(errors="replace") for name, _, value in fields if name}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of every record in an inflated archive."""
    held = bytearray()
    wanted, headers = 0, {}
    for chunk in chunks:
        held += chunk
        at = 0
        while True:
            if not wanted:
                head = held.find(RECORD_END, at)
                if head < 0:
                    break
                headers = read_headers(bytes(held[at:head]))
                wanted = head - at + len(RECORD_END) + int(headers["content-length"]) + len(RECORD_END)
            if len(held) < at + wanted:
                break
            yield headers, bytes(held[at:at + wanted])
            at, wanted = at + wanted, 0
        del held[:at]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflate(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, in parts of bounded size."""
    member = None
    while data := source.read(CHUNK):
        while data:
            if member is None or member.eof:
                member = zlib.decompressobj(GZIP)
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail or member.unused_data
    while member is not None and not member.eof:
        if not (rest := member.decompress(b"", CHUNK)):
            raise ValueError("the archive ends inside a gzip stream")
        yield rest


def _normaliser(target: str) -> Callable[[Batches], Batches]:
    """Rewrites the archives at the given paths into the folder ``target``."""
    def rewrite(path: str) -> int:
        (files, source), (store, folder) = fs.FileSystem.from_uri(path), fs.FileSystem.from_uri(target)
        name = posixpath.basename(source).removesuffix(".gz").removesuffix(".txt").removesuffix(".warc") + ".warc.gz"
        # Spark skips files with a leading underscore, so a lost task's files do no harm.
        attempt = f"{folder}/_{uuid.uuid4().hex}"
        offset = 0
        with (files.open_input_stream(source, compression=None) as packed,
              store.open_output_stream(attempt, compression=None) as archive,
              store.open_output_stream(attempt + INDEX_SUFFIX, compression=None) as index):
            for headers, record in split_records(inflate(packed)):
                pack = zlib.compressobj(wbits=GZIP)
                member = pack.compress(record) + pack.flush()
                archive.write(member)
                entry = {"offset": offset, "length": len(member), "type": headers.get("warc-type"),
                         "record_id": headers.get("warc-record-id")}
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
        store.move(attempt, f"{folder}/{name}")
        store.move(attempt + INDEX_SUFFIX, f"{folder}/{name}{INDEX_SUFFIX}")
        return offset

    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch([pa.array(map(rewrite, batch["path"].to_pylist()), pa.int64())], ["bytes"])
    return run


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Give every record of the ``*.gz`` archives in ``source`` its own gzip member.

    Each archive is inflated once, as a stream, by one task, and written under its name
    to the folder ``target``, with an index of its members beside it. Returns the
    index of all: ``archive``, ``offset``, ``length``, ``type``, ``record_id``. Both
    folders must be on a store that pyarrow can open from every executor. A file
    gets its name when it is complete, so a task may be run again. An archive that
    ends inside a record raises an error.
    """
    files, folder = fs.FileSystem.from_uri(target)
    files.create_dir(folder, recursive=True)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    archives.mapInArrow(_normaliser(target), "bytes bigint").write.format("noop").mode("overwrite").save()
    index = spark.read.schema(INDEX_TYPE).option("pathGlobFilter", f"*{INDEX_SUFFIX}").json(target)
    return index.select(F.regexp_replace(F.input_file_name(), rf"\Q{INDEX_SUFFIX}\E$", "").alias("archive"), "*")


def _reader(ahead: int) -> Callable[[Batches], Batches]:
    def read(batches: Batches) -> Batches:
        opened, path, start, held = None, None, 0, b""
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                if row["archive"] != path:
                    path, held = row["archive"], b""
                    files, name = fs.FileSystem.from_uri(path)
                    opened = files.open_input_file(name)
                at = row["offset"] - start
                if at < 0 or at + row["length"] > len(held):
                    start, at = row["offset"], 0
                    opened.seek(start)
                    held = opened.read(max(row["length"], ahead))
                record = zlib.decompress(held[at:at + row["length"]], GZIP)
                head, _, block = record.removesuffix(RECORD_END).partition(RECORD_END)
                headers, http, payload = read_headers(head), b"", block
                if headers.get("content-type", "").startswith("application/http"):
                    http, _, payload = block.partition(RECORD_END)
                out.append((list(headers.items()), list(read_headers(http).items()), payload))
                size += len(payload)
                if size > CHUNK:
                    yield _records(out)
                    out, size = [], 0
            yield _records(out)
    return read


def _records(rows: list[tuple]) -> pa.RecordBatch:
    headers, http, payload = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch([pa.array(headers, _FIELDS), pa.array(http, _FIELDS), pa.array(payload, pa.binary())],
                           ["headers", "http", "payload"])


def read_records(index: DataFrame, ahead: int = CHUNK) -> DataFrame:
    """Headers, http headers and payload of the records that ``index`` lists.

    Every record is read by its offset; ``ahead`` bytes are fetched at once, which
    should be 0 where few records of an archive are wanted. Header names are in
    lower case.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    parts = max(math.ceil(size / TASK_BYTES), index.sparkSession.sparkContext.defaultParallelism)
    return (index.repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset")
            .select("archive", "offset", "length").mapInArrow(_reader(ahead), RECORD_TYPE))


def archived_pages(spark: SparkSession, src_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive all pages, normalise the archives and report every record that is read back."""
    root = archive_root or scratch_path(spark, "archives")
    write_pages(spark.read.parquet(f"{src_dir}/pages.parquet"), f"{root}/streams")
    records = read_records(normalise_archives(spark, f"{root}/streams", f"{root}/records"))

    def page(field: str) -> Column:
        return F.regexp_extract(F.col("headers")[field], rf"^<{PAGE_URN}(-?\d+)>$", 1).cast("bigint")
    kind = F.col("headers")["warc-type"]
    stored = kind == "response"
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http")["content-length"].cast("bigint"))
        .cast("bigint").alias("payload_bytes"),
        F.when(stored, payload_digest(F.col("payload")))
        .otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), page("warc-refers-to").alias("refers_to"))

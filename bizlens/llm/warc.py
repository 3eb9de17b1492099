"""WARC archives of web pages with an index that is written first and read first.

Every task writes its records to archives of its own, one gzip member a record,
and returns where each record lies: archive, offset and length, with URL and
digest of the payload.  These rows are saved as the index.  A task that runs
twice leaves an archive that no row of the index names, so it is never read.

Readers take rows of the index, whichever they want.  The rows are sorted by
archive and offset, spread over tasks by ranges, and neighbouring records are
fetched in one request.  Nothing else of an archive is read.

Pages with equal payloads of at least `min_bytes` are stored once: the smallest
identifier has the payload, the others are revisits that refer to it.

Defined results: a null page counts as empty.  A null identifier loses to any
other.  Rows that repeat identifier and payload all keep the payload.  A null
URL gives a record without one; blanks and control characters in URLs are
written as %XX, the index keeps the URL as it was.  An empty table gives an
empty index.  Columns besides identifier, URL and page are ignored.

Archives are opened through Arrow's file systems, by the URI of the folder
(`file:`, `hdfs:`, `s3:`, `gs:`); executors need access to that store.
"""

from __future__ import annotations

import re
import time
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.bpe import text_blocks
from bizlens.llm.tables import map_arrow, read_corpus, save, split_by_key
from bizlens.session import new_run_dir

#: Shortest payload that revisits may refer to.
MIN_BYTES = 100
#: An archive is closed beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Records at most so far apart are fetched together, up to this many bytes at once.
GAP_BYTES, READ_BYTES = 1 << 16, 8 << 20
#: zlib's setting for gzip members with the usual window, and the level of compression.
GZIP, LEVEL = 31, 3
UNSAFE = re.compile(r"[\x00-\x20\x7F]")

INDEX = ("page_id long, url string, payload_digest string, record_type string, refers_to long, "
         "archive string, offset long, length long")
RECORD = "page_id long, url string, record_type string, refers_to long, declared_digest string, payload binary"


def open_store(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a URI or absolute path."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "file:///", uri)))


def format_record(page_id: int | None, url: str | None, digest: str, refers_to: int | None,
                  payload: bytes | None, date: str) -> bytes:
    """One record; `payload` is None for a revisit."""
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {"WARC-Type": "revisit" if payload is None else "response", "WARC-Record-ID": name(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + len(payload or b"")}
    if url is not None:
        fields["WARC-Target-URI"] = UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url)
    if payload is None:
        fields |= {"WARC-Refers-To": name(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return b"".join((head.encode(), b"\r\n", http, payload or b"", b"\r\n\r\n"))


def parse_record(record: bytes) -> tuple[int | None, str | None, str, int | None, str, bytes | None]:
    """Identifier, URL, type, record referred to, declared digest and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(name[len("<urn:page:"):-1]) if len(name) > len("<urn:page:>") else None
    block = rest[:int(fields["Content-Length"])]
    is_response = fields["WARC-Type"] == "response"
    return (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number(fields.get("WARC-Refers-To", "")), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            block.partition(b"\r\n\r\n")[2] if is_response else None)


def find_revisits(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """page_id, url, digest and refers_to of the pages whose payload is stored under another identifier.

    `pages` has page_id, url, digest and n_bytes.  A payload that fills a third of all pages is
    one row of the grouping; both sides of the join are written, so Spark can split its rows.
    """
    pages = save(pages.where(F.col("n_bytes") >= min_bytes), "payload-digests")
    stored = pages.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    stored = save(stored.where("copies > 1"), "payload-copies")
    return pages.join(stored, "digest").where("refers_to IS DISTINCT FROM page_id").select(
        "page_id", "url", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = MIN_BYTES, date: str | None = None) -> DataFrame:
    """Write a record for every page into archives in `folder`; return the index.

    `date` is when the pages were fetched, as `2020-01-31T12:00:00Z`; by default, now.
    """
    date = date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    html = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    revisits = save(find_revisits(pages.select(
        "page_id", "url", "digest", F.octet_length("payload").alias("n_bytes")), min_bytes), "revisits")
    # Only pages that may be revisits are shuffled, by their identifiers.
    unclear, clear = split_by_key(pages, "page_id", revisits)
    pairs = revisits.select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    stored = unclear.join(pairs, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")),
                          "left_anti")
    none = F.lit(None).cast("long")
    records = clear.unionByName(stored).withColumn("refers_to", none).unionByName(
        revisits.withColumn("payload", F.lit(None).cast("binary")))
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        archive, name, offset = None, "", 0
        try:
            for batch in text_blocks(batches, 2):
                places = []
                for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if archive is None or offset > ARCHIVE_BYTES:
                        if archive is not None:
                            archive.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        archive = store.open_output_stream(f"{path}/{name}", compression=None)
                    packer = zlib.compressobj(LEVEL, wbits=GZIP)
                    member = packer.compress(format_record(page_id, url, digest, refers_to, payload, date)) + packer.flush()
                    archive.write(member)
                    places.append((name, offset, len(member)))
                    offset += len(member)
                kinds = pc.if_else(batch.column(2).is_null(), "revisit", "response")
                yield pa.record_batch([batch.column(0), batch.column(1), batch.column(3), kinds, batch.column(4),
                                       *map(pa.array, zip(*places))],
                                      ["page_id", "url", "payload_digest", "record_type", "refers_to",
                                       "archive", "offset", "length"])
        finally:
            if archive is not None:
                archive.close()

    return save(map_arrow(records.select("page_id", "url", "payload", "digest", "refers_to"), write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name: identifier, URL, type, record referred to, digest and payload."""
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = (index.select("archive", "offset", "length", "url").repartitionByRange(parts, "archive", "offset")
              .sortWithinPartitions("archive", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for name, reads in coalesce_ranges(batch):
                with store.open_input_file(f"{path}/{name}") as archive:
                    for first, last, start, size in reads:
                        data = memoryview(archive.read_at(size, start))
                        own = batch.slice(first, last - first)
                        found = [parse_record(zlib.decompress(data[a - start:a - start + n], GZIP))
                                 for a, n in zip(own.column(1).to_pylist(), own.column(2).to_pylist())]
                        ids, _, kinds, refers, digests, payloads = zip(*found)
                        yield pa.record_batch(
                            [pa.array(ids, pa.int64()), own.column(3), pa.array(kinds), pa.array(refers, pa.int64()),
                             pa.array(digests), pa.array(payloads, pa.binary())],
                            ["page_id", "url", "record_type", "refers_to", "declared_digest", "payload"])

    return map_arrow(places, read, RECORD)


def coalesce_ranges(places: pa.RecordBatch) -> Iterator[tuple[str, list[tuple[int, int, int, int]]]]:
    """Per archive, its requests: rows from first to last, and the offset and number of bytes to fetch.

    `places` has archive, offset and length, sorted.  A record longer than `READ_BYTES` is a request of its own.
    """
    open_name, reads = None, []
    for row, (name, start, size) in enumerate(zip(*(places.column(k).to_pylist() for k in range(3)))):
        if name != open_name:
            if reads:
                yield open_name, reads
            open_name, reads = name, []
        if reads:
            first, _, begin, length = reads[-1]
            if start - (begin + length) <= GAP_BYTES and start + size - begin <= READ_BYTES:
                reads[-1] = (first, row + 1, begin, max(length, start + size - begin))
                continue
        reads.append((row, row + 1, start, size))
    if reads:
        yield open_name, reads


def run_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read every record back and report payload, type and reference of each page."""
    folder = new_run_dir(spark, "archives")
    index = write_archives(read_corpus(spark, base_dir, "pages"), folder)
    records = save(read_records(index, folder).select(
        "page_id", "record_type", "refers_to", "declared_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")),
        "warc-records")
    # A revisit has the payload of the record it refers to.
    stored = records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("declared_digest")).agg(
        F.first("payload_bytes").alias("payload_bytes"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        stored, "declared_digest").withColumn("payload_digest", F.col("declared_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(columns).unionByName(revisits.select(columns))

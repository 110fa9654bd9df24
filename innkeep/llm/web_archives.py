"""Convert ARC web archives into WARC archives, and read those.

An ARC file opens with a description of itself that names the version and the fields of its
header lines; after each header line come as many bytes as it declares. Every record becomes a
WARC record with an identifier made from its place, an ISO time, a type and digests. Of records
with the same payload only one keeps it; the others become ``revisit`` records that name it.

Files are read and written by Spark (gzip), so archives may lie on any storage that Spark reaches.
Only the small table of digests is shuffled by digest; a file's list of revisits then joins
the file itself.

Odd input: payloads may be empty; dates of fewer than 14 digits are filled up with the start of
that period; records other than HTTP responses become ``resource`` records; a folder without archives
gives an empty archive. A file that ends inside a record is an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from innkeep.llm.scratch import materialise

RECORDS_PER_FILE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EARLIEST = "19700101000000"


@dataclass
class Record:
    """One archived document: its header fields by lower-case name, and its bytes."""

    fields: dict[str, str]
    block: bytes
    archive: str = ""
    number: int = 0
    http: bytes = field(init=False, default=b"")
    payload: bytes = field(init=False)

    def __post_init__(self) -> None:
        """Part an HTTP message into its header and its payload."""
        self.payload = self.block
        if self.block.startswith(b"HTTP/"):
            head, gap, body = self.block.partition(b"\r\n\r\n")
            self.http, self.payload = head + gap, body

    @property
    def record_id(self) -> str:
        return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.archive}#{self.number}')}"

    @property
    def time(self) -> str:
        """The ARC date (14 digits) in ISO form."""
        d = self.fields["archive-date"]
        d += _EARLIEST[len(d):]
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"

    def http_header(self, name: str) -> str | None:
        for line in self.http.decode("latin-1").split("\r\n"):
            key, colon, value = line.partition(":")
            if colon and key.strip().lower() == name.lower():
                return value.strip()
        return None


def _exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError("the archive ends inside a record")
    return data


def arc_records(content: bytes) -> Iterator[Record]:
    """The records of a gzipped ARC file of version 1 or 2, in order."""
    stream, names, archive, number = gzip.GzipFile(fileobj=io.BytesIO(content)), [], "", 0
    while line := stream.readline():
        if line == b"\n":
            continue
        head = line.decode().rstrip("\n")
        if head.startswith("filedesc://"):
            archive, number = head.split(" ", 1)[0], 0
            names = _exactly(stream, int(head.rsplit(" ", 1)[1])).decode().split("\n")[1].lower().split(" ")
            continue
        # Only the URL, which comes first, may hold spaces.
        values = dict(zip(names, head.rsplit(" ", len(names) - 1)))
        yield Record(values, _exactly(stream, int(values["archive-length"])), archive, number)
        number += 1


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(record: Record, original: dict[str, str] | None) -> bytes:
    """The record in WARC form without the two line ends that close it; a revisit if ``original`` is given."""
    block = record.block if original is None else record.http
    kind = "revisit" if original else "response" if record.http else "resource"
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.time,
        "WARC-Target-URI": record.fields["url"],
        "WARC-IP-Address": record.fields["ip-address"],
        "WARC-Payload-Digest": _sha1(record.payload),
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http; msgtype=response" if record.http else record.fields["content-type"],
        "Content-Length": str(len(block)),
    }
    if original:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{original['record_id']}>",
                 "WARC-Refers-To-Target-URI": original["url"], "WARC-Refers-To-Date": original["time"]}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name and the block of every record of a gzipped WARC file."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record starts with its version")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            head[key.strip().lower()] = value.strip()
        yield head, _exactly(stream, int(head["content-length"]))


def write_records(records: DataFrame, path: str, separator: str) -> None:
    """Write the binary column ``record`` as gzipped files, each record followed by ``separator``."""
    (records.select(F.col("record").cast("string")).write.option("lineSep", separator).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, min_revisit: int = 1000,
                     rank_header: str | None = None) -> None:
    """Write the ARC files of one folder as WARC files into another.

    Of equal payloads of ``min_revisit`` bytes or more, the record with the largest integer in the HTTP
    header ``rank_header`` keeps its payload, or the latest record where none is named.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for n, r in enumerate(arc_records(content.as_py())):
                    if len(r.payload) >= min_revisit:
                        rank = r.http_header(rank_header) if rank_header else None
                        rows.append({"path": path, "n": n, "digest": _sha1(r.payload), "rank": int(rank) if rank else None,
                                     "time": r.time, "record_id": r.record_id, "url": r.fields["url"]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("path", pa.string()), ("n", pa.int64()), ("digest", pa.string()), ("rank", pa.int64()),
                     ("time", pa.string()), ("record_id", pa.string()), ("url", pa.string())]))

    found = materialise(_files(spark, arc_path).mapInArrow(
        describe, "path string, n long, digest string, rank long, time string, record_id string, url string"), "digests")
    original = (found.groupBy("digest").agg(F.max(F.struct("rank", "time", "record_id", "url")).alias("original"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    revisits = (found.join(original, "digest").where("record_id != original.record_id")
                .groupBy("path").agg(F.collect_list(F.struct("n", "original")).alias("revisits")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, known in zip(batch.column("content"), batch.column("revisits")):
                originals = {r["n"]: r["original"] for r in known.as_py() or []}
                out, size = [], 0
                for n, r in enumerate(arc_records(content.as_py())):
                    out.append(warc_record(r, originals.get(n)))
                    size += len(out[-1])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                        out, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    whole = _files(spark, arc_path).join(revisits, "path", "left")
    write_records(whole.select("content", "revisits").mapInArrow(rewrite, "record binary"), warc_path, "\r\n\r\n")


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """A row per WARC record: record_id, record_type, url, time, http (the HTTP header), payload_bytes,
    payload_digest (hex SHA-1) and refers_to (a record_id), optionally with the payload.

    A revisit has no payload of its own: its payload_bytes is null and its digest is the one declared.
    """
    names = ["record_id", "record_type", "url", "time", "http", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.string()] * 5 + [pa.int64()] + [pa.string()] * 2 + [pa.binary()] * with_payload
    names += ["payload"] * with_payload

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                for head, block in warc_records(content.as_py()):
                    r, bare = Record({}, block), lambda key: (head.get(key) or "").strip("<>") or None
                    own = head["warc-type"] != "revisit"
                    declared = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((bare("warc-record-id"), head["warc-type"], head["warc-target-uri"], head["warc-date"],
                                 r.http.decode("latin-1"), len(r.payload) if own else None,
                                 hashlib.sha1(r.payload).hexdigest() if own else declared, bare("warc-refers-to"),
                                 r.payload if own else None))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    schema = ", ".join(f"{n} {'long' if k == pa.int64() else k}" for n, k in zip(names, kinds))
    return _files(spark, path).select("content").mapInArrow(each, schema)

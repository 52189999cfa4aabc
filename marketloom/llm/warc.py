"""WARC archives: a writer that stores each payload once, and a Spark data source.

Every record is a gzip member of its own, as the format asks. Its gzip header
carries the packed length in an extra field, so a reader that wants only some
records jumps over the others; in archives without the field it inflates and
drops them.

    register(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from .storage import file_system, keep, new_folder

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
          "refers_to string, headers map<string,string>, payload binary")
#: Column of the data source and the WARC header that it comes from.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
#: Holds the length of the payload that a revisit record leaves out.
FULL_LENGTH = "X-Payload-Length"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MARK = b"ML"  # of the gzip extra field with the member's packed length
FILE_BYTES = 256 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in bare upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHQ", 12, MARK, 8, size)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One packed record: a response, or a revisit without the payload."""
    kind = "revisit" if refers_to else "response"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
             ("WARC-Target-URI", " ".join((uri or "about:blank").split())),
             ("Content-Type", "application/http; msgtype=response"),
             ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), (FULL_LENGTH, len(payload))]
    if refers_to:
        lines += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{refers_to}>")]
    lines.append(("Content-Length", len(block)))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return gzip_member(head.encode() + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per row under ``folder`` and returns the manifest of the
    archives.

    Of rows with equal payloads of at least ``least_bytes`` bytes the one with
    the largest id holds the payload, and the others are revisits that refer
    to it. Shorter payloads are always stored. A null payload counts as empty,
    a null id is smaller than any other, and rows that repeat the largest id
    all store their payload.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digests = keep(pages.where(F.octet_length(payload) >= least_bytes)
                   .select(F.col(id_col).alias("id"), F.unhex(F.sha1(payload)).alias("digest")), folder, "digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # a repeated id can have several payloads, so the digest is part of the key
    revisits = digests.join(groups, "digest").where("not (id <=> refers_to)").select("id", "digest", "refers_to").distinct()
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    joined = (rows.alias("p").join(revisits.alias("r"), F.expr("p.id <=> r.id and p.digest <=> r.digest"), "left")
              .select("p.id", "p.uri", "p.payload", "r.refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, at, n = [], None, 0, 0
        for b in batches:
            for i, uri, body, other in zip(*(c.to_pylist() for c in b.columns)):
                if out is None:
                    name = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"  # a retried task writes another file
                    fs, path = file_system(name)
                    fs.create_dir(path.rpartition("/")[0], recursive=True)
                    out, at, n = fs.open_output_stream(path, compression=None), 0, 0
                data = record(record_urn(i), uri, date, body, None if other is None else record_urn(other))
                out.write(data)
                at, n = at + len(data), n + 1
                if at >= FILE_BYTES:
                    out.close()
                    done.append((name, at, n))
                    out = None
        if out is not None:
            out.close()
            done.append((name, at, n))
        cols = list(zip(*done)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, [pa.string(), pa.int64(), pa.int64()])],
                                         ["file", "n_bytes", "n_records"])

    return keep(joined.mapInArrow(write, "file string, n_bytes long, n_records long"), folder, "manifest")


def record_urn(value) -> str:
    return f"urn:page:{'' if value is None else value}"


def id_of(column: str):
    """The row id in a record id, null if the row had none."""
    return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")


class Archives(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


class WarcReader(DataSourceReader):
    """Plans archives into partitions and drops records by their headers."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.partition_bytes = int(options.get("partitionBytes", 64 << 20))
        self.wanted: list[tuple[str, set | None]] = []

    def pushFilters(self, filters):
        """Takes over equality, IN and IS NOT NULL on the columns that are headers."""
        for f in filters:
            column = getattr(f, "attribute", (None,))
            if len(column) == 1 and column[0] in HEADERS and isinstance(f, (EqualTo, In, IsNotNull)):
                self.wanted.append((column[0], {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None))
            else:
                yield f

    def partitions(self):
        from pyarrow import fs as arrow_fs
        fs, path = file_system(self.path)
        found = fs.get_file_info(arrow_fs.FileSelector(path, recursive=True, allow_not_found=True))
        base = self.path[:-len(path)] if self.path.endswith(path) else self.path.partition("://")[0] + "://"
        files = [f for f in found if f.is_file and f.path.endswith((".warc.gz", ".warc"))]
        parts, held = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if parts[-1] and held + f.size > self.partition_bytes:
                parts.append([])
                held = 0
            parts[-1].append(base + f.path)
            held += f.size
        return [Archives(p) for p in parts]

    def keeps(self, row: dict) -> bool:
        return all(row[c] is not None and (values is None or row[c] in values) for c, values in self.wanted)

    def read(self, partition: Archives):
        for uri in partition.files:
            fs, path = file_system(uri)
            with fs.open_input_file(path) as f:
                yield from read_records(io.BufferedReader(f, 1 << 20), self.keeps, self.payload, uri.endswith(".gz"))


def parse_head(head: bytes) -> tuple[dict, dict]:
    """A record's header fields, and the columns that they fill."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:] if line)
    row = {c: fields.get(h) for c, h in HEADERS.items()}
    for c in ("record_id", "refers_to"):
        row[c] = row[c] and row[c].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].partition(":")[2]
    return fields, row


class Record:
    """One record of an open archive, inflated only as far as it is asked for."""

    def __init__(self, f, at: int, packed: bool):
        f.seek(at)
        self.f, self.at, self.read, self.data = f, at, 0, bytearray()
        self.inflate = zlib.decompressobj(31) if packed else None

    def more(self) -> bool:
        raw = self.inflate.unconsumed_tail if self.inflate else b""
        if not raw:
            raw = self.f.read(1 << 14)
            self.read += len(raw)
        self.data += self.inflate.decompress(raw, 1 << 16) if self.inflate else raw
        return bool(raw)

    def upto(self, n: int) -> None:
        while len(self.data) < n:
            if not self.more():
                raise ValueError("the archive ends within a record")

    def head(self) -> bytes | None:
        """The header, or None at the end of the archive."""
        while (end := self.data.find(b"\r\n\r\n")) < 0 or not self.data.strip(b"\r\n"):
            if not self.more():
                if self.data.strip(b"\r\n"):
                    raise ValueError("the archive ends within a record's header")
                return None
        return bytes(self.data[:end])

    def end(self, n: int) -> int:
        """Where the next record starts; this one has ``n`` bytes unpacked."""
        if not self.inflate:
            return self.at + n
        self.f.seek(self.at)
        start = self.f.read(24)
        if start[3:4] == b"\x04" and start[12:14] == MARK:
            return self.at + struct.unpack_from("<Q", start, 16)[0]
        self.f.seek(self.at + self.read)
        while not self.inflate.eof:
            self.data.clear()
            if not self.more():
                raise ValueError("the archive ends within a record")
        return self.at + self.read - len(self.inflate.unused_data)


def read_records(f, keeps, with_payload: bool, packed: bool) -> Iterator[tuple]:
    """Rows of the data source from an open archive. A record's header is read
    first, and its block only if the record is wanted with its payload."""
    at = 0
    while True:
        found = Record(f, at, packed)
        head = found.head()
        if head is None:
            return
        fields, row = parse_head(head)
        start, length = len(head) + 4, int(fields["Content-Length"])
        wanted = keeps(row)
        body = None
        if wanted and with_payload and row["record_type"] != "revisit":
            found.upto(start + length)
            body = bytes(found.data[start:start + length])
            if "application/http" in fields.get("Content-Type", ""):
                body = body.partition(b"\r\n\r\n")[2]
            row["payload_digest"] = payload_digest(body)  # of what was read, whatever the header says
        at = found.end(start + length + 4)
        if wanted:
            size = fields.get(FULL_LENGTH) if body is None else len(body)
            yield (row["record_id"], row["record_type"], row["target_uri"], row["payload_digest"],
                   None if size is None else int(size), row["refers_to"], fields, body)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``. Options: ``payload`` ("false"
    leaves payloads null and unread), ``partitionBytes``."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known and lets Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def resolve_revisits(records: DataFrame, folder: str) -> DataFrame:
    """``records`` as read with payloads, without these, in which each revisit has
    the length and the digest of the response that it refers to; null if the
    archives hold no such response."""
    records = keep(records.drop("payload", "headers"), folder, "records")
    key = ["record_id", "payload_digest"]
    stored = records.where("record_type = 'response'").groupBy(*key).agg(F.first("payload_bytes").alias("stored_bytes"))
    stored = stored.toDF("stored_id", "stored_digest", "stored_bytes")
    same = (records["refers_to"] == stored["stored_id"]) & (records["payload_digest"] == stored["stored_digest"])
    revisits = records.where("record_type = 'revisit'").join(stored, same, "left").withColumns(
        {"payload_digest": F.col("stored_digest"), "payload_bytes": F.col("stored_bytes")})
    return records.where("not record_type <=> 'revisit'").union(revisits.select(*records.columns))


def archive_pages(pages: DataFrame, **options) -> str:
    """Archives ``pages`` in a new folder and returns the folder."""
    folder = new_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, **options)
    return f"{folder}/archives"

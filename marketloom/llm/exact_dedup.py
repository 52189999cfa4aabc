"""Exact duplicates through an extendible-hash index on shared files.

The 64-bit hash of a text decides its place in the index. Its top bits name a
key range, and one task owns all ranges that are dealt to it. Spark hands each
owner its texts in key order, so the owner loads its index front to back: it
fills the open bucket, and when that holds more than ``bucket_bytes`` it splits
it by the next bit of the key. The half that can get no more rows is written
to the owner's file; the other half stays open. A bucket's ``depth`` counts the
bits that all its keys share, and the deepest bucket sets how often the
directory has doubled. Texts with the same 64-bit key share a chain in their
bucket and are compared byte by byte.

A copy costs little on the way to its owner: each Arrow batch folds its own
copies into one row first, and an owner holds one copy of a text, however
often it comes. The bucket files keep the texts, so that the index can later
tell whether further texts are known (``known_texts``).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import file_system, free_name, keep, new_folder, spread

DIRECTORY = ("file string, start long, n_bytes long, head_bytes long, prefix long, depth int, "
             "range_bits int, n_texts long, tied boolean")
#: Key, digest, surviving id, whether it has an id, rows, rows with that id, text bytes.
ENTRY = np.dtype([("key", "<u8"), ("digest", "S32"), ("keep_id", "<i8"), ("has_id", "?"),
                  ("size", "<i8"), ("ties", "<i8"), ("length", "<i8")])


class Entry:
    """One distinct text and what is known of its copies."""

    __slots__ = ("key", "text", "digest", "keep_id", "size", "ties")

    def __init__(self, key, text, digest, keep_id, size, ties):
        self.key, self.text, self.digest = key, text, digest
        self.keep_id, self.size, self.ties = keep_id, size, ties

    def add(self, keep_id, size, ties):
        self.size += size
        if keep_id == self.keep_id:
            self.ties += ties
        elif self.keep_id is None or (keep_id is not None and keep_id > self.keep_id):
            self.keep_id, self.ties = keep_id, ties


class BucketFile:
    """The buckets of one owner task, appended to one shared file."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/buckets-{uuid.uuid4().hex}"  # a retried task writes another file
        fs, path = file_system(self.uri)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.at = fs.open_output_stream(path), 0

    def write(self, entries: list[Entry], prefix: int, depth: int, range_bits: int) -> tuple:
        head = np.zeros(len(entries), ENTRY)
        for i, e in enumerate(entries):
            head[i] = (e.key, b"", e.keep_id or 0, e.keep_id is not None, e.size, e.ties, len(e.text))
        digests = np.frombuffer(b"".join(e.digest for e in entries), "S1").reshape(-1, 32)
        head.view("S1").reshape(len(entries), -1)[:, 8:40] = digests
        packed = zlib.compress(head.tobytes(), 1)
        body = zlib.compress(b"".join(e.text for e in entries), 1)
        self.out.write(packed)
        self.out.write(body)
        row = (self.uri, self.at, len(packed) + len(body), len(packed), prefix, depth, range_bits,
               len(entries), any(e.ties > 1 for e in entries))
        self.at += row[2]
        return row


def load_buckets(rows: Iterator[tuple], file: BucketFile, range_bits: int, bucket_bytes: int) -> Iterator[tuple]:
    """Directory rows for ``(key, text, digest, keep_id, size, ties)`` rows in key order."""
    open_range, depth, held = None, range_bits, 0
    entries: list[Entry] = []

    def prefix(key: int, bits: int) -> int:
        return key >> (64 - bits)

    for key, text, digest, keep_id, size, ties in rows:
        if open_range is not None and prefix(key, depth) != prefix(open_range, depth):
            yield file.write(entries, prefix(open_range, depth), depth, range_bits)
            common = 64 - (key ^ open_range).bit_length()
            # the next bucket starts at the shallowest depth that keeps it apart from the written one
            depth, entries, held = max(range_bits, common + 1), [], 0
        open_range = key
        chain = len(entries) - 1
        while chain >= 0 and entries[chain].key == key and entries[chain].text != text:
            chain -= 1
        if chain >= 0 and entries[chain].key == key:
            entries[chain].add(keep_id, size, ties)
            continue
        entries.append(Entry(key, text, digest, keep_id, size, ties))
        held += len(text) + ENTRY.itemsize
        while held > bucket_bytes and depth < 63 and entries[0].key != key:
            cut = prefix(key, depth + 1)
            low = [e for e in entries if prefix(e.key, depth + 1) != cut]
            if low:
                yield file.write(low, prefix(low[0].key, depth + 1), depth + 1, range_bits)
                entries = entries[len(low):]
                held = sum(len(e.text) + ENTRY.itemsize for e in entries)
            depth += 1
    if entries:
        yield file.write(entries, prefix(open_range, depth), depth, range_bits)


def _fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds the equal texts of a batch into one row: largest id, rows, rows with that id."""
    for batch in batches:
        best: dict[bytes, list] = {}
        keys, texts, ids = (batch.column(i).to_pylist() for i in range(3))
        for key, text, doc in zip(keys, texts, ids):
            e = best.get(text)
            if e is None:
                best[text] = [key, doc, 1, 1]
                continue
            e[2] += 1
            if doc == e[1]:
                e[3] += 1
            elif e[1] is None or (doc is not None and doc > e[1]):
                e[1], e[3] = doc, 1
        cols = list(zip(*best.values())) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.int64()), pa.array(list(best), pa.binary()), *(pa.array(c, pa.int64()) for c in cols[1:])],
            ["key", "text", "keep_id", "size", "ties"])


def build_index(docs: DataFrame, id_col: str, text_col: str, folder: str,
                bucket_bytes: int = 8 << 20) -> DataFrame:
    """Writes the index of all texts under ``folder`` and returns its directory,
    one row per bucket. A null text counts as the empty one."""
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (16 * owners - 1).bit_length()  # some 16 ranges an owner even out their sizes
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = (docs.select(F.xxhash64(text).alias("key"), text.alias("text"), F.col(id_col).cast("long").alias("id"))
            .mapInArrow(_fold_copies, "key long, text binary, keep_id long, size long, ties long"))
    # the sign bit is flipped, so that signed order is the order of the unsigned key
    key = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
    owned = (rows.withColumn("key", key)
             .repartition(owners, F.shiftright(F.col("key"), 64 - range_bits))
             .sortWithinPartitions("key"))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        def each():
            for b in batches:
                for key, text, keep_id, size, ties in zip(*(b.column(i).to_pylist() for i in range(5))):
                    yield key + (1 << 63), text, hashlib.sha256(text).digest(), keep_id, size, ties

        file, found = BucketFile(folder), []
        for row in load_buckets(each(), file, range_bits, bucket_bytes):
            found.append(row)
        file.out.close()
        schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("n_bytes", pa.int64()),
                            ("head_bytes", pa.int64()), ("prefix", pa.int64()), ("depth", pa.int32()),
                            ("range_bits", pa.int32()), ("n_texts", pa.int64()), ("tied", pa.bool_())])
        cols = list(zip(*found)) or [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema)

    return keep(owned.mapInArrow(own, DIRECTORY), folder, "directory")


def read_groups(directory: DataFrame) -> DataFrame:
    """One row per distinct text of the index: digest, surviving id, rows, rows
    with that id. Reads the head of each bucket, not its texts."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri, start, size in zip(*(b.column(i).to_pylist() for i in range(3))):
                fs, path = file_system(uri)
                with fs.open_input_file(path) as f:
                    e = np.frombuffer(zlib.decompress(f.read_at(size, start)), ENTRY)
                digest = np.ascontiguousarray(e.view("u1").reshape(len(e), -1)[:, 8:40])
                digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(e), [None, pa.py_buffer(digest)])
                yield pa.RecordBatch.from_arrays(
                    [digests.cast(pa.binary()), pa.array(e["keep_id"], mask=~e["has_id"]), pa.array(e["size"]), pa.array(e["ties"])],
                    ["digest", "keep_id", "group_size", "ties"])

    n_bytes = directory.agg(F.sum("head_bytes")).first()[0] or 0
    return (spread(directory.select("file", "start", "head_bytes"), 4 * n_bytes, "file", "start")
            .mapInArrow(heads, "digest binary, keep_id long, group_size long, ties long"))


def known_texts(directory: DataFrame, texts: DataFrame, text_col: str) -> DataFrame:
    """The rows of ``texts`` whose text is in the index, byte by byte.

    Each text finds its bucket through the directory by the top bits of its
    key, and a task opens a bucket once for all texts that fall into it.
    """
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # 64 at most
    columns = texts.columns
    body, key, at = (free_name(columns, c) for c in ("body_", "key_", "at_"))
    unsigned = F.xxhash64(F.col(body)).bitwiseXOR(F.lit(-(1 << 63)))
    # shifted as a signed number, then moved to where the unsigned prefixes start
    places = F.array(*[F.struct(F.lit(d).alias("depth"),
                                (F.shiftright(F.col(key), 64 - d) + F.lit(1 << (d - 1))).alias("prefix")) for d in depths])
    asked = (texts.withColumn(body, F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
             .withColumn(key, unsigned).withColumn(at, F.explode(places)))
    buckets = directory.select(F.struct("depth", "prefix").alias(at), "file", "start", "n_bytes", "head_bytes")
    raw = [free_name(columns, c) for c in ("file", "start", "n_bytes", "head_bytes")]
    buckets = buckets.toDF(at, *raw)
    found = asked.join(buckets, at).drop(at, key).repartition(*raw[:2]).sortWithinPartitions(*raw[:2])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, set()
        for b in batches:
            asked_texts = b.column(b.schema.get_field_index(body)).to_pylist()
            where = zip(*(b.column(b.schema.get_field_index(c)).to_pylist() for c in raw))
            hit = []
            for text, (uri, start, size, head) in zip(asked_texts, where):
                if held != (uri, start):
                    fs, path = file_system(uri)
                    with fs.open_input_file(path) as f:
                        data = f.read_at(size, start)
                    e, texts_ = np.frombuffer(zlib.decompress(data[:head]), ENTRY), zlib.decompress(data[head:])
                    ends = np.cumsum(e["length"])
                    known = {texts_[z - n:z] for z, n in zip(ends.tolist(), e["length"].tolist())}
                    held = (uri, start)
                hit.append(text in known)
            yield b.filter(pa.array(hit, pa.bool_())).select(columns)

    return found.mapInArrow(probe, texts.schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = 8 << 20) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Of equal texts the row with the largest id stays; a null id is the
    smallest. A null text counts as empty. Of rows that repeat both the id and
    the text exactly one stays. No rows give no rows; other columns of
    ``docs`` play no part.
    """
    folder = new_folder(docs.sparkSession, "exact-dedup")
    directory = build_index(docs, id_col, text_col, folder, bucket_bytes)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    rows = docs.select(F.col(id_col).alias("id"), digest.alias("digest"))
    # Spark would size the groups by the small directory and broadcast them all
    joined = rows.join(read_groups(directory).hint("merge"), "digest")
    kept = F.col("id").cast("long").eqNullSafe(F.col("keep_id"))
    if directory.where("tied").limit(1).count():  # ids repeat: number the rows that share the surviving one
        from pyspark.sql import Window
        order = F.row_number().over(Window.partitionBy("digest", "id").orderBy(F.lit(0)))
        tied = joined.where(kept & (F.col("ties") > 1)).withColumn("kept", order == 1)
        joined = joined.where(~(kept & (F.col("ties") > 1))).withColumn("kept", kept).unionByName(tied)
    else:
        joined = joined.withColumn("kept", kept)
    return joined.select(F.col("id").alias(id_col), F.col("keep_id"), "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text."""
    directory = build_index(docs, id_col, text_col, new_folder(docs.sparkSession, "exact-dedup"), bucket_bytes)
    digest = free_name(docs.columns, "digest_")
    stay = read_groups(directory).select(F.col("digest").alias("of"), "keep_id").hint("merge")
    rows = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)))
    # the id is part of the key, so the copies of one text spread over all tasks
    kept = rows.join(stay, (rows[digest] == stay["of"]) & rows[id_col].cast("long").eqNullSafe(stay["keep_id"]), "left_semi")
    if directory.where("tied").limit(1).count():
        kept = kept.dropDuplicates([id_col, digest])
    return kept.drop(digest)

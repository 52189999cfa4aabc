"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of consecutive documents as one stream, cut into blocks
of ``BLOCK`` ids. A block stores its ids less their minimum in as many bits as
a given share of them needs; the few larger ones stand whole in an exception
list. After the blocks come the documents (ids and lengths) and the start of
each block, so a reader can begin at any block.

File layout, little-endian:
``blocks | documents | block starts (u64 each) | u64 start of documents |
u64 start of block starts | magic``. A block is ``u32 minimum | u8 width |
u16 ids | u16 exceptions | packed ids | exception positions (u16) |
exception values (u32)``. Documents are a zlib-packed array of
``id, has id, length``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .library_encoder import library_encoder
from .storage import file_system, keep, new_folder, spread

BLOCK = 1024
MAGIC = b"PFORIDS1"
HEAD = struct.Struct("<IBHH")
DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("length", "<i8")])
MANIFEST = "file string, first_id long, n_docs long, n_tokens long"
AT_ONCE = 256 * BLOCK


def pack_blocks(ids: np.ndarray, share: float) -> list[bytes]:
    """The blocks of ``ids``; only the last may hold fewer than BLOCK ids."""
    out = []
    full = len(ids) // BLOCK * BLOCK
    for rows in (ids[:full].reshape(-1, BLOCK), ids[full:].reshape(1, -1) if full < len(ids) else ids[:0].reshape(0, 1)):
        if not len(rows):
            continue
        n = rows.shape[1]
        low = rows.min(axis=1)
        rest = rows - low[:, None]
        at = min(n - 1, int(share * n))
        usual = np.partition(rest, at, axis=1)[:, at]
        widths = np.frexp(usual.astype("f8"))[1]  # bits of the value at the chosen percentile
        packed: list = [None] * len(rows)
        for width in np.unique(widths).tolist():
            mine = np.flatnonzero(widths == width)
            bits = rest[mine].astype("<u4").view("u1").reshape(len(mine), n, 4)
            bits = np.unpackbits(bits, axis=2, bitorder="little")[:, :, :width].reshape(len(mine), -1)
            for i, data in zip(mine.tolist(), np.packbits(bits, axis=1, bitorder="little")):
                packed[i] = data.tobytes()
        large = rest >> widths[:, None].astype("i8")
        for i, data in enumerate(packed):
            where = np.flatnonzero(large[i])
            out.append(HEAD.pack(int(low[i]), int(widths[i]), n, len(where)) + data
                       + where.astype("<u2").tobytes() + rest[i][where].astype("<u4").tobytes())
    return out


def unpack_blocks(data: bytes, starts: list[int]) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    heads = [HEAD.unpack_from(data, s) for s in starts]
    out = np.empty(sum(h[2] for h in heads), "<u4")
    ends = np.cumsum([h[2] for h in heads]).tolist()
    groups: dict[tuple[int, int], list[int]] = {}
    for i, h in enumerate(heads):
        groups.setdefault((h[1], h[2]), []).append(i)
    for (width, n), mine in groups.items():
        size = (width * n + 7) // 8
        raw = np.frombuffer(b"".join(data[starts[i] + HEAD.size:starts[i] + HEAD.size + size] for i in mine), "u1")
        bits = np.zeros((len(mine), n, 32), "u1")
        bits[:, :, :width] = np.unpackbits(raw.reshape(len(mine), size), axis=1, count=width * n, bitorder="little").reshape(len(mine), n, width)
        values = np.packbits(bits, axis=2, bitorder="little").reshape(-1).view("<u4").reshape(len(mine), n)
        for i, row in zip(mine, values):
            low, _, _, odd = heads[i]
            if odd:
                at = starts[i] + HEAD.size + size
                row[np.frombuffer(data, "<u2", odd, at)] = np.frombuffer(data, "<u4", odd, at + 2 * odd)
            out[ends[i] - n:ends[i]] = row + np.uint32(low)
    return out


class TokenFileWriter:
    """Appends documents to one file; ``close`` completes it."""

    def __init__(self, uri: str, share: float):
        self.uri, self.share = uri, share
        fs, path = file_system(uri)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.at = fs.open_output_stream(path), 0
        self.waiting: list[np.ndarray] = []
        self.held, self.tokens = 0, 0
        self.starts: list[int] = []
        self.documents: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        self.documents.append((doc or 0, doc is not None, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= AT_ONCE:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting).astype("i8") if self.waiting else np.empty(0, "i8")
        for i in range(0, n, AT_ONCE):
            for block in pack_blocks(ids[i:min(n, i + AT_ONCE)], self.share):
                self.starts.append(self.at)
                self.out.write(block)
                self.at += len(block)
        self.waiting, self.held = [ids[n:]], len(ids) - n

    def close(self) -> tuple:
        self._flush(self.held)
        documents = zlib.compress(np.array(self.documents, DOCUMENT).tobytes(), 1)
        self.out.write(documents + np.array(self.starts, "<u8").tobytes())
        self.out.write(struct.pack("<QQ", self.at, self.at + len(documents)) + MAGIC)
        self.out.close()
        first = self.documents[0]
        return self.uri, first[0] if first[1] else None, len(self.documents), self.tokens


def read_file(uri: str) -> Iterator[tuple]:
    """``(doc id, ids before it in the file, ids)`` for each document of a file."""
    fs, path = file_system(uri)
    with fs.open_input_file(path) as f:
        size = f.size()
        tail = f.read_at(24, size - 24)
        if tail[16:] != MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        documents_at, starts_at = struct.unpack("<QQ", tail[:16])
        documents = np.frombuffer(zlib.decompress(f.read_at(starts_at - documents_at, documents_at)), DOCUMENT)
        starts = np.frombuffer(f.read_at(size - 24 - starts_at, starts_at), "<u8").tolist() + [documents_at]
        ids, block, before, group = np.empty(0, "<u4"), 0, 0, AT_ONCE // BLOCK
        for doc, has_id, length in documents.tolist():
            parts, held = [ids], len(ids)
            while held < length:
                upto = min(block + group, len(starts) - 1)
                data = f.read_at(starts[upto] - starts[block], starts[block])
                parts.append(unpack_blocks(data, [s - starts[block] for s in starts[block:upto]]))
                held, block = held + len(parts[-1]), upto
            ids = np.concatenate(parts) if len(parts) > 1 else ids
            yield doc if has_id else None, before, ids[:length]
            ids, before = ids[length:], before + length


def write_token_files(docs: DataFrame, path: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int | None = None, share: float = 0.9) -> DataFrame:
    """Encodes each text with the tokenizer file ``path`` and writes the ids in
    ascending order of ``id_col``, nulls first; returns the manifest, one row
    per file. A null text counts as empty; ``end_id`` closes every document.
    Rows that share an id all stay, side by side."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(path).encode, b"" if end_id is None else struct.pack("<I", end_id)
        file = None
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                # a retried task writes another file; the manifest names the one that counts
                file = file or TokenFileWriter(f"{folder}/ids-{uuid.uuid4().hex}.pfor", share)
                file.add(doc, np.frombuffer(encode(text or "") + end, "<u4"))
        cols = zip(file.close()) if file else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, [pa.string()] + [pa.int64()] * 3)],
                                         ["file", "first_id", "n_docs", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return keep(ordered.mapInArrow(write, MANIFEST), folder, "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    # one row per file, so that this window stays small
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    # ids take some two bytes each in the files and four when read
    files = spread(files, 4 * (manifest.agg(F.sum("n_tokens")).first()[0] or 0), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["doc_id", "start", "n_tokens", "ids"], [pa.int64()] * 3 + [pa.binary()]
        for b in batches:
            for uri, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                rows, held = [], 0
                for doc, at, ids in read_file(uri):
                    rows.append((doc, start + at, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held > 4 * AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")

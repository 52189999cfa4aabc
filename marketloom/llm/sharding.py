"""Shuffled shards by a two-pass external shuffle.

The first pass scatters the rows into buckets by a seeded hash, as many as
keep a bucket within a task's memory. The second pass draws a Fisher-Yates
permutation of each bucket. Buckets in a row then form one random order of the
whole table, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import free_name

#: Rows that a task hands back together.
AT_ONCE = 1000
#: Tasks of the second pass; with more buckets than these, a task shuffles several, one after the other.
MOST_TASKS = 50_000


def shuffle_into_shards(df: DataFrame, id_col: str, shards: int, folder: str, seed: int = 0,
                        bucket_bytes: int = 32 << 20) -> DataFrame:
    """Writes ``df`` under ``folder`` by ``shard``, each in the order of ``slot``,
    and returns the written table.

    The order depends on the rows and ``seed`` alone, so a rerun gives the same
    shards. Rows without an id, or that share one, are told apart by their other
    values; only rows that are equal throughout fall into one bucket. Fewer rows than shards leave some shards empty. Columns of ``df``
    named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    columns = df.columns
    bucket, order = free_name(columns, "bucket_"), free_name(columns, "order_")
    # rows of a bucket start from one order, whatever order the scatter delivered them in
    same = [c for c in (id_col, *[f.name for f in df.schema.fields if f.name != id_col and isinstance(f.dataType, T.AtomicType)])]
    key = F.xxhash64(F.lit(seed), *same)
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8)
             for f in df.schema.fields]
    total, n_bytes = df.agg(F.count(F.lit(1)), F.sum(sum(sizes, F.lit(0)))).first()
    buckets = max(1, -(-(n_bytes or 0) // bucket_bytes))
    place = F.pmod(key, F.lit(buckets)).cast("int")
    # one count per bucket: the rows before each bucket in the shuffled order
    counts = np.zeros(buckets, "i8")
    for b, n in df.select(place.alias("b")).groupBy("b").count().toLocalIterator():
        counts[b] = n
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])

    schema = T.StructType([*df.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None

        def shuffled():
            whole = pa.concat_batches(held)
            # Fisher-Yates, seeded by the bucket
            order = np.random.default_rng([seed & 0xFFFFFFFF, current]).permutation(whole.num_rows)
            for i in range(0, len(order), AT_ONCE):
                at = first[current] + np.arange(i, min(len(order), i + AT_ONCE))
                shard = at * shards // total
                slot = at - -(-shard * total // shards)
                part = whole.take(pa.array(order[i:i + AT_ONCE]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shard.astype("i4")), pa.array(slot)], [*columns, "shard", "slot"])

        for b in batches:
            mark, b = b.column(b.num_columns - 1).to_numpy(), b.select(columns)
            cuts = [0, *(np.flatnonzero(np.diff(mark)) + 1).tolist(), len(mark)]
            for a, z in zip(cuts, cuts[1:]):
                if a == z:
                    continue
                if current is not None and mark[a] != current:
                    yield from shuffled()
                    held = []
                current = int(mark[a])
                held.append(b.slice(a, z - a))
        if held:
            yield from shuffled()

    scattered = df.withColumn(order, key).withColumn(bucket, place)
    ready = scattered.repartitionById(min(buckets, MOST_TASKS), bucket).sortWithinPartitions(bucket, order, *same).drop(order)
    path = f"{folder}/shards"
    ready.mapInArrow(permute, schema).write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)

"""Shuffling a corpus into shards of equal row counts.

Two passes. The first scatters the records over buckets by a seeded hash; a
bucket holds what fits in memory. The second shuffles each bucket in memory
(Fisher-Yates) and deals its rows to the shards in turn, continuing where the
bucket before stopped. Any two shards differ by one row at most. The result
depends on the seed and the rows, not on the order in which they arrive, so a
repeated task gives the same shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20


def _new_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name = f"_{name}"
    return name


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows with all columns, plus ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Reading the shards by slot gives the corpus in random order. Key and text
    together scatter the rows, so null or repeated keys spread too. An input
    column named ``shard`` or ``slot`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(math.ceil(total / bucket_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    mark, bucket = _new_name(docs, "scatter"), _new_name(docs, "bucket")
    dealt = docs.withColumn(mark, F.xxhash64(F.lit(seed), F.col(key), F.col(text)))
    dealt = dealt.withColumn(bucket, F.pmod(mark, F.lit(buckets)).cast("int"))
    # One number for each bucket reaches the driver: 8 bytes for every 32 MB of text.
    sizes = np.zeros(buckets, np.int64)
    for row in dealt.groupBy(bucket).count().collect():
        sizes[row[0]] = row[1]
    before = np.concatenate(([0], np.cumsum(sizes)[:-1]))

    def shuffle(table: pa.Table) -> pa.Table:
        own = table.column(bucket)[0].as_py()
        order = np.argsort(table.column(mark).to_numpy(), kind="stable")
        np.random.default_rng([seed, own]).shuffle(order)
        place = before[own] + np.arange(len(order))
        return (table.take(pa.array(order)).drop_columns([mark, bucket])
                .append_column("shard", pa.array((place % shards).astype(np.int32)))
                .append_column("slot", pa.array(place // shards)))

    schema = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    return dealt.groupBy(bucket).applyInArrow(shuffle, schema)


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Writes a folder for each shard, its rows in slot order over one or more files."""
    shards = sharded.agg(F.max("shard")).first()[0]
    parts = max(1, (shards or 0) + 1) * files_per_shard
    (sharded.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

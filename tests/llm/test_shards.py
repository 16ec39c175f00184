"""Shards hold every row once, in even numbers, and do not depend on the input order."""

import numpy as np

from tradecast.llm.shards import shuffle_into_shards, write_shards


def rows():
    return [(i, f"text {i % 50}" if i % 7 else None, i) for i in range(997)] + [(None, "same", -1)] * 30


def test_every_row_lands_once_in_even_shards(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, bucket long")
    out = shuffle_into_shards(docs, 7, seed=3, bucket_bytes=500).toPandas()
    assert sorted(map(str, out[["text", "bucket"]].itertuples(index=False, name=None))) == sorted(
        str((t, b)) for _, t, b in rows())
    sizes = out.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(sizes) == 7 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    assert (sizes["nunique"] == sizes["count"]).all()
    order = out.sort_values(["slot", "shard"]).bucket.to_numpy()
    assert abs(np.corrcoef(np.arange(len(order)), order)[0, 1]) < 0.15
    again = shuffle_into_shards(docs.repartition(5), 7, seed=3, bucket_bytes=500).toPandas()
    place = lambda d: d[d.doc_id.notna()].set_index("doc_id")[["shard", "slot"]].sort_index()
    assert place(out).equals(place(again))


def test_files_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, slot long")
    out = shuffle_into_shards(docs, 3)
    write_shards(out, str(tmp_path / "shards"), files_per_shard=2)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows())
    assert shuffle_into_shards(docs.limit(0), 3).count() == 0

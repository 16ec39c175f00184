"""Stored intermediate tables leave no shuffle files behind, and Python gets few long rows at once."""

import pyarrow as pa
from pyspark.sql import functions as F

from tradecast.llm.tables import saved, small_batches


def test_shuffle_files_are_freed(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    before = files()
    table = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
    assert not [f for f in files() - before if f.startswith("shuffle_")]
    assert table.count() == 7


def test_python_gets_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with small_batches(spark, 1000):
        found = [r.n for r in saved(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 5000 and max(found) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual

"""File-order numbering over several files and many splits, against the files' own order."""

import os

from pyspark.sql import functions as F

from tripwright.operators.row_index import with_file_row_index


def test_numbering_restarts_per_file_and_follows_line_order(spark, scratch):
    sizes = {"a.csv": 7_000, "b.csv": 3, "c.csv": 12_000}
    for name, n in sizes.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("k,v\r\n" + "".join(f"{name},{i}\r\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
        raw = spark.read.option("header", True).csv(scratch)
        assert raw.rdd.getNumPartitions() > 3
        numbered = with_file_row_index(raw, "index")
        got = numbered.select("k", "index", F.col("v").cast("int").alias("v")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in got:
        by_file.setdefault(r["k"], []).append((r["index"], r["v"]))
    for name, n in sizes.items():
        assert sorted(by_file[name]) == [(i, i) for i in range(n)]

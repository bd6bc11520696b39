from collections import Counter

from pyspark.sql import functions as F

from tripwright.llm.skew import PARTS, frequent_keys, join_spread
from tripwright.storage import Workspace


def test_rows_of_a_frequent_key_meet_their_match_in_many_parts(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("key"), F.lit(1).alias("part"))
    table = spark.range(20_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    work = Workspace(spark, "test")
    frequent = frequent_keys(rows.where("key is not null").groupBy("key").agg(F.count("*").alias("size")), work)
    assert [r.key for r in frequent.collect()] == [7] and frequent.first().parts > PARTS // 4
    for how in ("inner", "left"):
        found = join_spread(rows, table, frequent, "id", how).select("id", "key", "part", "value")
        expected = rows.join(table, "key", how).select("id", "key", "part", "value")
        assert Counter(found.collect()) == Counter(expected.collect())


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id long, key long")
    frequent = frequent_keys(rows.groupBy("key").agg(F.count("*").alias("size")), Workspace(spark, "test"))
    assert join_spread(rows, rows.select("key"), frequent, "id").count() == 0

import zlib

from tripwright.llm.sharding import balanced_shards


def test_shards_are_contiguous_balanced_and_whole(spark, scratch):
    texts = [None if i % 7 == 0 else "é" * (i * 37 % 91) for i in range(500)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, shard int")
    df.repartition(6).write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    order = [r.doc_id for r in df.collect()]
    found = {r.id: r for r in balanced_shards(df, 8).collect()}
    assert len(found) == 500
    assert all(found[i].size == len((t or "").encode()) + 1 and found[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(texts))
    shards = [found[i].shard for i in order]
    assert shards == sorted(shards) and set(shards) == set(range(8))
    sizes = [sum(r.size for r in found.values() if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in found.values())
    for s in range(8):
        assert [found[i].slot for i in order if found[i].shard == s] == list(range(shards.count(s)))


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(r.shard for r in balanced_shards(df, 8).collect()) == [0, 4]
    assert balanced_shards(df.limit(0), 8).count() == 0

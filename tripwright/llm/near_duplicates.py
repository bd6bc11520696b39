"""Near-duplicate groups by MinHash bands, odd sketches and a check on the full shingle sets.

Each text becomes its set of word shingles.  MinHash samples of the set serve twice: hashed in
bands they name buckets in which similar texts meet, and folded into a parity bitmap (each sample
flips one bit) they give an odd sketch.  Two sketches differ in more bits the fewer samples the
texts share, so one XOR and a population count tell whether a pair of a bucket is worth the
comparison of the full sets, which alone decides about a link.

Groups may be huge, so no step lists the pairs of a bucket.  Texts with equal sets are folded into
one first.  In a few rounds, every bucket then compares its members with one leader, and linked
texts join components.  Only members that are still apart after that are compared with each other.
Rows are dealt out over several tasks where many share a set, a bucket, a leader or a component.

A null text, or one without words, has no shingles and is a group of its own.  Rows that repeat an
id and its text are one document; rows without an id are one each.  Ids only name the result: inside,
documents go by a row number that is stored with their sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.columns import content_key, free_name
from tripwright.llm.components import connected_components
from tripwright.llm.skew import frequent_keys, join_spread
from tripwright.llm.textarrays import BLANKS, find_words, mix, run_hashes, slices
from tripwright.storage import Workspace

#: A pair at similarity 0.8 shares one of 32 bands of 6 samples with probability 0.99994.
BANDS, BAND_SIZE = 32, 6
SAMPLES = BANDS * BAND_SIZE
SKETCH_WORDS = 8

#: Rounds in which buckets link their members to a leader before the rest is compared in full.
LEADER_ROUNDS = 2

_random = np.random.Generator(np.random.PCG64(7))
_FLIPS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

_SKETCH_SCHEMA = "key string, n_shingles long, set_low long, set_high long, bands array<long>, sketch array<long>"


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin."""
    words = find_words(column, BLANKS)
    runs = run_hashes(words.hashes, size)
    sets, lengths = [], np.zeros(len(column) + 1, np.int64)
    for i, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if high - low >= size:
            own = np.sort(runs[low : high - size + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        elif high > low:
            own = run_hashes(words.hashes[low:high], high - low)
        else:
            continue
        sets.append(own)
        lengths[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(lengths)


def _sketch_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            shingles, first = shingle_sets(part.column("text"), size)
            counts = np.diff(first)
            full = counts > 0
            n, starts = int(full.sum()), first[:-1][full]
            low = np.zeros(len(counts), np.uint64)
            high = low.copy()
            samples = np.empty((n, SAMPLES), np.uint32)
            if n:
                low[full] = np.add.reduceat(shingles, starts)
                high[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), starts)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(SAMPLES):
                    samples[:, i] = np.minimum.reduceat((short ^ _FLIPS[i]) * _FACTORS[i], starts)
            # The number of the band or sample goes into its hash, so equal values in two of them differ.
            banded = samples.reshape(n, BANDS, BAND_SIZE).astype(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n, 0)
            for i in range(BAND_SIZE):
                keys = mix(keys * np.uint64(31) + banded[:, :, i])
            bits = mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(64 * SKETCH_WORDS)
            parity = np.zeros((n, 64 * SKETCH_WORDS), np.uint8)
            np.bitwise_xor.at(parity, (np.arange(n)[:, None], bits.astype(np.int64)), 1)
            # A second bitmap takes every shingle, which is more exact for all but long texts.
            whole = np.zeros(n * 64 * SKETCH_WORDS, np.uint8)
            if n:
                row = np.repeat(np.arange(n, dtype=np.int64), counts[full]) * (64 * SKETCH_WORDS)
                whole = (np.bincount(row + (shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=len(whole)) & 1).astype(np.uint8)
            bitmaps = np.concatenate((parity, whole.reshape(n, 64 * SKETCH_WORDS)), axis=1)
            sketches = np.packbits(bitmaps, axis=1, bitorder="little").view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc"),
                    part.column("key"),
                    pa.array(counts),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    _lists(keys.view(np.int64), full),
                    _lists(sketches, full),
                ],
                ["doc", "key", "n_shingles", "set_low", "set_high", "bands", "sketch"],
            )


def _lists(rows: np.ndarray, full: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(full * rows.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).ravel())


def _similar_sketches(threshold: float) -> Column:
    """Whether the sketches of a and b may belong to sets as similar as ``threshold``.

    When d items are in just one of two sets folded into n bits, about n/2 (1 - exp(-2d/n)) bits
    are unequal.  Of the MinHash samples, two are in just one set for each sample that differs;
    the bound allows for 0.2 less than the threshold, over six standard deviations.  Of the
    shingles, the sizes of the sets and the threshold give the largest d; five standard
    deviations of the bits are added.  Items that fall on one bit can only make bits equal, so
    more than d unequal bits rule a pair out for certain, which is the sharper bound for short texts.
    """
    n = 64 * SKETCH_WORDS

    def unequal(first: int) -> Column:
        words = range(first, first + SKETCH_WORDS)
        return sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in words), F.lit(0))

    samples = 2 * SAMPLES * (1 - (threshold - 0.2))
    apart = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold))
    spread = F.sqrt(n / 4 * (1 - F.exp(-4 * apart / n)) - apart * F.exp(-4 * apart / n))
    likely = n / 2 * (1 - F.exp(-2 * apart / n)) + 5 * spread + 2
    return (unequal(0) <= int(n / 2 * (1 - np.exp(-2 * samples / n))) + 1) & (unequal(SKETCH_WORDS) <= F.least(likely, apart + 1e-6))


def _verify_batches(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(len(batch), bool)
        at = 0
        for part in slices(batch, "text_a"):
            sets_a, first_a = shingle_sets(part.column("text_a"), size)
            for i in range(len(part)):
                a = sets_a[first_a[i] : first_a[i + 1]]
                b, _ = shingle_sets(part.column("text_b").slice(i, 1), size)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked[at + i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            at += len(part)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _frequent(rows: DataFrame, key: str, work: Workspace) -> DataFrame:
    return frequent_keys(rows.groupBy(key).agg(F.count("*").alias("size")), work, rows)


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int, work: Workspace, name: str) -> DataFrame:
    """The candidate pairs ``(a, b)`` whose full shingle sets are similar enough."""
    pairs = work.store(pairs, f"{name}-similar")
    with_a = join_spread(pairs, texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), _frequent(pairs, "a", work), "b")
    with_both = join_spread(with_a, texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), _frequent(pairs, "b", work), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(lambda batches: _verify_batches(batches, size, percent), "a long, b long")


def _side(sketch: DataFrame, end: str) -> DataFrame:
    return sketch.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))


def _with_links(labels: DataFrame | None, links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Components after more links; ``labels`` holds those found before."""
    links = work.store(links, f"{name}-new")
    if labels is not None:
        if links.isEmpty():
            return labels
        links = links.unionByName(labels.select(F.col("component").alias("a"), F.col("id").alias("b")))
    return connected_components(links, work, name)


def _group_rows(df: DataFrame, id_column: str, text_column: str, shingle_words: int, percent: int) -> DataFrame:
    """One row per row of ``df``: ``(id, doc, key, n_shingles, first, component_id, kept)``.

    ``id`` numbers the rows, ``doc`` is the document's id and ``key`` its content key; rows with equal shingle sets share ``first``.
    """
    work = Workspace(df.sparkSession, "near-duplicates")
    texts = df.select(F.col(id_column).alias("doc"), _key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    sketched = texts.mapInArrow(lambda batches: _sketch_batches(batches, shingle_words), f"doc {df.schema[id_column].dataType.simpleString()}, {_SKETCH_SCHEMA}")
    sketched = work.store(sketched.withColumn("id", F.monotonically_increasing_id()), "sketches")
    # Texts without shingles are equal only if they repeat an id.
    empty = F.col("n_shingles") == 0
    sketched = sketched.withColumns({
        "set_low": F.when(empty, F.coalesce(F.when(F.col("doc").isNotNull(), F.xxhash64("doc")), "id")).otherwise(F.col("set_low")),
        "set_high": F.when(empty, F.col("doc").isNull().cast("long")).otherwise(F.col("set_high")),
    })

    # Equal sets: the first row stands for all, and the smallest id names them.
    equal = ["n_shingles", "set_low", "set_high"]
    best = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "id")).alias("best")
    classes = work.store(sketched.groupBy(equal).agg(F.min("id").alias("first"), best, F.count("*").alias("size")), "classes")
    frequent = frequent_keys(classes.select(*equal, "size"), work)
    members = join_spread(sketched.select("id", "doc", "key", *equal), classes.select(*equal, "first"), frequent, "id")
    members = work.store(members.drop("set_low", "set_high"), "members")
    distinct = sketched.join(classes.where("n_shingles > 0").select(F.col("first").alias("id")), "id", "left_semi")
    distinct = work.store(distinct.select("id", "key", "n_shingles", "bands", "sketch"), "distinct")

    buckets = distinct.select("id", F.explode("bands").alias("bucket"))
    sizes = work.store(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    shared = work.store(join_spread(buckets, sizes, frequent_keys(sizes, work), "id"), "buckets")
    wanted = distinct.select("id", "key").join(shared.select("id").distinct(), "id", "left_semi")
    texts = work.store(texts.select("key", "text").join(wanted, "key").select("id", "text").dropDuplicates(["id"]), "texts")
    sketch = distinct.select("id", F.col("n_shingles").alias("n"), "sketch")
    similar = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & _similar_sketches(percent / 100)

    # The first leader is the member with the most company in all its buckets: edited copies of a
    # text are often too far from each other, but not from the text itself, which meets them all.
    company = shared.groupBy("id").agg(F.sum("size").alias("order"))
    rest = work.store(shared.join(company, "id").select("bucket", "id", F.col("id").alias("component"), "order"), "rest-0")
    labels = None
    for step in range(1, LEADER_ROUNDS + 1):
        leader = F.max_by(F.struct("id", "component"), F.struct("order", "id")).alias("leader")
        leaders = work.store(rest.groupBy("bucket").agg(leader, F.count("*").alias("size")), f"leaders-{step}")
        pairs = join_spread(rest, leaders.drop("size"), frequent_keys(leaders.drop("leader"), work), "id").where("component <> leader.component")
        pairs = work.store(pairs.select(F.col("leader.id").alias("a"), F.col("id").alias("b")).distinct(), f"pairs-{step}")
        pairs = join_spread(pairs, _side(sketch, "a"), _frequent(pairs, "a", work), "b").join(_side(sketch, "b"), "b")
        links = _links(pairs.where(similar).select("a", "b"), texts, shingle_words, percent, work, f"round-{step}")
        labels = _with_links(labels, links, work, f"round-{step}")
        placed = rest.drop("component").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        mixed = work.store(mixed.where("low < high").select("bucket", "size"), f"mixed-{step}")
        # Later leaders are picked anew for every bucket, so a member meets many of them.
        later = join_spread(placed, mixed.select("bucket"), frequent_keys(mixed, work), "id")
        rest = work.store(later.select("bucket", "id", "component", F.xxhash64("bucket", "id", F.lit(step)).alias("order")), f"rest-{step}")
        work.drop(f"rest-{step - 1}", f"leaders-{step}", f"pairs-{step}", f"mixed-{step}")

    # Whatever is still apart in a bucket is compared exhaustively, so no link is lost.
    rest = rest.join(sketch, "id").select("bucket", "id", "component", "n", "sketch")
    left = rest.select("bucket", *(F.col(c).alias(f"{c}_a") for c in rest.columns[1:]))
    right = rest.select("bucket", *(F.col(c).alias(f"{c}_b") for c in rest.columns[1:]))
    pairs = left.join(right, (left["bucket"] == right["bucket"]) & (F.col("component_a") < F.col("component_b")) & similar)
    pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    labels = _with_links(labels, _links(pairs, texts, shingle_words, percent, work, "all"), work, "all")
    work.drop("sketches", "distinct", "buckets", "sizes", "texts", f"rest-{LEADER_ROUNDS}")

    linked = classes.select("first", "best").join(labels.withColumnRenamed("id", "first"), "first")
    components = work.store(linked.groupBy("component").agg(F.min("best").alias("of_all"), F.count("*").alias("size")), "components")
    linked = join_spread(linked, components.drop("size"), frequent_keys(components.drop("of_all"), work), "first").select("first", "of_all")
    named = classes.select("first", "best").join(linked, "first", "left").select("first", F.coalesce("of_all", "best").alias("best"))
    groups = join_spread(members, named, frequent_keys(classes.select("first", "size"), work), "id")
    return groups.select("id", "doc", "key", "n_shingles", "first", F.col("best.doc").alias("component_id"), (F.col("id") == F.col("best.id")).alias("kept"))


def _key(id_column: str, text_column: str) -> Column:
    return content_key(F.col(text_column), F.col(id_column))


def near_duplicate_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``(id, n_shingles, component_id, kept)``.

    Texts are linked when their sets of ``shingle_words``-word shingles share at least ``percent``
    per cent of their union; ``component_id`` is the smallest id reachable over links, null if no
    document there has one.  One document of each group is kept: that with this id.
    """
    rows = _group_rows(df, id_column, text_column, shingle_words, percent)
    document = [F.col("doc").alias("id"), "n_shingles", "first", "component_id", F.when(F.col("doc").isNull(), F.col("id")).alias("row")]
    return rows.groupBy(*document).agg(F.max("kept").alias("kept")).select("id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``df`` for each group of near duplicates: that with the smallest id."""
    work = Workspace(df.sparkSession, "near-duplicates")
    rows = _group_rows(df, id_column, text_column, shingle_words, percent)
    key = free_name(df, "_key")
    keys = rows.groupBy(F.col("key").alias(key)).agg(F.max("kept").alias("any"), F.min("kept").alias("all")).where("not all")
    keys = work.store(keys.select(key, "any"), "dropped")
    keyed = df.withColumn(key, _key(id_column, text_column))
    kept = keyed.join(keys, key, "left_anti")
    repeated = keys.where("any").select(key)  # rows of one id and text, of which the first in the order of all columns stays
    if not repeated.isEmpty():
        row = F.struct(*(F.col(f"`{c}`") for c in df.columns))
        first = keyed.join(repeated, key, "left_semi").groupBy(key).agg(F.min_by(row, F.to_json(row)).alias("row"))
        kept = kept.select(*df.columns).unionByName(first.select("row.*"))
    return kept.select(*df.columns)

"""Text statistics, and documents whose statistics lie far from those of their kind.

Each document has a few statistics, transformed so that ordinary texts spread evenly.  For every
language and source, the minimum covariance determinant gives the centre and spread of the most
compact half of documents, so bad documents cannot shift what counts as normal.  It is
found by concentration steps: take the documents nearest to the present centre, compute their mean
and covariance, and repeat.  The steps start from the medians and from both quartiles, and the core
with the smallest determinant counts.  A document too far out by Mahalanobis distance is rejected.  Everything is column expressions and aggregates that combine partial results, so one
source may hold any share of the rows.

A null text has no words.  Null languages and sources form groups of their own.  Groups below
``MIN_GROUP`` documents are too small to estimate: their documents are judged by the core of their
language, and those of small languages by that of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.columns import content_key, free_name, let
from tripwright.storage import Workspace

BLANKS = r"[\x20\x09-\x0D]+"

#: Part of a group that counts as its core, and the number of concentration steps.
CORE_SHARE = 0.5
STEPS = 4
#: Quantiles of the statistics at which the search for a core starts.
STARTS = (0.5, 0.25, 0.75)
MIN_GROUP = 50

#: Squared distance beyond which a document is rejected: chance puts one normal document in about
#: 10,000,000 there, for four statistics.
MAX_DISTANCE = 38.0
#: Median of the squared distance of normal documents, for four statistics.
MEDIAN_DISTANCE = 3.357

#: Least spread of each statistic: smaller departures are never odd, also in very uniform groups.
FEATURES = {"f0": 0.15, "f1": 0.045, "f2": 0.12, "f3": 0.12}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once, the first time included."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; back in text order, each adds what its predecessor left.
        places = let(
            F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda s: F.array_sort(F.transform(_neighbours(s), lambda x: x["i"])),
        )
        return let(places, lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > 3, counted).otherwise(0)


def _neighbours(ordered: Column) -> Column:
    def repeated(x: Column, k: Column) -> Column:
        earlier = F.when(k > 0, F.get(ordered, k - 1)["h"])
        return F.coalesce(earlier == x["h"], F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False))

    return F.filter(ordered, repeated)


def text_statistics(text: Column) -> Column:
    """``struct(n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)`` of a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    joined = F.translate(text, " \t\n\x0b\x0c\r", "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    lines = let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return F.struct(
        let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
        let(joined, lambda j: F.struct(F.length(j).alias("n"), (F.length(j) - F.length(F.translate(j, "#*$%&|<>", ""))).alias("symbols"))).alias("chars"),
        lines.alias("lines"),
    )


def document_statistics(df: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The statistics of each text as columns beside those named in ``keep``."""
    counted = df.select(*keep, F.explode(F.array(text_statistics(F.col(text_column)))).alias("s"))
    return counted.select(
        *keep,
        F.col("s.words.n").cast("long").alias("n_words"),
        F.col("s.chars.n").cast("long").alias("word_chars"),
        F.col("s.chars.symbols").cast("long").alias("n_symbols"),
        F.col("s.lines.repeated").cast("long").alias("n_dup_lines"),
        F.col("s.words.repeated").cast("long").alias("n_repeat_words"),
        F.col("s.lines.all").cast("long").alias("n_lines"),
    )


def _features(df: DataFrame) -> DataFrame:

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return df.withColumns(
        {
            "f0": F.log(F.greatest(share("word_chars", "n_words"), F.lit(0.1))),
            "f1": F.sqrt(share("n_symbols", "word_chars")),
            "f2": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),  # one line twice says little in a short text
            "f3": F.sqrt(share("n_repeat_words", "n_words")),
        }
    )


def _with_factor(groups: DataFrame, scale: Column | float = 1.0) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of each group's scaled covariance ``c_j_i``, kept off zero."""
    for i, name in enumerate(FEATURES):
        for j in range(i + 1):
            value = F.col(f"c_{j}_{i}") * scale + (FEATURES[name] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    return groups


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre ``m_i``, solved from the factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for k, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{k}") * z
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _moments(core: DataFrame, kind: list[str]) -> DataFrame:
    """Mean and covariance of each group's rows."""
    names = list(FEATURES)
    means = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)]
    pairs = [F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
    return core.groupBy(kind).agg(*means, *pairs)


def _join_kind(df: DataFrame, groups: DataFrame, kind: list[str]) -> DataFrame:
    renamed = groups.select(*(F.col(k).alias(f"_{k}") for k in kind), *(c for c in groups.columns if c not in kind))
    same = F.lit(True)
    for k in kind:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return df.join(renamed, same, "left").drop(*(f"_{k}" for k in kind))


def _with_levels(rows: DataFrame, kind: list[str], work: Workspace) -> DataFrame:
    """Add the ``level`` that judges each row, and the levels that it ``feeds``.

    Level 0 is the row's group by all columns of ``kind``.  Each further level leaves out the last
    column of the one before, up to the whole table.  The first of enough rows judges, and only
    levels that judge any row are fed.
    """
    levels = [kind[: len(kind) - i] for i in range(len(kind) + 1)]
    groups = rows.groupBy(kind).agg(F.count("*").alias("n_0"))
    for i, columns in enumerate(levels[1:], 1):
        groups = _join_kind(groups, groups.groupBy(columns).agg(F.sum("n_0").alias(f"n_{i}")), columns)
    level = F.lit(len(kind))
    for i in reversed(range(len(kind))):
        level = F.when(F.col(f"n_{i}") >= MIN_GROUP, i).otherwise(level)
    sized = groups = work.store(groups.select(*kind, level.alias("level")), "levels")
    for i, columns in enumerate(levels):
        groups = _join_kind(groups, sized.groupBy(columns).agg(F.max(F.col("level") == i).alias(f"feeds_{i}")), columns)
    feeds = F.array_compact(F.array(*(F.when(F.col(f"feeds_{i}"), i) for i in range(len(levels)))))
    return _join_kind(rows, work.store(groups.select(*kind, "level", feeds.alias("feeds")), "feeds"), kind)


def _at_level(rows: DataFrame, kind: list[str]) -> DataFrame:
    """Clear the columns of ``kind`` that the row's ``level`` leaves out."""
    return rows.withColumns({k: F.when(F.col("level") < len(kind) - i, F.col(k)) for i, k in enumerate(kind)})


def robust_distances(statistics: DataFrame, kind: list[str], work: Workspace) -> DataFrame:
    """Add ``distance``, squared, from the core of each row's group, or of a wider one if that is too small."""
    names = list(FEATURES)
    judged = work.store(_with_levels(_features(statistics), kind, work), "features")
    rows = _at_level(judged.select(*kind, *names, F.explode("feeds").alias("level")), kind)
    judged = _at_level(judged.drop("feeds"), kind)
    kind = ["level", *kind]
    started = [*kind, "start"]
    quantiles = [F.percentile_approx(name, F.lit(list(STARTS)), F.lit(1000)).alias(name) for name in names]
    groups = rows.groupBy(kind).agg(*quantiles).withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))))
    groups = groups.select(*kind, "start", *(F.get(name, "start").alias(f"m_{i}") for i, name in enumerate(names)))
    spread = {f"c_{i}_{j}": F.lit(0.01 if i == j else 0.0) for i in range(len(names)) for j in range(i, len(names))}
    groups = work.store(_with_factor(groups.withColumns(spread)), "core-0")

    def reach(share: float, by: list[str]) -> DataFrame:
        """The distance within which each group has this share of its rows."""
        placed = _join_kind(rows, groups, kind).withColumn("distance", _distance())
        return placed.groupBy(by).agg(F.percentile_approx("distance", F.lit(share), F.lit(1000)).alias("reach"))

    for step in range(1, STEPS + 1):
        near = _join_kind(groups, work.store(reach(CORE_SHARE, started), f"reach-{step}"), started)
        core = _join_kind(rows, near, kind).where(_distance() <= F.col("reach"))
        groups = work.store(_with_factor(_moments(core, started)), f"core-{step}")
    determinant = sum((F.log(f"l_{i}_{i}") for i in range(len(names))), F.lit(0.0))
    found = [c for c in groups.columns if c not in started]
    groups = groups.groupBy(kind).agg(F.min_by(F.struct(*found), F.struct(determinant, "start")).alias("core")).select(*kind, "core.*")
    groups = work.store(groups, "smallest")
    # A core is narrower than its group: scale it so that the median distance is that of normal data.
    middle = work.store(reach(0.5, kind), "middle")
    wider = F.greatest(F.col("reach") / MEDIAN_DISTANCE, F.lit(1.0))
    groups = work.store(_with_factor(_join_kind(groups, middle, kind), wider), "groups")
    return _join_kind(judged, groups, kind).withColumn("distance", _distance())


def judge_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", kind: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: its id, statistics, ``base_failed``, ``distance`` and ``kept``.

    The base rules fail texts of fewer than 50 words and those whose repeated three-word windows
    cover more than half of their words.  ``kept`` is false for those and for outliers.
    """
    work = Workspace(df.sparkSession, "quality")
    named = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *(F.col(c).alias(f"kind_{i}") for i, c in enumerate(kind)))
    kinds = [f"kind_{i}" for i in range(len(kind))]
    statistics = work.store(document_statistics(named, ["id", *kinds]), "statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = statistics.withColumn("base_failed", failed)
    # Texts that fail the base rules would only blur what is normal.
    judged = robust_distances(statistics.where("not base_failed"), kinds, work)
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = judged.select(*columns, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    return passed.unionByName(statistics.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def drop_low_quality(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", kind: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``df`` without rejected documents."""
    key = free_name(df, "_key")
    keyed = df.withColumn(key, content_key(F.col(text_column), F.col(id_column), *(F.col(c) for c in kind)))
    rejected = judge_documents(keyed, key, text_column, kind).where("not kept").select(F.col("id").alias(key))
    return keyed.join(rejected, key, "left_anti").select(*df.columns)

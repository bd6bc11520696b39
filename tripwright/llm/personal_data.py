"""Find and mask personal data by weak supervision.

Regular expressions propose spans: by their form, by listed surnames and key prefixes, and by cues
such as "name:" before them.  Labelers then vote on each: one by the span's shape, one by
gazetteers of known prefixes and endings, one by the words before it; each may abstain.
Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is
and how likely each pattern marks personal data.  These soft labels train the final classifier of
spans, which decides by kind, length, digits and context.  Spans of the base kinds pass checks of
their own (value ranges, check digits) and always stay; the classifier decides about the others.

All of it is column expressions and aggregates; what reaches the driver are sums over labelers and
feature values, as many at any input size.  A null text is an empty one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.columns import before_each, blocks, content_key, free_name, let
from tripwright.storage import Workspace

#: Base kinds in the order in which spans with equal starts are listed.  Possessive quantifiers and
#: the conditions before a match keep the search linear on long runs of the same characters.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_SURNAMES = "Smith|Jones|Brown|Miller|Davis|Garcia|Martin|Weber|Schmidt|Dubois|Bernard"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof)\b\.?\x20"
#: A capitalised word, also with hyphens or apostrophes, or an initial.
_NAME = r"\p{Lu}(?:\.|\p{L}++(?:['\u2019-]\p{L}++)*+)"

#: Further candidates: long keys of letters and digits, social security numbers, titled names; then
#: what has a listed prefix or surname, or follows a cue.  Only names have no digits.
OTHER_PATTERNS = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"
    r"|(?<![A-Za-z0-9_-])(?:(?:sk|pk|ghp|gho|xox[bp])[_-]|AKIA)(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
    r"|(?<=[\x20:=\x22'])(?<=\b(?i:password|passwd|secret|token|key)\x20?[:=]\x20?[\x22']?)(?=[^\s0-9\x22',;<>]*+[0-9])[^\s\x22',;<>]{6,}+",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "name": rf"\b(?:{_TITLE})++{_NAME}(?:\x20{_NAME})*+"
    rf"|(?<=[\x20:=])(?<=\b(?i:name)\x20?[:=]\x20?){_NAME}(?:\x20{_NAME})*+"
    rf"|(?<![\p{{L}}'-])(?:(?!(?:Dear|The|And|But|For|With|From)\b){_NAME}\x20){{0,2}}(?:{_SURNAMES})(?![\p{{L}}0-9])",
}

_CONTEXT = 30
_SPAN = "struct<kind: string, start: int, end: int, value: string, before: string>"
_BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: What each labeler accepts and refuses by kind; it abstains if neither pattern is found.
SHAPES = {
    "email": (r"\.[A-Za-z]{2,}$", r"\.[0-9-]+$"),
    "ip": (r"^[1-9]", r"^0"),
    "card": (r"^[3-6]", r"^[0127-9]"),
    "phone": (r"[() ]", r"\.{2,}|-{2,}"),
    "secret": (r"^[0-9a-f]{32,}$|^[A-Za-z0-9]{24,}$", r"^[A-Za-z-]+[0-9]{1,4}$"),
    "ssn": (r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^(?:000|666|9)"),
    "name": (r"\p{Ll}$", r"\p{Lu}$"),
}
GAZETTEERS = {
    "email": (r"@(?:g?mail|outlook|yahoo|icloud|proton)|\.(?:com|org|net|edu|de|fr|es)$", r"\.(?:png|jpg|js|py|html)$"),
    "ip": (r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.", r"^(?:0|127|22[4-9]|2[345][0-9])\."),
    "card": (r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", r"^(?:97[89])"),
    "phone": (r"^\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^\+0"),
    "secret": (r"^(?:sk|pk|ghp|gho|AKIA|xox[bp])[_-]?", r"^(?:sha|md5|uuid|isbn|img|http)"),
    "ssn": (r"^(?:[0-6][0-9]{2}|7[0-6][0-9])-", r"^078-05-1120$"),
    "name": (rf"\b(?:{_SURNAMES})$|^{_TITLE}(?!.*\b(?:Who|Strange|Pepper)$)", r"\b(?:Who|Strange|Pepper)$"),
}
CUES = (
    r"(?i)(?:e-?mail|contact|phone|call|tel|mobile|card|visa|address|token|secret|password|passwd|key|ssn|security|account|name|dear)\W{0,3}(?:\w+\W+)?$",
    r"(?i)(?:version|commit|revision|checksum|digest|isbn|figure|page|build|hash)\W{0,3}$",
)
VOTES = ("shape", "gazetteer", "context")


def _matches(text: Column, kind: Column, pattern: str) -> Column:
    """All matches with their places.  A split by the same pattern gives what lies between them."""

    def placed(values: Column, gaps: Column) -> Column:
        lengths = F.transform(values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))
        return let(before_each(lengths, lambda a, b: a + b), lambda starts: F.transform(values, lambda value, i: span(value, F.get(gaps, i), F.get(starts, i))))

    def span(value: Column, gap: Column, before: Column) -> Column:
        start = before + F.length(gap)
        end = start + F.length(value)
        return F.struct(kind_of(value).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"), F.right(gap, F.lit(_CONTEXT)).alias("before"))

    def kind_of(value: Column) -> Column:
        return kind if kind is not None else F.when(value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "ssn").when(value.rlike("[0-9]"), "secret").otherwise("name")

    none = F.array().cast(f"array<{_SPAN}>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda values: F.when(F.size(values) == 0, none).otherwise(let(F.split(text, pattern, -1), lambda gaps: placed(values, gaps))),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def doubled(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _base_spans(text: Column) -> Column:
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$"),
        "card": lambda s: let(_digits(s["value"]), lambda d: F.when(F.length(d).between(14, 19), _passes_luhn(d)).otherwise(False)),
        "phone": lambda s: F.length(_digits(s["value"])).between(10, 15),
    }
    needed = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    found = [F.filter(_matches(text, F.lit(kind), BASE_PATTERNS[kind]), checks[kind]) for kind in BASE_PATTERNS]
    none = F.array().cast(f"array<{_SPAN}>")
    return F.concat(*(F.when(text.contains(needed[kind]), spans).otherwise(none) for kind, spans in zip(BASE_PATTERNS, found, strict=True)))


def _vote(value: Column, patterns: tuple[str, str]) -> Column:
    return F.when(value.rlike(patterns[0]), 1).when(value.rlike(patterns[1]), 0)


def _by_kind(tables: dict[str, tuple[str, str]]) -> Column:
    vote = F.when(F.lit(False), 0)
    for kind, patterns in tables.items():
        vote = vote.when(F.col("kind") == kind, _vote(F.col("value"), patterns))
    return vote


def _log_odds(part: float, whole: float) -> float:
    return math.log((part + 1) / (whole - part + 1))


def _estimate_truth(patterns: DataFrame) -> Column:
    """Probability that a pattern of votes marks personal data, by expectation-maximisation."""
    hit = dict.fromkeys(VOTES, 0.8)  # share of true spans that a labeler accepts, when it votes
    false = dict.fromkeys(VOTES, 0.3)
    prior = 0.5
    for _ in range(10):
        odds = F.lit(math.log(prior / (1 - prior)))
        for v in VOTES:
            odds = odds + F.when(F.col(v) == 1, math.log(hit[v] / false[v])).when(F.col(v) == 0, math.log((1 - hit[v]) / (1 - false[v]))).otherwise(0.0)
        truth = 1 / (1 + F.exp(-odds))
        sums = [F.sum("n").alias("n"), F.sum(F.col("n") * truth).alias("true")]
        for v in VOTES:
            voted = F.when(F.col(v).isNotNull(), F.col("n")).otherwise(0)
            sums += [F.sum(voted).alias(f"{v}_n"), F.sum(voted * truth).alias(f"{v}_true")]
            sums += [F.sum(voted * F.col(v)).alias(f"{v}_yes"), F.sum(voted * F.col(v) * truth).alias(f"{v}_true_yes")]
        row = patterns.agg(*sums).first()
        if not row.n:
            break
        prior = min(0.95, max(0.05, row.true / row.n))
        for v in VOTES:
            n, true, yes, true_yes = (row[f"{v}_{part}"] or 0.0 for part in ("n", "true", "yes", "true_yes"))
            # A labeler is held to be better than chance, which fixes what the two classes mean.
            hit[v] = min(0.99, max(0.55, (true_yes + 8) / (true + 10)))
            false[v] = min(0.5, max(0.01, (yes - true_yes + 3) / (n - true + 10)))
    return truth


def _train_classifier(candidates: DataFrame, work: Workspace) -> Column:
    """Log-odds that a candidate is personal data, from its features and the votes' soft labels."""
    features = ("kind", "length", "digits", "context")
    counted = candidates.groupBy(*dict.fromkeys([*features, *VOTES])).agg(F.count("*").alias("n"))
    patterns = work.store(counted, "vote-patterns")
    labelled = patterns.withColumn("truth", _estimate_truth(patterns) * F.col("n"))
    total = labelled.agg(F.sum("n"), F.sum("truth")).first()
    base = _log_odds(total[1] or 0.0, total[0] or 0.0)
    odds = F.lit(base)
    for feature in features:
        sums = labelled.groupBy(F.coalesce(F.col(feature).cast("string"), F.lit("")).alias("value")).agg(F.sum("n").alias("n"), F.sum("truth").alias("true"))
        value = F.coalesce(F.col(feature).cast("string"), F.lit(""))
        gain = F.when(F.lit(False), 0.0)
        for row in sums.collect():
            gain = gain.when(value == row.value, _log_odds(row.true, row.n) - base)
        odds = odds + gain.otherwise(0.0)
    return odds


def find_personal_data(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``(id, base, spans)``.

    Both are arrays of ``(start, rank, kind, end)`` in order, with places in characters and an
    exclusive end; ``base`` has the base kinds' spans and ``spans`` also those that were added.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    work = Workspace(df.sparkSession, "personal-data")
    texts = df.select(F.col(id_column).alias("id"), text.alias("text"))
    other = "|".join(OTHER_PATTERNS.values())
    found = texts.select("id", _base_spans(F.col("text")).alias("base"), _matches(F.col("text"), None, other).alias("other"))
    found = work.store(found.withColumn("row", F.monotonically_increasing_id()), "found")

    both = found.select("row", F.inline(F.concat("base", "other")))
    digits = F.length(_digits(F.col("value"))) / F.length("value")
    candidates = both.select(
        "row", "kind", "start", "end",
        _by_kind(SHAPES).alias("shape"),
        _by_kind(GAZETTEERS).alias("gazetteer"),
        _vote(F.col("before"), CUES).alias("context"),
        F.least(F.length("value") / 8, F.lit(6)).cast("int").alias("length"),
        (digits * 4).cast("int").alias("digits"),
    )
    odds = _train_classifier(candidates, work)
    ranks = {kind: i for i, kind in enumerate([*BASE_PATTERNS, *OTHER_PATTERNS])}

    def listed(s: Column) -> Column:
        rank = F.lit(len(ranks))
        for kind, i in ranks.items():
            rank = F.when(s["kind"] == kind, i).otherwise(rank)
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))

    chosen = candidates.where(F.col("kind").isin(*OTHER_PATTERNS) & (odds > 0))
    added = chosen.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    apart = F.filter("added", lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")
    base = F.transform("base", listed)
    joined = found.select("id", "row", "base").join(added, "row", "left")
    return joined.select("id", F.array_sort(base).alias("base"), F.array_sort(F.concat(base, F.coalesce(F.transform(apart, listed), none))).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first names the place."""

    def masked(places: Column) -> Column:
        # Each run of spans cuts its own part out of the text, and the pieces out of that.
        def part(run: Column, _: Column) -> Column:
            start, end = F.get(run, F.lit(0))["at"], F.array_max(F.transform(run, lambda s: F.greatest(s["at"], s["end"])))
            return let(F.substring(text, start + 1, end - start), lambda cut: F.array_join(F.transform(run, lambda s: piece(s, cut, start)), ""))

        def piece(s: Column, cut: Column, start: Column) -> Column:
            label = F.when(s["start"] >= s["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
            return F.concat(F.substring(cut, s["at"] - start + 1, F.greatest(s["start"] - s["at"], F.lit(0))), label)

        last = F.coalesce(F.array_max(F.transform(places, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(blocks(places, part), ""), F.substring(text, last + 1, F.length(text)))

    covered = before_each(F.transform(spans, lambda s: s["end"]), F.greatest)
    return let(let(covered, lambda c: F.transform(spans, lambda s, i: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.get(c, i).alias("at")))), masked)


def mask_personal_data(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``df``, row by row, with personal data masked in its texts; other texts stay as they are."""
    key, found_spans = free_name(df, "_key"), free_name(df, "_spans")
    keyed = df.withColumn(key, content_key(F.col(text_column), F.col(id_column)))
    found = find_personal_data(keyed, key, text_column).where("size(spans) > 0").select(F.col("id").alias(key), F.col("spans").alias(found_spans))
    found = found.dropDuplicates([key])  # rows that repeat an id and its text have the same spans
    masked = F.when(F.col(found_spans).isNotNull(), mask(F.col(text_column), F.col(found_spans))).otherwise(F.col(text_column))
    return keyed.join(found, key, "left").withColumn(text_column, masked).select(*df.columns)

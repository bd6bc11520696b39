import random
import re

import numpy as np

from tripwright.llm import quality
from tripwright.storage import Workspace


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    joined = "".join(words)
    return len(words), len(joined), len(re.findall(r"[#*$%&|<>]", joined)), len(lines) - len(set(lines)), len(covered), len(lines)


def test_statistics_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x x x", "é#  ñ$\x0b|\r\n\n é#  ñ$\x0b|\r", "\x00 <a> 😀\n<a>", "\n\na\n\na\n"]
    texts += ["".join(rng.choice(["a", "b", "é", "c#", "\n", "  ", " ", " "]) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = quality.document_statistics(df, ["id"]).collect()
    for row in found:
        assert tuple(row)[1:] == expected(texts[row.id]), repr(texts[row.id])
    assert len(found) == len(texts)


def test_outliers_of_a_hot_source_are_rejected(spark):
    """Made-up prose in one large source; a tenth of it has a symbol after every word."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
        odd = i % 10 == 0
        rows.append((i, " ".join(w + "***" * odd for w in words), "en" if i % 2 else None, "web", i))
    rows += [(600, "too short", "en", "web", 1), (601, None, None, None, 1), (602, "a b c " * 40, "en", "web", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    found = {r.id: r for r in quality.judge_documents(df).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r.kept} == {*range(0, 600, 10), 600, 601, 602}
    assert {i for i, r in found.items() if r.base_failed} == {600, 601, 602}
    kept = quality.drop_low_quality(df)
    assert kept.columns == df.columns and kept.count() == 540


def made_up_documents(rng, first, count, odd, lang, source):
    """Made-up prose; the first ``odd`` documents have symbols after every word."""
    for i in range(count):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
        yield first + i, " ".join(w + "***" * (i < odd) for w in words), lang, source


def test_outliers_are_rejected_while_they_are_the_minority(spark):
    rows = [*made_up_documents(random.Random(3), 0, 600, 270, "en", "web")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.drop_low_quality(df).collect()} == {*range(270, 600)}


def test_small_groups_are_judged_by_wider_ones(spark):
    """A small source of a large language, one without a language, and a small language."""
    rng = random.Random(4)
    rows = [*made_up_documents(rng, 0, 200, 0, "en", "web"), *made_up_documents(rng, 200, 20, 12, "en", "blog")]
    rows += [*made_up_documents(rng, 220, 5, 1, None, "web"), *made_up_documents(rng, 225, 9, 3, "fr", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = quality.judge_documents(df).collect()
    assert len(found) == len(rows) and all(r.distance is not None for r in found)
    assert {r.id for r in found if not r.kept} == {*range(200, 212), 220, 225, 226, 227}


def test_rejected_documents_without_an_id_are_dropped(spark):
    rows = [(None, text, lang, source) for _, text, lang, source in made_up_documents(random.Random(5), 0, 60, 6, "en", None)]
    df = spark.createDataFrame([*rows, (None, "too short", "en", None)], "doc_id long, text string, lang string, source string")
    kept = [r.text for r in quality.drop_low_quality(df).collect()]
    assert sorted(kept) == sorted(text for _, text, *_ in rows[6:])


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge_documents(df).count() == 0


def expected_distances(x):
    """Squared distances from the core with the smallest determinant, with NumPy."""
    floor = np.diag(np.array(list(quality.FEATURES.values())) ** 2)
    half = -(-len(x) // 2)

    def squared(centre, spread):
        return np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread + floor), x - centre)

    cores = []
    for start in quality.STARTS:
        centre, spread = np.sort(x, axis=0)[int(np.ceil(start * len(x))) - 1], np.eye(4) * 0.01
        for _ in range(quality.STEPS):
            distance = squared(centre, spread)
            core = x[distance <= np.sort(distance)[half - 1]]
            centre, spread = core.mean(axis=0), np.cov(core.T, bias=True)
        cores.append((np.linalg.det(spread + floor), centre, spread))
    _, centre, spread = min(cores, key=lambda core: core[0])
    middle = np.sort(squared(centre, spread))[half - 1]
    return squared(centre, spread * max(middle / quality.MEDIAN_DISTANCE, 1)), {round(core[0], 12) for core in cores}


def test_distances_equal_numpy(spark):
    """Made-up statistics in two clusters of unlike spread, so that the starts end in different cores."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(101):
        words, far = int(rng.integers(100, 900)), i % 2
        shares = rng.uniform(0, 0.9, 3) if far else rng.uniform(0, 0.05, 3)
        counts = [int(words * (rng.uniform(8, 20) if far else rng.uniform(4, 5))), *(int(share * words) for share in shares)]
        rows.append((i, "en", words, *counts, words))
    statistics = spark.createDataFrame(rows, "id int, kind string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    _, _, words, chars, symbols, lines, repeated, all_lines = (np.array(column) for column in zip(*rows, strict=True))
    x = np.stack([np.log(chars / words), np.sqrt(symbols / chars), np.sqrt(lines / (all_lines + 5)), np.sqrt(repeated / words)], axis=1)
    expected, determinants = expected_distances(x)
    assert len(determinants) > 1
    found = quality.robust_distances(statistics, ["kind"], Workspace(spark, "test")).orderBy("id").collect()
    np.testing.assert_allclose([r.distance for r in found], expected, rtol=1e-6)

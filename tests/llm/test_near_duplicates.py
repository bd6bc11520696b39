import random
import re

from tripwright.llm import near_duplicates
from tripwright.llm.components import connected_components
from tripwright.storage import Workspace


def expected_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(i, len(sets[i]), root(i), root(i) == i) for i in texts}


def made_up_texts():
    """Random words with copies, chains of ever more edited copies, and a passage that many share."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    texts = {0: None, 1: "", 2: " \n", 3: "Two words", 4: "two WORDS", 5: "two", 6: "x " * 3000, 7: "y z"}
    passage = [word() for _ in range(60)]
    for _ in range(12):
        words = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 12)):
            texts[len(texts) + 3] = " ".join(words)
            if rng.random() < 0.8:
                words[rng.randrange(len(words))] = word()
    for _ in range(25):
        texts[len(texts) + 3] = " ".join(passage + [word() for _ in range(rng.randint(5, 60))])
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id int, text string, component int").repartition(5)
    for size in (4, 5):
        found = near_duplicates.near_duplicate_groups(df, shingle_words=size).collect()
        assert {tuple(r) for r in found} == expected_groups(texts, size, 80)
        assert len(found) == len(texts)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in expected_groups(texts, 5, 80) if r[3]}


def test_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(df).collect()} == {(1, 1, 1, True), (None, 1, 1, False)}
    assert near_duplicates.near_duplicate_groups(df).count() == 2
    assert [tuple(r) for r in near_duplicates.drop_near_duplicates(df).collect()] == [(1, "a b c")]
    assert near_duplicates.near_duplicate_groups(df.limit(0)).count() == 0


def test_documents_without_an_id_of_their_own(spark):
    rows = [(None, "a b c"), (None, "a b c"), (None, "d e f"), (7, "g h i"), (7, "j k l"), (8, "j k l"), (9, ""), (9, ""), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((tuple(r) for r in near_duplicates.near_duplicate_groups(df).collect()), key=repr)
    assert found == sorted(
        [(None, 1, None, True), (None, 1, None, False), (None, 1, None, True), (7, 1, 7, True), (7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True)]
        + 2 * [(None, 0, None, True)],
        key=repr,
    )
    kept = sorted((tuple(r) for r in near_duplicates.drop_near_duplicates(df).collect()), key=repr)
    assert kept == sorted([(None, "a b c"), (None, "d e f"), (7, "g h i"), (7, "j k l"), (9, ""), (None, None), (None, None)], key=repr)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 900L, 800L"))
    found = {tuple(r) for r in connected_components(links, Workspace(spark, "test"), "chain").collect()}
    assert found == {(i, 0) for i in range(301)} | {(800, 800), (900, 800)}


def test_text_ids_and_rows_that_differ_in_other_columns(spark):
    words = "one two three four five six seven eight nine ten"
    rows = [("b", words, 2), ("b", words, 1), ("c", words, 0), ("d", None, 3), (None, "", 4), ("a", "else " * 9, 5)]
    df = spark.createDataFrame(rows, "doc_id string, text string, _key int")
    kept = {tuple(r) for r in near_duplicates.drop_near_duplicates(df).collect()}
    assert kept == {("b", words, 1), ("d", None, 3), (None, "", 4), ("a", "else " * 9, 5)}

import random
import re

from tripwright.llm import decontamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        for j in range(len(own) - size + 1) if own else ():
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[j : j + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_equal_brute_force(spark):
    """Random words in which passages of the items are planted, whole, cut or changed."""
    rng = random.Random(3)
    make = lambda n: [rng.choice("ab cd é1 the of x9 zz q".split()) + rng.choice(["", "s", "t"]) for _ in range(n)]
    items = [(i, " ".join(make(rng.choice([3, 7, 9, 10, 11, 25, 60])))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "the the the the the the the the the the the the"), (3, "Zebra-crossing"), (23, items[5][1])]
    docs = [None, "", "the " * 300, "zebra, CROSSING!"]
    for _ in range(60):
        words = make(rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            own = words_of(rng.choice(items)[1])
            low = rng.randint(0, len(own))
            words[rng.randint(0, len(words)) : 0] = own[low : low + rng.randint(1, 40)]
        docs.append(rng.choice([" ", ", ", "\n"]).join(words).upper())
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.id: (r.n_words, r.n_hit, r.items, r.spans) for r in decontamination.find_benchmark_passages(df, benchmark).collect()}
    assert len(found) == len(docs)
    for i, text in enumerate(docs):
        assert found[i][:3] == expected(text, items), (i, text)
        assert sum(s.end - s.start for s in found[i][3]) == found[i][1]
    kept = decontamination.drop_contaminated(df, benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i in found if not found[i][1]}


def test_documents_without_an_id_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "x"), (1, "a b c"), (1, "x"), (1, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert sorted((tuple(r) for r in kept), key=repr) == [(1, "x"), (1, "x"), (None, "x")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_benchmark_passages(docs, none).collect()] == [0, 0, 0]
    items = spark.createDataFrame([(None, "b")], "item_id long, text string")
    assert sorted(r["items"] for r in decontamination.find_benchmark_passages(docs, items).collect()) == [[], [""], [""]]
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0

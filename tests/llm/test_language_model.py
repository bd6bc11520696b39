import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tripwright.llm import language_model as lm


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 3000), min_size=1, max_size=300))
def test_pointers_are_read_back(gaps):
    values = np.cumsum(gaps)
    first, following = lm.EliasFano.of(values).pairs(np.arange(len(values) - 1))
    assert (first == values[:-1]).all() and (following == values[1:]).all()


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def plain_scores(texts, text):
    """The same smoothing from dictionaries of counts, without quantised numbers."""
    counts, followers = Counter(), {}
    for words in map(tokens, texts):
        padded = ["", *words]
        for i in range(1, len(padded)):
            for n in range(min(i, 2) + 1):
                context = tuple(padded[i - n : i])
                counts[context, padded[i]] += 1
                followers.setdefault(context, set()).add(padded[i])
    total = Counter()
    for (context, _), n in counts.items():
        total[context] += n
    known = len(followers.get((), ()))
    base = score = 0.0
    padded = ["", *tokens(text)]
    for i in range(1, len(padded)):
        base += math.log10((counts[(), padded[i]] + 1) / (total[()] + known + 1))
        p = 1 / (known + 1)
        for n in range(min(i, 2) + 1):
            context = tuple(padded[i - n : i])
            if total[context]:
                p = max(counts[context, padded[i]] - lm.DISCOUNT, 0) / total[context] + lm.DISCOUNT * len(followers[context]) / total[context] * p
        score += math.log10(p)
    return base, score


TEXTS = ["the cat sat on the mat", "The cat ran", None, "", "on the mat  the dog\n sat", "É é a\x0bb", "the the the the cat", "x " * 500]


@pytest.mark.parametrize("in_file", [4_000_000, 5])
def test_scores_equal_plain_counts(spark, monkeypatch, in_file):
    monkeypatch.setattr(lm, "NGRAMS_IN_FILE", in_file)  # many files for a few n-grams
    df = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, n long").repartition(3)
    model = lm.train_language_model(df)
    asked = [*TEXTS, "the cat sat unseen words", "mat on cat", "the the cat sat on the mat"]
    rows = lm.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), model).collect()
    known = {word for text in TEXTS for word in tokens(text)}
    assert (model.tokens, model.distinct) == (sum(len(tokens(t)) for t in TEXTS), len(known))
    for row in rows:
        words = tokens(asked[row.id])
        base, score = plain_scores(TEXTS, asked[row.id])
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in known for w in words))
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score, abs=0.02 * len(words))


def test_files_of_a_large_model_are_mapped_once(spark, monkeypatch):
    monkeypatch.setattr(lm, "NGRAMS_IN_FILE", 5)
    monkeypatch.setattr(lm, "MOST_IN_FILE", 5)
    model = lm.train_language_model(spark.createDataFrame([(" ".join(f"w{i}" for i in range(1500)),)], "text string"), order=2)
    assert len(model.levels[0].files) > 256
    words, first = np.arange(model.distinct), np.array([0])
    list(model.walk(words, first))
    mapped = lm._read.cache_info().misses
    list(model.walk(words, first))
    assert lm._read.cache_info().misses == mapped


def test_followers_of_frequent_contexts_are_found(spark):
    pairs = [f"a w{i} b w{i}" for i in range(0, 400, 2)]
    model = lm.train_language_model(spark.createDataFrame([(" ".join(pairs),)], "text string"), order=2)
    asked = [f"{context} w{i}" for context in "ab" for i in range(400)]
    hashes, first = lm._tokens(pa.record_batch({"text": asked}))
    numbers, chances, weights = next(model.walk(model.look_up(hashes)[0], first[:-1]))
    followed = np.tile([True, False], 400)
    assert ((numbers[1::3] >= 0) == followed).all() and len(set(numbers[1::3][followed])) == 400
    assert ((chances[1::3] > 0) == followed).all()
    assert weights[1::3] == pytest.approx(lm.DISCOUNT, rel=0.04)


def test_texts_of_several_batches_are_looked_up_together(monkeypatch):
    monkeypatch.setattr(lm, "TEXT_AT_ONCE", 10)
    monkeypatch.setattr(lm, "SPLIT_AT_ONCE", 4)
    batches = [pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in (["a b", None], ["", "c"], ["d e f g h i j"], ["k", "l"])]
    blocks = list(lm._blocks(iter(batches)))
    assert [block.column("text").to_pylist() for block in blocks] == [["a b", None, "", "c"], ["d e f g h i j"], ["k", "l"]]
    hashes, first = lm._tokens(blocks[0])
    assert first.tolist() == [0, 3, 4, 5, 7]
    assert np.flatnonzero(hashes == lm.END).tolist() == [2, 3, 4, 6]


def test_files_of_a_store_that_cannot_be_mapped(scratch):
    name = lm._write(f"file://{scratch}", {"words": np.arange(5)})
    copied = lm._mapped(fs.SubTreeFileSystem(scratch, fs.LocalFileSystem()), name)
    assert copied.equals(lm._mapped(fs.LocalFileSystem(), f"{scratch}/{name}"))


def test_model_of_no_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train_language_model(none)
    row = lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert lm.score_texts(none, model).count() == 0


def test_held_out_texts_are_predicted_better_than_by_single_words(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    scores = lm.score_texts(texts.where("doc_id % 5 = 0"), lm.train_language_model(texts.where("doc_id % 5 > 0")))
    total = scores.groupBy().sum("base_score", "score").first()
    assert total[1] > 0.9 * total[0]

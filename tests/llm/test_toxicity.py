import os

from pyspark.sql import functions as F

from tripwright.llm import queries, toxicity


def test_folding_and_exceptions():
    assert toxicity.fold("Id10t, Ѕtuріd $cum a$s 'x'***") == " idiot stupid cum ass x "  # a symbol counts only inside a word
    lexicon = toxicity.Lexicon({"trash": 2.0, "scum": 2.0})
    density = lambda text: toxicity.weight_density(toxicity.fold(text), lexicon.automaton())
    assert density("the trash can") == density("") == density("trashy") == 0.0
    assert density("tr4sh scum") > density("trash can, trash") > 0
    assert density("trash") > density("trash" + " word" * 200)


def test_held_out_documents_are_told_apart(spark):
    """The sample tables' labels, of which a fifth takes no part in learning."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    both = scored.join(labels, "doc_id").where("held_out and toxic is not null")
    right = both.select(F.avg((F.col("predicted") == F.col("toxic")).cast("double")), F.count("*")).first()
    assert right[0] > 0.97 and right[1] > 100


def test_no_labels_and_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (None, "x")], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(df.withColumn("toxic", F.lit(1)))
    assert len({r.score for r in toxicity.score_toxicity(df, lexicon).collect()}) == 1
    assert toxicity.score_toxicity(df.limit(0), lexicon).count() == 0

"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand for letters become
plain letters.  An Aho-Corasick automaton finds the lexicon's words; words inside an exception
phrase don't count.  Their summed weight, relative to the text's length, gives the score.

The lexicon is learned from labelled documents: a word's weight tells how much more often it
occurs in toxic documents than in others.  A null or empty text has the score of a text without
any such word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.textarrays import slices

#: Labelled documents that a lexicon is learned from, at most, and its most words.
TRAINING_DOCUMENTS = 20_000
LEXICON_WORDS = 2_000

#: Harmless phrases with words that may be in a lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "garbage collection", "pond scum", "dummy variable")


class _Folding(dict):
    """Character codes after folding; what isn't listed stays as it is."""

    def __missing__(self, code: int) -> int:
        self[code] = code
        return code


_FOLDING = _Folding({code: 32 for code in range(128) if not chr(code).isalnum()})
# Digits written for letters, then Cyrillic and Greek letters that look like Latin ones.
_FOLDING.update(str.maketrans("0134578", "oieastb"))
_FOLDING.update(str.maketrans("авеікмнорстухѕј", "abeikmhopctyxsj"))
_FOLDING.update(str.maketrans("αβεικνορτυχ", "abeiknoptux"))
_SYMBOLS = re.compile(r"(?<=[^\W_])[@$!](?=[^\W_])")


def fold(text: str) -> str:
    """The text's words in plain letters, with one blank around each."""
    if "$" in text or "@" in text or "!" in text:
        text = _SYMBOLS.sub(lambda match: {"@": "a", "$": "s", "!": "i"}[match[0]], text)
    return f" {' '.join(text.lower().translate(_FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", weight)
        for phrase in self.exceptions:
            inside = sum(self.weights.get(word, 0.0) for word in phrase.split())
            if inside:
                found.add_word(f" {phrase} ", -inside)
        if not len(found):
            found.add_word("\x00", 0.0)
        found.make_automaton()
        return found


def weight_density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of a folded text's lexicon words, less those in exceptions, by its length."""
    total = sum(weight for _, weight in automaton.iter(folded))
    return total / math.sqrt(folded.count(" ") + 20) if total > 1e-9 else 0.0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word occurs, summed by batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(set(fold(text or "").split()))
        words = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(words, pa.string()), *(pa.array([counts[label][word] for word in words], pa.int64()) for label in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "other"])


def learn_lexicon(labelled: DataFrame, id_column: str = "doc_id", exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn from ``labelled(id, text, toxic)``, whose rows should number ``TRAINING_DOCUMENTS`` at most."""
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return Lexicon({}, exceptions=exceptions)
    words = labelled.mapInArrow(_count_words, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    # Words of a few documents may be chance; the rest must be at least four times as common in toxic ones.
    chosen = words.where(F.col("toxic") >= max(3, toxic // 200)).withColumn("weight", weight).where(F.col("weight") > math.log(4))
    weights = {row.word: row.weight for row in chosen.orderBy(F.desc("weight"), "word").limit(LEXICON_WORDS).collect()}
    return _calibrate(labelled, Lexicon(weights, exceptions=exceptions))


def _calibrate(labelled: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the logistic curve from density to label on a histogram of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            steps = [min(500, round(20 * weight_density(fold(text or ""), automaton))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(steps, pa.int32()), batch.column("toxic")], ["step", "toxic"])

    bars = [(row.step / 20, row.toxic, row["count"]) for row in labelled.mapInArrow(run, "step int, toxic int").groupBy("step", "toxic").count().collect()]
    slope, offset = 1.0, -1.0
    for _ in range(50):  # Newton's method, with a weak pull towards 0 that keeps separable data finite
        gradient, curve = [-0.01 * slope, -0.01 * offset], [0.01, 0.0, 0.01]
        for x, toxic, count in bars:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            gradient = [gradient[0] + count * (toxic - p) * x, gradient[1] + count * (toxic - p)]
            v = count * p * (1 - p)
            curve = [curve[0] + v * x * x, curve[1] + v * x, curve[2] + v]
        size = curve[0] * curve[2] - curve[1] ** 2
        step = (curve[2] * gradient[0] - curve[1] * gradient[1]) / size, (curve[0] * gradient[1] - curve[1] * gradient[0]) / size
        slope, offset = slope + max(-1.0, min(1.0, step[0])), offset + max(-1.0, min(1.0, step[1]))
    return Lexicon(lexicon.weights, slope, offset, lexicon.exceptions)


def score_toxicity(df: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for part in slices(batch, text_column):
                densities = (weight_density(fold(text or ""), automaton) for text in part.column(text_column).to_pylist())
                scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, lexicon.slope * x + lexicon.offset)))) for x in densities]
                yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(scores, pa.float64())], [id_column, "score"])

    schema = T.StructType([df.schema[id_column], T.StructField("score", T.DoubleType())])
    return df.select(id_column, text_column).mapInArrow(run, schema)

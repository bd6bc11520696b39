"""Find licence statements: identifier tags with expressions, and notice phrases.

One Aho-Corasick automaton looks for all phrases at once in a text's words.  Where it finds an
identifier tag, the expression after the tag is read from the text itself, and a shunting-yard
parser evaluates its ``and``, ``or`` and ``with``.

Labels name the licences found.  The score tells how freely the text may be reused: 1 for
permissive licences, 0 for all rights reserved, the strictest statement if there are several, and
0.5 where nothing is stated.  A null text is an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripwright.llm.textarrays import NOT_ALPHANUMERIC, slices

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notices that name a licence.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
_EXPRESSION = re.compile(rb"[ \t]*:[ \t]*([^\r\n]+)")

#: How freely works under a licence may be reused, by the start of its label; the longest start counts.
FREEDOM = {
    "reserved": 0.0, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "agpl": 0.4, "gpl": 0.4, "lgpl": 0.6, "cc-by-sa": 0.6,
    "mpl": 0.7, "cc-by": 0.9, "apache": 1.0, "bsd": 1.0, "mit": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0,
}
UNKNOWN = 0.5

_WORDS = bytes(32 if NOT_ALPHANUMERIC[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BINDING = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    return FREEDOM[max((start for start in FREEDOM if label.startswith(start)), key=len)] if any(map(label.startswith, FREEDOM)) else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences that an expression names, and its freedom.

    The user may choose between the sides of ``or``, must meet both sides of ``and``, and keeps
    the licence's own terms, eased by an exception, under ``with``.  Reading stops at the first
    word that cannot follow; a missing side is left out.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(" and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + 0.1)}[operator])

    operand = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|[^\s]", expression):
        word = token.lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in _BINDING and re.match(r"[a-z0-9]", word):
            exception = bool(waiting) and waiting[-1] == "with"
            values.append(UNKNOWN if exception else freedom(word))
            if not exception:
                labels.add(word.rstrip(".:"))
            operand = False
        elif not operand and word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while waiting:
        apply()
    return labels, values[0] if values else UNKNOWN


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **BASE_PHRASES, TAG: TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _expressions(text: bytes, tags: list[int]) -> Iterator[str]:
    """What follows each tag up to the end of its line; ``tags`` are the places of their first words, in order."""
    words = enumerate(re.finditer(rb"[^ ]+", text.translate(_WORDS)))
    read = 0
    for tag in tags:
        last = next(word for i, word in words if i == tag + TAG.count(" "))
        found = _EXPRESSION.match(text, last.end()) if last.end() > read else None
        if found:
            read = found.end()
            yield found[1].decode()


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple[int, int, int | None, int | None, list[str], list[str], float]:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score)`` of one text."""
    encoded = text.encode()
    words = encoded.translate(_WORDS).split()
    joined = f" {b' '.join(words).decode()} "
    places, tags, base, notices, labels, scores = [], [], set(), set(), set(), []
    read = blanks = 0
    for end, phrase in automaton.iter(joined):
        blanks, read = blanks + joined.count(" ", read, end), end
        place = blanks - 1 - phrase.count(" ")
        if phrase == TAG:
            tags.append(place)
            continue
        if phrase in BASE_PHRASES:
            places.append(place)
            base.add(BASE_PHRASES[phrase])
        notices.add(NOTICES.get(phrase) or BASE_PHRASES[phrase])
    for expression in _expressions(encoded, tags):
        named, score = evaluate(expression)
        labels |= named
        scores.append(score)
    # A longer name that contains another decides: a CC BY-NC notice is no CC BY notice.
    named_by_notice = {x for x in notices if not any(y != x and (y.startswith(f"{x}-") or y.endswith(x)) for y in notices)}
    scores += [freedom(x) for x in named_by_notice]
    labels |= named_by_notice | base
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(labels), min(scores, default=UNKNOWN)


_COLUMNS = {
    "n_words": (T.LongType(), pa.int64()),
    "n_base": (T.LongType(), pa.int64()),
    "first_word": (T.LongType(), pa.int64()),
    "last_word": (T.LongType(), pa.int64()),
    "base_labels": (T.ArrayType(T.StringType()), pa.list_(pa.string())),
    "labels": (T.ArrayType(T.StringType()), pa.list_(pa.string())),
    "score": (T.DoubleType(), pa.float64()),
}


def find_licences(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and what ``scan_text`` finds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            for part in slices(batch, text_column):
                found = [scan_text(text or "", automaton) for text in part.column(text_column).to_pylist()]
                columns = [pa.array([row[i] for row in found], kind) for i, (_, kind) in enumerate(_COLUMNS.values())]
                yield pa.RecordBatch.from_arrays([part.column(id_column), *columns], [id_column, *_COLUMNS])

    schema = T.StructType([df.schema[id_column], *(T.StructField(name, kind) for name, (kind, _) in _COLUMNS.items())])
    return df.select(id_column, text_column).mapInArrow(run, schema)

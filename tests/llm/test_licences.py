import re

import pytest

from tripwright.llm import licences

# Made up for the test.
TEXTS = [
    None, "", "plain words", "CC BY cc-by; cc by-nc 4.0", "GNU General Public License, version 3. All rights reserved",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nint x;", "all rights\nreserved all RIGHTS reserved", "xcc by cc byé",
    "word " * 20000 + "cc by",
]


def test_places_and_labels(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in licences.find_licences(df).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(j, label) for phrase, label in licences.BASE_PHRASES.items() for j in range(len(words)) if words[j : j + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=[None])[0], max(places, default=[None])[0])
        assert row.base_labels == sorted({label for _, label in places}) and set(row.base_labels) <= set(row.labels)
    assert found[5].labels == ["apache-2.0", "gpl-2.0-only", "mit"] and found[5].score == 1.0
    assert found[4].score == 0.0 and found[2].score == licences.UNKNOWN
    assert licences.find_licences(df.limit(0)).count() == 0


def test_long_expressions_are_read_to_the_end_of_their_line():
    """Made-up text with two tags, the first with a very long expression."""
    text = "é x\n# SPDX-License-Identifier: " + "GPL-2.0-only OR " * 200 + "Apache-2.0\n\n SPDX-License-Identifier : ISC\r\nMIT"
    assert licences.scan_text(text, licences._automaton())[5:] == (["apache-2.0", "gpl-2.0-only", "isc"], 1.0)


@pytest.mark.parametrize(
    ("expression", "score"),
    [
        ("MIT", 1.0), ("GPL-3.0 OR MIT", 1.0), ("GPL-3.0 AND MIT", 0.4), ("GPL-2.0 AND MIT OR BSD-3-Clause", 1.0), ("GPL-2.0 AND (MIT OR BSD-3-Clause)", 0.4),
        ("GPL-2.0 WITH Classpath-exception-2.0", 0.5), ("", 0.5), ("AND", 0.5), ("MIT AND", 1.0), ("((MIT", 1.0), ("MIT) more", 1.0), ("MIT */", 1.0),
    ],
)
def test_expressions(expression, score):
    assert licences.evaluate(expression)[1] == pytest.approx(score)


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("Creative Commons Attribution-NonCommercial 4.0", ["cc-by-nc"], 0.2),
        ("SPDX-License-Identifier: MIT\nAll rights reserved", ["mit", "reserved"], 0.0),
        ("SPDX-License-Identifier:\nimport os", [], 0.5),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"], 1.0),
    ],
)
def test_notices(text, labels, score):
    """Made-up files with notices in the licences' own words."""
    assert licences.scan_text(text, licences._automaton())[5:] == (labels, score)


def test_many_hits_in_one_text():
    """A made-up text with more hits than a quadratic count could place in time."""
    found = licences.scan_text("cc by x " * 200_000, licences._automaton())
    assert found[:4] == (600_000, 200_000, 0, 599_997)

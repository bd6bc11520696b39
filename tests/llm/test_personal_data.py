import random
import re

from tripwright.llm import personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if fits:
                found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


# All addresses and numbers are made up for the test.
TEXTS = [
    None, "", "write to jo.81@mail7.example.com or a@b.c_x@d.ee@f.g, not x@y", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 999999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112; 7536784127813050 4845168114407329", "+1 (599) 555-3756 | +49 30 1234567890123 +1", "é😀 +1 (599) 555-3756 é a@b.de",
    'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" x', "Dear Dr. Weber, 123-45-6789", "a" * 60000, "1" * 60000, "+" + "1 " * 30000, "a." * 30000 + "@", "1.1.1.1 " * 500,
]


def test_base_spans_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "x@y.z", ".", "1.2.3.4", "10.0.0.1", "0.00.", "4111111111111111", "12", " ", "-", "+1 ", "+49(30)123456789", "é", "\n", "(", "555", "_", "255"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.id: r for r in personal_data.find_personal_data(df).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].base] == expected(text), repr(text)[:200]
        assert set(found[i].base) <= set(found[i].spans)
    assert [s.kind for s in found[7].spans] == ["secret"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[6] == "é😀 [PHONE] é [EMAIL]" and masked[7] == 'token = "[SECRET]" x'
    assert masked[0] is None and masked[1] == "" and masked[9] == TEXTS[9]


def test_whole_names_and_listed_or_announced_values(spark):
    """Names and keys are made up for the test."""
    texts = {
        "Ask Dr. Anna Weber about it": "Ask [NAME] about it",
        "by Prof. Dr. J. Lang-Roth, who": "by [NAME], who",
        "then Anna Weber left": "then [NAME] left",
        "name: Zoe Quill, age 7": "name: [NAME], age 7",
        "password: tulip77x now": "password: [SECRET] now",
        "use sk-ab12cd34ef here": "use [SECRET] here",
        "Weberei and a keyboard: old": "Weberei and a keyboard: old",
    }
    df = spark.createDataFrame(list(enumerate([*texts] * 10)), "doc_id long, text string")  # one of each is little to learn from
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert [masked[i] for i in range(len(masked))] == [*texts.values()] * 10


def test_many_spans_in_one_text(spark):
    """Made-up addresses, more than a quadratic search could mask in time."""
    text = "".join(f"a{i}@b.de é " for i in range(50_000))
    row = personal_data.mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text == "[EMAIL] é " * 50_000


def test_columns_with_names_of_working_columns_stay(spark):
    """A made-up address beside columns that have names used on the way."""
    df = spark.createDataFrame([(1, "to a@b.de", 5, "s")], "doc_id long, text string, _key int, _spans string")
    assert [tuple(r) for r in personal_data.mask_personal_data(df).collect()] == [(1, "to [EMAIL]", 5, "s")]


def test_each_row_is_masked_once(spark):
    """Made-up addresses in rows that share an id or have none."""
    rows = [(1, "to a@b.de"), (1, "to a@b.de"), (1, "see 1.2.3.4 there"), (None, "to a@b.de"), (None, "nothing"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    masked = sorted((tuple(r) for r in personal_data.mask_personal_data(df).collect()), key=repr)
    assert masked == sorted([(1, "to [EMAIL]"), (1, "to [EMAIL]"), (1, "see [IP] there"), (None, "to [EMAIL]"), (None, "nothing"), (None, None)], key=repr)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(df).count() == 0

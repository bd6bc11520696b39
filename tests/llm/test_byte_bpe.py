import base64
import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tripwright.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


# Made up for the test: blanks of all kinds, repeated letters, symbols, other scripts.
TEXTS = [
    None, "", " ", "  \n\t x", "Hello  world's  end\n\n", "aaaaaaaaaaaaaaa abababababab", "we'll I'VE don't",
    "日本語のテキスト ١٢٣ Ⅷ ½", "<|endoftext|>", "x\u0000y  z", "ñandú über œuvre " * 50, "1234567890" * 20, "é 👩‍👩‍👧 ​",
    "a" * 5000, "trailing blank ",
]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, token_ids string")
    rows = byte_bpe.decode(byte_bpe.encode(df, PATH), PATH).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.id] or ""
        assert row.token_ids == library.encode_ordinary(text), text[:30]
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert byte_bpe.decode(byte_bpe.encode(df, PATH), PATH).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from("aeinorst  \n'\u00a0\u2003\u3000\x85\x1c\u0420\u0120"), max_size=40), max_size=8))
def test_random_texts_equal_the_library(library, texts):
    encoder = byte_bpe._Encoder(PATH)
    numbers, first = encoder.number_spans(pa.array(texts, pa.string()))
    encoder.learn()
    ids, ends = encoder.span_ids.take_texts(numbers, first)
    assert [ids[ends[i] : ends[i + 1]].tolist() for i in range(len(texts))] == [library.encode_ordinary(text) for text in texts]

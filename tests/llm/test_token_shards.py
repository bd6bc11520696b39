import io
import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripwright.llm import token_shards

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Opened(io.BytesIO):
    def size(self):
        return len(self.getvalue())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 70000), max_size=80))
def test_shard_answers_as_the_list_does(ids):
    shard = token_shards.TokenShard(Opened(token_shards.pack(np.array(ids, np.uint32), np.array([7]), np.array([len(ids)]))))
    assert shard.tokens().tolist() == [shard.access(i) for i in range(len(ids))] == ids
    for token in {*ids, 5, 80000}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert shard.count(token) == len(places)
        assert shard.count(token, len(ids) // 2) == sum(i < len(ids) // 2 for i in places)
        assert [shard.find(token, n) for n in range(len(places) + 1)] == [*places, None]


def test_blocks_beyond_the_first():
    ids = np.random.default_rng(1).integers(0, 50, 8 * token_shards.BLOCK_BYTES * 2 + 99, dtype=np.uint32)
    shard = token_shards.TokenShard(Opened(token_shards.pack(ids, np.array([1]), np.array([len(ids)]))))
    assert (shard.tokens() == ids).all() and shard.access(len(ids) - 1) == ids[-1]
    assert shard.count(3) == (ids == 3).sum() and shard.find(3, 9000) == np.flatnonzero(ids == 3)[9000]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aBsT'.,=<|>-_1 9\n\té\u0301\u0338Σİ日\x1c\x85\u2028"), max_size=30), min_size=1, max_size=4))
def test_parts_are_encoded_as_the_whole(texts):
    encoder = token_shards._WordEncoder(PATH)
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), 2)
    expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert ids.tolist() == [x for text in expected for x in text] and lengths.tolist() == list(map(len, expected))


def test_documents_read_back(spark, scratch):
    texts = [None, "", "Hello  World's\n\tend", "<|endoftext|> x\x1cy z", "日本 ΑΣ Σ é́ é", "ab " * 3000, "12345 ...!? a\r\nb"]
    df = spark.createDataFrame([(100 - i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, start int").repartition(3)
    files = token_shards.write_token_shards(df, scratch, PATH, 2)
    found = {r.id: r for r in token_shards.read_token_shards(files, scratch).collect()}
    tokenizer, start = Tokenizer.from_file(PATH), 0
    tokenizer.encode_special_tokens = True
    assert len(found) == len(texts)
    for i, text in reversed(list(enumerate(texts))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[100 - i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    files = token_shards.write_token_shards(df.limit(0), scratch, PATH, 2)
    assert token_shards.read_token_shards(files, scratch).count() == 0

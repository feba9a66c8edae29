"""Token shards: exact round trips, and questions answered from the bit-planes."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordo.llm.tokens import TextEncoder, read_token_spans, write_token_shards
from ordo.llm.wavelet import WaveletMatrix

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


@pytest.mark.parametrize("n, ids", [(0, 1), (1, 1), (511, 4), (512, 4), (513, 4), (5000, 50_257), (700, 70_000)])
def test_wavelet_matrix_answers_like_the_list(n, ids):
    rnd = np.random.default_rng(n)
    x = rnd.integers(0, ids, n).astype(np.uint32)
    w = WaveletMatrix.from_bytes(WaveletMatrix.build(x).to_bytes())
    assert w.to_array().tolist() == x.tolist() and len(w) == n
    assert all(w[int(i)] == x[i] for i in rnd.integers(0, n, 20 if n else 0))
    for t in {*x[:15].tolist(), 3, 1 << 20}:
        at = np.flatnonzero(x == t).tolist()
        assert w.count(t) == len(at) and w.count(t, n // 3, n // 2) == sum(n // 3 <= i < n // 2 for i in at)
        assert [w.find(t, k) for k in range(min(len(at), 5))] == at[:5] and w.find(t, len(at)) == -1
    with pytest.raises(IndexError):
        w[n]


@needs_vocabulary
def test_word_by_word_encoding_equals_the_tokenizer():
    encoder, whole, rnd = TextEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY), random.Random(2)
    signs = " \n\t\x1c\x85\xa0 ​'sab1.<語"
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 14))) for _ in range(3000)] + ["a <|endoftext|> b", "word " * 9000]
    assert all(encoder.encode(t).tolist() == whole.encode(t, add_special_tokens=False).ids for t in texts)


@needs_vocabulary
def test_a_word_is_encoded_once_whatever_follows_it():
    encoder, asked = TextEncoder(VOCABULARY), []

    class Model:
        def tokenize(self, piece, model=encoder.words.model):
            asked.append(piece)
            return model.tokenize(piece)

    encoder.words.model = Model()
    text = "a word word, word. word.\nword word,"
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert asked == ["\u0120word", ",", ".", "\u010a", "word"]


@needs_vocabulary
def test_words_with_punctuation_are_encoded_as_in_the_whole_text():
    encoder, rnd = TextEncoder(VOCABULARY), random.Random(3)
    parts = ["a", "wörd", "É", "12", ",", ".", "\n", "\n\n", " ", " ", "'s", "_", "(", "&&", "\u00d7", "\u00b2", "e\u0301", "\u0250"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 20))) for _ in range(5000)]
    assert all(encoder.encode(t).tolist() == encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


@needs_vocabulary
def test_shards_give_back_every_document(spark, scratch):
    texts = [None, "", "same text", "same text", "é 🙂" * 50, *(f"text {i} of many" for i in range(60))]
    docs = spark.createDataFrame([(7 * i % 101, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)], "doc_id bigint, text string, start int")
    got = sorted(read_token_spans(write_token_shards(docs, f"{scratch}/tokens", VOCABULARY, shard_tokens=40)).collect(), key=lambda r: r.start)
    whole, want, at = Tokenizer.from_file(VOCABULARY), [], 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((r.doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in got] == want
    assert read_token_spans(write_token_shards(docs.limit(0), f"{scratch}/none", VOCABULARY)).count() == 0

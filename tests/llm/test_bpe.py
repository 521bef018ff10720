"""Token ids against another BPE encoder, and round trips."""

import random

import numpy as np
import pytest
import tiktoken

from panelprep.llm.bpe import PIECES, codec, decode_ids, encode_and_decode, encode_texts, ranks_file, read_ranks
from tests.llm.tables import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def other():
    return tiktoken.Encoding("other", pat_str=PIECES, mergeable_ranks=read_ranks(ranks_file()), special_tokens={})


def texts():
    rng = random.Random(3)
    letters = "aabcdeest  \n\t.,'!019éñß日本語😀 \0"
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))) for _ in range(400)]
    return mixed + ["a" * 3000, "ab" * 2000, " " * 500, "\n \n  x", "it's  we'll\n\n\nend ", sentence(rng, 5000), "<|endoftext|>"]


def test_ids_equal_those_of_another_encoder(other):
    ours = codec(ranks_file())
    for text in texts():
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), text[:80]
        assert ours.decode(ids) == text


def test_decoding_in_blocks_carries_split_characters():
    ours = codec(ranks_file())
    text = "日本語😀 é" * 20
    ids = ours.encode(text)
    assert "".join(ours.decode_stream(ids[i:i + 4] for i in range(0, len(ids), 4))) == text


def test_columns_round_trip(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = decode_ids(encode_texts(docs)).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD_TEXTS]
    assert [r.text for r in rows] == ODD_TEXTS
    both = encode_and_decode(docs).orderBy("doc_id").collect()
    assert [(r.token_ids, r.decoded) for r in both] == [(r.token_ids, r.decoded) for r in rows]
    assert encode_texts(docs.limit(0)).count() == 0

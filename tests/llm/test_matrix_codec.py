"""Matrix BPE against the tiktoken library, on the given rank file."""

import base64
import os

import numpy as np
import pytest
import tiktoken

from seatplan.llm import matrix_codec


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=matrix_codec.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_of_few_letters(ranks_path, library):
    """Few letters make long words with many equal pairs, next to each other and overlapping."""
    rng = np.random.default_rng(4)
    sizes = (1, 2, 3, 17, 400, matrix_codec.LONG_WORD, matrix_codec.LONG_WORD + 1, 9000)
    texts = ["".join(rng.choice(list(letters), n)) for letters in ("a", "ab", "aeinrst", "=-_", "é東a", "\n\t ") for n in sizes]
    ends, ids = matrix_codec.load(ranks_path).texts(texts)
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text)


def test_a_token_that_merging_misses_stands_for_itself():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bcd": 257, b"abcd": 258}
    encoder = matrix_codec.MatrixEncoder(ranks)
    assert encoder.whole == {b"bcd": 257, b"abcd": 258}
    ends, ids = encoder.texts(["abcd bcd", "", "abcdx"])
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [[258, 32, 98, 99, 100], [], [256, 99, 100, 120]]


def test_null_and_repeated_ids_and_empty_tables(spark, ranks_path):
    rows = [(None, "a b"), (1, None), (1, "x"), (1, "x")]
    encoded = matrix_codec.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), ranks_path)
    back = [(r[0], bytes(r[1])) for r in matrix_codec.decode_ids(encoded, ranks_path).collect()]
    assert sorted(back, key=str) == sorted([(None, b"a b"), (1, b""), (1, b"x"), (1, b"x")], key=str)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert matrix_codec.decode_ids(matrix_codec.encode_texts(empty, ranks_path), ranks_path).collect() == []

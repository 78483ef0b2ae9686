"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import column
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import assert_rows_equal
from wagelens.llm import bpe
from wagelens.llm.bpe import Vocabulary, decode_tokens, encode_texts
from wagelens.llm.queries import token_digests
from wagelens.queries.tables import table

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "e",
    "ing",
    " the",
    "'s",
    "'LL",
    "00",
    *"0=-. \n\x1c\x85\xa0é研",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.text()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|endof"])).map(
        "".join
    )
)
def test_encode_matches_reference_for_arbitrary_text(vocabulary, library, text):
    assert (
        vocabulary.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_pre_tokenizer_character_classes_match_reference(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [
        stop - start
        for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert list(map(len, vocabulary.encoder.words(text))) == expected


@pytest.mark.parametrize(
    "word", ["a" * 50_001, "=" * 3000, "ab" * 9000, "1234567890" * 999], ids=len
)
def test_encode_matches_reference_for_long_words(vocabulary, library, word):
    assert (
        vocabulary.encode(word).tolist()
        == library.encode(word, add_special_tokens=False).ids
    )


def test_encode_skips_tokens_unreachable_by_merges(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 1)
    tokens = [b"a", b"b", b"c", b" ", b"ab", b"bc", b"abc"]
    small_vocabulary = Vocabulary(tokens, [(0, 1, 4), (1, 2, 5), (0, 5, 6)], {})
    assert small_vocabulary.encode("abc bc abc").tolist() == [4, 2, 3, 5, 3, 4, 2]


def test_edge_case_rows_round_trip(odd_docs, vocabulary, library):
    decoded_df = decode_tokens(encode_texts(odd_docs, vocabulary), vocabulary)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "", "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        decoded_df.select("doc_id", "token_ids", "decoded", "result"), expected
    )
    assert encode_texts(odd_docs.limit(0), vocabulary).collect() == []


def test_decode_handles_invalid_ids_and_partial_utf8(spark, vocabulary, library):
    partial_emoji_ids = library.encode("\N{GRINNING FACE}").ids[:1]
    token_ids_df = column(
        spark,
        [None, [64, None, -1, 99_999, 65], partial_emoji_ids],
        "token_ids array<long>",
    )
    assert_rows_equal(
        decode_tokens(token_ids_df, vocabulary).select("decoded"),
        [("",), ("ab",), (library.decode(partial_emoji_ids),)],
    )


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        Vocabulary.load("word_bpe_49k.json")


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        token_digests(spark, sample_dir), [compute_digests(*row) for row in rows]
    )

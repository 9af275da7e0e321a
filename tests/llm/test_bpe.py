"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import os
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from hitledger.llm import bpe, queries
from hitledger.llm.byte_pairs import Vocabulary
from hitledger.llm.texts import TextBatch
from hitledger.llm.transducer import Transducer, compile_transducer
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import sort_rows, rows

VOCABULARY = queries.load_default_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'re",
    "'",
    "S",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "a",
    "7",
    "²",
    "!",
    "é",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|", "endoftext|>", "😀", "́"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def expected_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def words(*texts):
    return TextBatch(pa.array(texts, pa.string()))


def make_transducer(tmp_path, entries):
    path = tmp_path / f"{len(entries)}.bin"
    path.write_bytes(compile_transducer(entries))
    return Transducer.open(str(path))


@pytest.fixture(scope="module")
def small_lexicon(tmp_path_factory):
    path = tmp_path_factory.mktemp("lexicon") / "words.bin"
    path.write_bytes(bpe.compile_lexicon(VOCABULARY, [" a", " al", "'s", "é"]))
    return Transducer.open(str(path))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(small_lexicon, texts):
    assert bpe.encode_texts(
        words(*texts), VOCABULARY, small_lexicon
    ).to_pylist() == list(map(expected_ids, texts))


def test_transducer_accepts_only_compiled_words_and_shares_suffixes(tmp_path):
    suffixes = {b"": (), b"ing": (7,), b"ed": (8, 9)}
    stems = [b"walk", b"talk", b"balk"]
    entries = {
        stem + suffix: (n, *ids)
        for n, stem in enumerate(stems)
        for suffix, ids in suffixes.items()
    }
    lexicon = make_transducer(tmp_path, entries)
    is_known, word_indices, ids = lexicon.translate(
        words("talked", "wal", "walkings", "", "balk", "walking")
    )
    assert is_known.tolist() == [True, False, False, False, True, True]
    assert [ids[word_indices == index].tolist() for index in range(6)] == [
        [1, 8, 9],
        [],
        [],
        [],
        [2],
        [0, 7],
    ]
    # Three initial letters, "alk", an end-of-word arc, "ing", "ed", and one end-of-word arc shared by both suffixes.
    assert len(lexicon.targets) == 3 + 3 + 1 + 3 + 2 + 1
    assert not make_transducer(tmp_path, {}).translate(words("walk"))[0].any()


@pytest.mark.parametrize("lexicon_words", [0, 40])
def test_edge_case_and_long_texts_round_trip_for_any_lexicon_size(spark, lexicon_words):
    long_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=50_000))
    doc_rows = make_edge_case_rows(
        [
            "It's <|endoftext|> we'll  see\n\n",
            generate_text(1, 50),
            generate_text(2, 200_000),
            long_word,
            "=" * 9001,
        ]
    )
    docs_df = make_corpus_df(spark, doc_rows)
    encoder = bpe.build_encoder(docs_df, VOCABULARY, lexicon_words)
    encoded_df = bpe.encode(docs_df, encoder)
    assert rows(encoded_df) == sort_rows(
        (doc_id, expected_ids(text)) for doc_id, text in doc_rows
    )
    assert rows(bpe.decode(encoded_df, VOCABULARY)) == sort_rows(
        (doc_id, text or "") for doc_id, text in doc_rows
    )
    is_known, _, _ = Transducer.open(SparkFiles.get(encoder.lexicon_file)).translate(
        words(" ta", " see")
    )
    assert is_known.tolist() == [lexicon_words > 0, False]


def test_decode_handles_invalid_ids_and_partial_characters(spark):
    partial_char_ids = expected_ids("😀")[:1]
    token_rows = [
        (1, None),
        (2, [64, None, -1, 99_999, 50_257, 65]),
        (3, [*partial_char_ids, 64, 50_256]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(token_rows, "doc_id long, ids array<int>"), VOCABULARY
    )
    assert rows(decoded_df) == [
        (1, ""),
        (2, "ab"),
        (3, REFERENCE_TOKENIZER.decode(token_rows[2][1], skip_special_tokens=False)),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        rows(bpe.encode_and_verify(docs_df, bpe.build_encoder(docs_df, VOCABULARY)))
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert rows(queries.token_digests(spark, sample_dir)) == sort_rows(
        map(build_expected_row, read_rows(sample_dir, "documents"))
    )

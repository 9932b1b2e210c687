"""Tests for automaton-based BPE, WordPiece counts and token files, validated against the `tokenizers` library."""

import json
import pickle
import random
import zlib
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from siltworks.errors import ConfigurationError
from siltworks.llm.bpe_automaton import BpeCodec, TokenAutomaton
from siltworks.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from siltworks.llm.token_files import (
    TokenFileLayout,
    SequenceReader,
    read_documents,
    write_token_files,
)
from siltworks.llm.tokenizer import TokenizerFile, vocabulary_path
from siltworks.llm.words import WordCache
from siltworks.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_words,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    session_settings,
)

WORD_ENDS = "word_bpe_49k.json"
PLAIN_BYTES = "byte_bpe_50k.json"


@cache
def library(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def automaton_encoder(name):
    tokenizer = TokenizerFile.read(vocabulary_path(name))
    model = json.loads(tokenizer.definition)["model"]
    automaton = TokenAutomaton(
        model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
    )
    return tokenizer.text_encoder(automaton.encode_words)


def library_ids(text, name=WORD_ENDS):
    return library(name).encode(text or "", add_special_tokens=False).ids


def build_wordpiece_tokenizer(pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate({"[UNK]", *pieces})}
    model = models.WordPiece(
        vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**9
    )
    return lambda word: [token.value for token in model.tokenize(word)]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_encoding_and_acceptance_match_reference_bpe(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            [token for token in vocabulary if len(token) < 4], k=2
        )
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    automaton = TokenAutomaton(vocabulary, merges)
    model = models.BPE(vocabulary, merges)
    tokens = list(vocabulary)

    def reference_encode(word):
        return [token.id for token in model.tokenize(word)]

    words = ["".join(letters) for letters in product("ab", repeat=9)]
    assert automaton.encode_words(pa.array(words)).to_pylist() == list(
        map(reference_encode, words)
    )
    for id_pair in product(vocabulary.values(), repeat=2):
        if all(
            reference_encode(tokens[token_id]) == [token_id] for token_id in id_pair
        ):
            assert automaton.accepts(id_pair) == (
                reference_encode(tokens[id_pair[0]] + tokens[id_pair[1]])
                == list(id_pair)
            )


def test_out_of_order_merges_are_rejected():
    with pytest.raises(ConfigurationError, match="earlier ones"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


@pytest.mark.parametrize("name", [WORD_ENDS, PLAIN_BYTES])
@settings(max_examples=150)
@given(texts=st.lists(st.text() | st.text("aAsStTlLd' .!1<|>é\n\u0301"), min_size=1))
def test_encoding_of_arbitrary_text_matches_reference(name, texts):
    assert automaton_encoder(name)(pa.array(texts)).to_pylist() == [
        library_ids(text, name) for text in texts
    ]


def test_pretokenization_of_latin_characters_matches_reference():
    texts = [
        f"{char} a{char}b '{char} .{char}, 1{char}{char}"
        for char in map(chr, range(0x250))
    ]
    assert automaton_encoder(WORD_ENDS)(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_word_cache_returns_correct_results_when_full():
    length_cache = WordCache(
        lambda words: pa.array(map(len, words.to_pylist()), pa.int64()), capacity=2
    )
    for words in (["a", "bb", "ccc"], ["dddd", "ccc", "a"]):
        assert length_cache(pa.array(words)).to_pylist() == list(map(len, words))


@pytest.mark.parametrize("name", [WORD_ENDS, PLAIN_BYTES])
def test_edge_case_encoding_and_decoding_match_reference(spark, name):
    codec = BpeCodec(spark, vocabulary_path(name))
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    expected = [
        (
            doc_id,
            library_ids(text, name),
            library(name).decode(library_ids(text, name), skip_special_tokens=False),
        )
        for doc_id, text in rows
    ]
    for result_df in (
        codec.round_trip(documents(spark, rows)),
        codec.decode(codec.encode(documents(spark, rows))),
    ):
        assert (
            collect_rows(result_df.select("doc_id", "token_ids", "decoded")) == expected
        )
        assert "Exchange" not in get_query_plan(result_df)
    assert_rows_equal(codec.round_trip(documents(spark, [])), [])
    invalid_ids_df = create_small_dataframe(
        spark, [(None,), ([None, -1, 64, 10**6],)], "token_ids array<int>"
    )
    assert_rows_equal(codec.decode(invalid_ids_df).select("decoded"), [("",), ("a",)])


def test_long_text_is_encoded_and_counted_without_truncation(spark):
    words, pieces = split_words(generate_long_text()), [
        "ba",
        *"bcdfghjklmnprstvw",
        *(f"##{chr(code)}" for code in range(97, 256)),
    ]
    encoded_df = BpeCodec(spark, vocabulary_path(WORD_ENDS)).encode(
        documents(spark, [(1, generate_long_text())])
    )
    [(token_ids, n_tokens)] = collect_rows(
        count_tokens(encoded_df, pieces).select("token_ids", "n_tokens")
    )
    assert token_ids == library_ids(" ".join(words[:3000])) * 250
    assert n_tokens == sum(len(word) - word.startswith("ba") for word in words)


@settings(max_examples=300)
@given(
    starts=st.sets(st.text("abc", min_size=1, max_size=5)),
    rests=st.sets(st.text("abc", min_size=1, max_size=4)),
)
def test_token_counts_match_greedy_wordpiece_tokenization(starts, rests):
    pieces = [*starts, *(f"##{continuation}" for continuation in rests)]
    automaton = LongestMatchAutomaton(pieces)
    tokenize = build_wordpiece_tokenizer(pieces)
    for word in map(
        "".join, product([*starts, "a"][:5], [*rests, "b"][:5], ["", *rests][:5])
    ):
        assert automaton.count(word) == (
            0 if tokenize(word) == ["[UNK]"] else len(tokenize(word))
        )


def test_edge_case_token_counts_match_reference_with_real_vocabulary(spark):
    pieces = read_word_pieces(vocabulary_path("piece_bpe_32k.model"))
    tokenize, texts = build_wordpiece_tokenizer(pieces), [
        text and text.replace("##", "").replace("a" * 2800, "")
        for text in EDGE_CASE_TEXTS
    ]
    tokenized_texts = [list(map(tokenize, split_words(text))) for text in texts * 2]
    counts_df = count_tokens(
        documents(spark, [(None, text) for text in texts * 2]), pieces
    )
    expected = [
        (len(words), sum(map(len, words)), words.count(["[UNK]"]))
        for words in tokenized_texts
    ]
    assert_rows_equal(counts_df.select("n_words", "n_tokens", "n_unknown"), expected)
    assert_rows_equal(count_tokens(documents(spark, []), ["a"]), [])


def test_token_files_round_trip_documents_and_sequences_in_order(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "token files")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((-i, " ".join(generate_words(rng, i))) for i in range(1, 40)),
    ]
    rows += [(3, "one"), (3, "another"), (None, "no id")]
    layout = TokenFileLayout(
        end_id=2,
        pad_id=7,
        sequence_length=16,
        sequences_per_batch=3,
        tokens_per_file=200,
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        manifest_df = write_token_files(
            documents(spark, rows), vocabulary_path(WORD_ENDS), output_dir, layout
        )
    # Simulate a partial file left behind by a failed task attempt.
    Path(output_dir, "part-000000-0000-lost.arrow").write_bytes(b"cut short")

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    token_ids = [[*library_ids(text), 2] for _, text in sorted_rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for (doc_id, _), offset, tokens in zip(sorted_rows, offsets, token_ids)
    ]
    assert manifest_df.count() > 3
    assert_rows_equal(
        read_documents(spark, output_dir).selectExpr(
            "doc_id", "start", "n_tokens", "crc32(token_bytes)"
        ),
        expected,
    )

    sequences = [
        (tokens, np.asarray(mask)) for tokens, mask in SequenceReader(output_dir)
    ]
    assert [token for tokens, mask in sequences for token in tokens[mask]] == sum(
        token_ids, []
    )
    assert {token for tokens, mask in sequences for token in tokens[~mask]} == {7}
    assert all(
        len(tokens) == 16 and not tokens.flags.owndata for tokens, _ in sequences
    )
    with pytest.raises(ConfigurationError, match="already holds"):
        write_token_files(
            documents(spark, rows), vocabulary_path(WORD_ENDS), output_dir, layout
        )


def test_reader_with_open_files_is_picklable(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a few words")]),
        vocabulary_path(WORD_ENDS),
        str(tmp_path),
        TokenFileLayout(2),
    )
    reader = SequenceReader(str(tmp_path))
    tokens, _ = reader[0]
    assert np.array_equal(pickle.loads(pickle.dumps(reader))[0][0], tokens)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [(1, 0, 1, (70_000).to_bytes(4, "little"))])],
)
def test_token_files_support_empty_input_and_ids_above_16_bits(
    spark, tmp_path, rows, expected
):
    write_token_files(
        documents(spark, rows),
        vocabulary_path(WORD_ENDS),
        str(tmp_path),
        TokenFileLayout(end_id=70_000),
    )
    assert_rows_equal(read_documents(spark, str(tmp_path)), expected)
    assert len(SequenceReader(str(tmp_path))) == len(rows)

"""BPE encoding and decoding with a tokenization automaton.

The automaton's arcs are labelled with tokens, and it accepts only the tokenization of a word that BPE produces
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Encoding searches for the path
that matches a word, without ranking or applying merges. Decoding emits the labels along a path.
"""

import json
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from siltworks.errors import ConfigurationError
from siltworks.functions.columns import column
from siltworks.llm import batches
from siltworks.llm.batches import Arrays
from siltworks.llm.tokenizer import BYTE_TO_UNICODE, TokenizerFile

Merge = tuple[int, int, int]

_NO_TOKEN = -1
# Appended to each word if the vocabulary has an end-of-word suffix. No byte maps to a space, so it cannot collide.
_WORD_END = " "
_LETTER_BYTES = {char: byte for byte, char in BYTE_TO_UNICODE.items()}


class TokenAutomaton:
    """A DFA compiled from the merges of a BPE vocabulary.

    All arcs with the same label lead to the same state, and most states have an arc for most tokens. A state is
    therefore stored as its ranges of missing arcs, and `_target[token]` is the state after that token.
    """

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Iterable[Sequence[str]],
        word_end_suffix: str = "",
    ):
        id_merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        vocab_size = max(vocabulary.values()) + 1
        self._word_end = _WORD_END if word_end_suffix else ""
        labels = {
            token: label for label, token in vocabulary.items() if len(label) == 1
        }
        if word_end_suffix:
            labels |= {
                vocabulary[char + word_end_suffix]: char + _WORD_END
                for char in labels.values()
            }
        self._arc, range_ends = _number_tokens_preorder(
            list(labels), id_merges, vocab_size
        )
        self._target = [array("i")] * vocab_size
        for merge in id_merges:
            self._add_gadget(merge, labels, range_ends)
        self._index_spellings(labels, vocab_size)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether BPE could produce this token sequence."""
        return all(map(self._has_arc, tokens, tokens[1:]))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        tokens, offsets = [], [0]
        for word in batches.to_python_strings(words):
            tokens += self._path(word + self._word_end)
            offsets.append(len(tokens))
        return batches.to_lists(np.array(tokens, np.int32), np.array(offsets))

    def _path(self, word: str) -> list[int]:
        """Return the token ids on the word's unique path, using greedy longest match with backtracking.

        Each prefix also has a unique path, so no position is reached twice and the time is linear in the word length.
        """
        longest = self._longest
        shorter = self._shorter
        lengths = self._lengths
        target = self._target
        arc = self._arc
        path, position, word_length = [], 0, len(word)
        while position < word_length:
            token = _NO_TOKEN
            for end in range(position + 1, word_length + 1):
                if (candidate := longest.get(word[position:end])) is None:
                    break
                token = candidate
            while token == _NO_TOKEN or (
                path and bisect_right(target[path[-1]], arc[token]) & 1
            ):
                if token == _NO_TOKEN:
                    if not path:
                        raise ConfigurationError(
                            f"The vocabulary lacks a letter of {word[:40]!r}."
                        )
                    token = path.pop()
                    position -= lengths[token]
                token = shorter[token]
            path.append(token)
            position += lengths[token]
        return path

    def _has_arc(self, prev_token: int, token: int) -> bool:
        return not bisect_right(self._target[prev_token], self._arc[token]) & 1

    def _add_gadget(
        self, merge: Merge, labels: dict[int, str], range_ends: list[int]
    ) -> None:
        """Add a `merged` arc for every `left right` path, and redirect `left` to a copy of its state without `right`.

        The copy also excludes the tokens that later merges build from `right`, which make up the rest of its range.
        A merge whose tokens can never be adjacent adds no arcs.
        """
        left, right, merged = merge
        if left in labels and right in labels and self._has_arc(left, right):
            labels[merged] = labels[left] + labels[right]
            self._target[merged] = self._target[right]
            self._target[left] = _add_range(
                self._target[left], self._arc[right], range_ends[right]
            )
        range_ends[left] = self._arc[merged]

    def _index_spellings(self, labels: dict[int, str], vocab_size: int) -> None:
        """Index the longest matching token for every label prefix, and the next shorter match for every token."""
        self._longest, self._shorter, self._lengths = (
            {"": _NO_TOKEN},
            [_NO_TOKEN] * vocab_size,
            [0] * vocab_size,
        )
        for token, label in sorted(labels.items(), key=lambda item: len(item[1])):
            for end in range(1, len(label)):
                self._longest.setdefault(label[:end], self._longest[label[: end - 1]])
            self._longest[label] = token
            self._shorter[token], self._lengths[token] = self._longest[label[:-1]], len(
                label
            )


class ArcLabels:
    """Maps token ids to their output. If the tokenizer file has no decoder, token strings are joined with spaces."""

    def __init__(self, names: dict[str, int], decoder: dict | None):
        if decoder and decoder["type"] != "ByteLevel":
            raise ConfigurationError(f"The decoder {decoder['type']} is not supported.")
        self._emits_bytes = bool(decoder)
        labels = {
            token: _label_bytes(label) if decoder else label.encode()
            for label, token in names.items()
        }
        self._labels = pa.array(map(labels.get, range(max(labels) + 2)), pa.binary())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        tokens, offsets = batches.from_lists(token_ids)
        unknown_id = len(self._labels) - 1
        labels = self._labels.take(
            np.where((tokens >= 0) & (tokens < unknown_id), tokens, unknown_id).astype(
                np.int32
            )
        )
        if labels.null_count:
            labels, offsets = (
                labels.drop_null(),
                batches.sizes_to_offsets(np.asarray(labels.is_valid()))[offsets],
            )
        texts = pc.binary_join(
            batches.to_lists(labels, offsets), b"" if self._emits_bytes else b" "
        )
        if self._emits_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
        return texts.view(pa.string())


class BpeCodec:
    """Encodes and decodes columns to match the `tokenizers` library, without adding or skipping special tokens.

    Rows are processed independently with no shuffle, so duplicates are preserved and empty input gives empty output.
    Texts are not truncated. A null text or id list is treated as empty, and null or unknown ids are skipped. Other
    columns pass through unless an output column with the same name replaces them.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer = TokenizerFile.read(tokenizer_path)
        config = json.loads(tokenizer.definition)
        model = config["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        automaton = TokenAutomaton(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        # The size of both broadcasts depends only on the vocabulary.
        self._encoding = spark.sparkContext.broadcast((tokenizer, automaton))
        self._labels = spark.sparkContext.broadcast(
            ArcLabels(model["vocab"] | tokenizer.added_tokens, config["decoder"])
        )

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize `text_col` into a `token_ids` column."""
        return df.withColumn(
            "token_ids",
            batches.map_texts(df.sparkSession, text_col, self._encode, "array<int>"),
        )

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Decode `token_ids_col` into a `decoded` text column."""
        decoded = batches.map_column(
            df.sparkSession, column(token_ids_col), self._decode, "string"
        )
        return df.withColumn("decoded", decoded)

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in a single pass, adding `token_ids` and `decoded` columns."""
        return_type = "struct<token_ids: array<int>, decoded: string>"
        result_struct = batches.map_texts(
            df.sparkSession, text_col, self._round_trip, return_type
        )
        return batches.with_struct_fields(df, result_struct, ["token_ids", "decoded"])

    def _encode(self, texts: Arrays) -> Arrays:
        tokenizer, automaton = self._encoding.value
        return map(tokenizer.text_encoder(automaton.encode_words), texts)

    def _decode(self, token_ids: Arrays) -> Arrays:
        return map(self._labels.value.decode, token_ids)

    def _round_trip(self, texts: Arrays) -> Arrays:
        for ids in self._encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, self._labels.value.decode(ids)], ["token_ids", "decoded"]
            )


def _number_tokens_preorder(
    base_tokens: list[int], merges: list[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Number tokens in preorder, so each is followed by all its right extensions, latest merge first.

    Also returns the end of each token's range. With this ordering, a merge removes one contiguous range from a state.
    """
    seen = set(base_tokens)
    for left, right, merged in merges:
        if left not in seen or right not in seen or merged in seen:
            raise ConfigurationError(
                "Every merge has to make a new token from earlier ones."
            )
        seen.add(merged)
    subtree_sizes = [1] * vocab_size
    starts = [0] * vocab_size
    position = 0
    for left, _, merged in reversed(merges):
        starts[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
    for token in base_tokens:
        starts[token], position = position, position + subtree_sizes[token]
    for left, _, merged in merges:
        starts[merged] += starts[left]
    return starts, [start + size for start, size in zip(starts, subtree_sizes)]


def _add_range(bounds: array, start: int, end: int) -> array:
    """Merge a half-open range into sorted disjoint ranges, stored as alternating starts and ends."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]


def _label_bytes(label: str) -> bytes:
    return (
        bytes(map(_LETTER_BYTES.get, label))
        if _LETTER_BYTES.keys() >= set(label)
        else label.encode()
    )

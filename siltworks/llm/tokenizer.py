"""Load byte-level BPE tokenizer files in the `tokenizers` format and encode texts word by word.

BPE never merges across words, so each task encodes a distinct word once and reuses the cached token ids.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siltworks.errors import ConfigurationError
from siltworks.llm.batches import sizes_to_offsets, to_python_strings, to_lists
from siltworks.llm.words import WordCache, Words

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + index) for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Standard preprocessing for vocabularies with an end-of-word suffix: NFC-normalize, lowercase and drop whitespace.
_WORD_END_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_END_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
# Equivalent fast path for printable ASCII and Latin-1 letters, which behave the same in every Unicode version.
_LATIN_RUN = re.compile("[!-~À-ÿ]+")
_LATIN_WORD = re.compile("[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^a-zß-öø-ÿ0-9]+")
# Prefix that distinguishes an added token from an identical regular word. Safe because no byte maps to a space.
_ADDED_TOKEN_MARKER = " "
_WORDS_PER_CALL = 512

TOKEN_LIST_TYPE = pa.list_(pa.int32())
Encoder = Callable[[pa.Array], pa.ListArray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


class TokenizerFile:
    """A parsed `tokenizer.json`. Its truncation, padding and post-processing settings are ignored."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        self.definition = definition
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.vocabulary_size = (
            max([*config["model"]["vocab"].values(), *self.added_tokens.values()]) + 1
        )
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._drops_white_space = (
            config["normalizer"] == _WORD_END_NORMALIZER
            and config["pre_tokenizer"] == _WORD_END_PRE_TOKENIZER
            and not re.search(r"\s", "".join(self.added_tokens))
        )

    @classmethod
    def read(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def text_encoder(self, encode_words: Encoder | None = None) -> Encoder:
        """Return a function that encodes texts as token ids, using its own caches.

        `encode_words` receives distinct words mapped through `BYTE_TO_UNICODE`. It defaults to the library's BPE model.
        """
        encode_words = encode_words or self._encode_with_library
        word_cache = WordCache(lambda words: self._encode_marked(words, encode_words))

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            words = self._pre_split(texts)
            return words.expand(word_cache(words.distinct))

        segment_cache = WordCache(encode_texts)

        def encode_by_segment(texts: pa.Array) -> pa.ListArray:
            segments = Words.split(texts)
            return segments.expand(segment_cache(segments.distinct))

        return encode_by_segment if self._drops_white_space else encode_texts

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _pre_split(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into normalized words and marker-prefixed added tokens."""
        words, offsets = [], [0]
        for text in to_python_strings(texts):
            if (
                not self._drops_white_space
                or not _LATIN_RUN.fullmatch(text)
                or self._added_pattern.search(text)
            ):
                words += self._split_with_library(text)
            elif text.isascii():
                words += _LATIN_WORD.findall(text.lower())
            else:
                words += map(_byte_level_encode, _LATIN_WORD.findall(text.lower()))
            offsets.append(len(words))
        return Words.of(to_lists(pa.array(words, pa.string()), np.array(offsets)))

    def _split_with_library(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        words = []
        for part in filter(None, self._added_pattern.split(text)):
            if part in self.added_tokens:
                words.append(_ADDED_TOKEN_MARKER + part)
            else:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                words += (
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words

    def _encode_marked(self, words: pa.Array, encode_words: Encoder) -> pa.ListArray:
        is_added = np.asarray(pc.starts_with(words, _ADDED_TOKEN_MARKER))
        added_ids = [
            [self.added_tokens[word.removeprefix(_ADDED_TOKEN_MARKER)]]
            for word in words.filter(is_added).to_pylist()
        ]
        combined_ids = pa.concat_arrays(
            [
                encode_words(words.filter(~is_added)),
                pa.array(added_ids, TOKEN_LIST_TYPE),
            ]
        )
        return combined_ids.take(
            np.argsort(np.argsort(is_added, kind="stable"), kind="stable")
        )

    def _encode_with_library(self, words: pa.Array) -> pa.ListArray:
        bpe_tokenizer = Tokenizer(self._library.model)
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = to_python_strings(words[start : start + _WORDS_PER_CALL])
            encoding = bpe_tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        return to_lists(np.array(ids, np.int32), sizes_to_offsets(token_counts))


def _byte_level_encode(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ConfigurationError("Only byte-level BPE tokenizers are supported.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ConfigurationError(
            f"The tokenizer options {', '.join(unsupported)} are not supported."
        )

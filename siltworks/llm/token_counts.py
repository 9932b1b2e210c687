"""Linear-time WordPiece token counting, without materializing the tokens.

The vocabulary is stored in a trie with failure links, as in Song et al., "Fast WordPiece Tokenization" (2021). That
algorithm emits a list of tokens on each failure (the failure pops); this one only adds the length of that list.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from siltworks.llm.batches import (
    Arrays,
    map_texts,
    to_python_strings,
    with_struct_fields,
)
from siltworks.llm.words import WordCache, Words

CONTINUATION = "##"
_SENTENCEPIECE_WORD_START = "▁"
_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]
# Trie roots for word-initial and continuation pieces, and the sentinel for a null failure link.
_START, _CONTINUE, _STUCK = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Load a vocabulary in WordPiece notation from a SentencePiece `.model` or a file with one piece per line."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=path)
    piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return [
        (
            piece[1:]
            if piece.startswith(_SENTENCEPIECE_WORD_START)
            else CONTINUATION + piece
        )
        for piece in map(model.id_to_piece, piece_ids)
    ]


class LongestMatchAutomaton:
    """Counts a word's tokens under greedy longest-match tokenization, reading each character once."""

    def __init__(self, vocab: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocab if piece}
        self._failure, self._popped = [_STUCK] * len(self._children), [0] * len(
            self._children
        )
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._after_failure(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of tokens, or 0 if greedy matching cannot tokenize the word."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, total = _START, 0
        for char in word:
            while char not in children[node]:
                node, total = failure_links[node], total + pop_counts[node]
                if node == _STUCK:
                    return 0
            node = children[node][char]
        while node not in (_CONTINUE, _STUCK):
            node, total = failure_links[node], total + pop_counts[node]
        return total if node == _CONTINUE else 0

    def count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(self.count, to_python_strings(words)), np.int32, len(words))
        )

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUATION) and piece != CONTINUATION
        node = _CONTINUE if is_continuation else _START
        for char in piece.removeprefix(CONTINUATION) if is_continuation else piece:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
            node = self._children[node][char]
        return node

    def _after_failure(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links from `node` until `char` matches; return the next node and number of tokens popped."""
        total = 0
        while True:
            node, total = self._failure[node], total + self._popped[node]
            if node == _STUCK:
                return _STUCK, 0
            if char in self._children[node]:
                return self._children[node][char], total


def count_tokens(
    docs: DataFrame, vocab: Iterable[str], text: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`, splitting words on ASCII whitespace.

    A word that cannot be tokenized counts as one unknown token. Neither words nor texts have a length limit, and all
    three counts are 0 for null or empty text. Rows are counted independently without a shuffle, so duplicates are
    preserved and empty input stays empty. Columns with those three names are overwritten; all others pass through.
    """
    # The size of the broadcast depends only on the vocabulary.
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatchAutomaton(vocab))

    def compute_counts(arrays: Arrays) -> Arrays:
        count_pieces = WordCache(automaton.value.count_words)
        for words in map(Words.split, arrays):
            n_pieces = count_pieces(words.distinct).to_numpy()
            unknown = words.total(n_pieces == 0)
            yield pa.StructArray.from_arrays(
                [words.counts, words.total(n_pieces) + unknown, unknown], _COUNT_COLUMNS
            )

    counts = map_texts(
        docs.sparkSession,
        text,
        compute_counts,
        "struct<n_words: long, n_tokens: long, n_unknown: long>",
    )
    return with_struct_fields(docs, counts, _COUNT_COLUMNS)

"""Character class counts per text."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from siltworks.llm.training import share

SYMBOLS = "".join(sorted(set(string.punctuation).difference(""".,;:!?'"()-""")))


@dataclass(frozen=True)
class ByteCounts:
    """UTF-8 byte histograms, with one row per text."""

    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return cls(
            np.array(
                [
                    np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    for text in encoded
                ]
            )
        )

    @property
    def beyond_ascii(self) -> np.ndarray:
        """The number of non-ASCII characters per text, counted by their UTF-8 lead bytes."""
        return self.counts[:, 0xC0:].sum(axis=1)

    @property
    def characters(self) -> np.ndarray:
        return self.counts[:, :0x80].sum(axis=1) + self.beyond_ascii

    @property
    def capital_share(self) -> np.ndarray:
        return share(
            self.count(string.ascii_uppercase), self.count(string.ascii_letters)
        )

    @property
    def entropy(self) -> np.ndarray:
        probs = share(self.counts, self.counts.sum(axis=1, keepdims=True))
        return -(probs * np.log2(probs, out=np.zeros_like(probs), where=probs > 0)).sum(
            axis=1
        )

    def count(self, ascii_characters: str) -> np.ndarray:
        return self.counts[:, list(ascii_characters.encode())].sum(axis=1)

    def rate(self, ascii_characters: str) -> np.ndarray:
        return share(self.count(ascii_characters), self.characters)

"""Vectorized word and character hashing, processed in blocks to bound memory usage."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BLOCK_CHARS = 1 << 16

_SPACE, _WORD, _SYMBOL = range(3)
# Nearly all Unicode characters above this code point are ideographs.
_IDEOGRAPHS = 0x20000
# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _split_text(text: str) -> Iterator[str]:
    """Split text into chunks of at most ``BLOCK_CHARS`` characters, breaking at a space where possible."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        last_space = text.rfind(" ", start + 1, start + BLOCK_CHARS)
        stop = last_space if last_space > 0 else start + BLOCK_CHARS
        yield text[start:stop]
        start = stop
    yield text[start:]


def iter_code_point_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(code_points, text_indices)`` blocks for ``texts``, appending a space to each text."""
    chunks, text_indices, block_size = [], [], 0

    def build_block() -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            (" ".join(chunks) + " ").encode("utf-32-le"), np.uint32
        )
        return code_points, np.repeat(
            text_indices, [len(chunk) + 1 for chunk in chunks]
        )

    for index, text in enumerate(texts):
        for chunk in _split_text(text):
            # Chunks of the same text never share a block, so its n-grams don't depend on adjacent texts.
            if chunks and (
                block_size + len(chunk) > BLOCK_CHARS or text_indices[-1] == index
            ):
                yield build_block()
                chunks, text_indices, block_size = [], [], 0
            chunks.append(chunk)
            text_indices.append(index)
            block_size += len(chunk) + 1
    if chunks:
        yield build_block()


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER
    hashes = (hashes ^ (hashes >> np.uint64(29))) * MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


class Grams(NamedTuple):
    """N-gram ``hashes`` in text order, with the index of each source text in ``owners``."""

    owners: np.ndarray
    hashes: np.ndarray

    def pairs(self) -> "Grams":
        """Hash each pair of adjacent n-grams within the same text."""
        same_text = self.owners[:-1] == self.owners[1:]
        return Grams(
            self.owners[1:][same_text],
            mix_hashes(self.hashes[:-1] * MULTIPLIER + self.hashes[1:])[same_text],
        )


class WordHasher:
    """Hashing tokenizer. A token is a run of letters, marks and digits, or a run of other symbols."""

    def __init__(self):
        self._kinds = np.full(0x110000, _WORD, np.uint8)
        self._kinds[:_IDEOGRAPHS] = [
            (
                _SPACE
                if char.isspace()
                else _WORD if unicodedata.category(char)[0] in "LMN" else _SYMBOL
            )
            for char in map(chr, range(_IDEOGRAPHS))
        ]
        inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
        self._powers = np.cumprod(np.full(BLOCK_CHARS + 1, MULTIPLIER))
        self._inverse_powers = np.cumprod(np.full(BLOCK_CHARS + 1, inverse))

    def tokens(
        self, texts: Sequence[str], stem_length: int = 0
    ) -> Iterator[tuple[Grams, Grams | None]]:
        """Yield each block's token hashes and, if ``stem_length`` is set, prefix hashes for tokens exceeding it."""
        for code_points, text_indices in iter_code_point_blocks(texts):
            char_classes = self._kinds[code_points]
            boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.uint8(_SPACE)))
            is_token = char_classes[boundaries[:-1]] != _SPACE
            starts = boundaries[:-1][is_token]
            stops = boundaries[1:][is_token]
            # Polynomial prefix sums give the rolling hash of any span with a single subtraction.
            prefix_sums = np.concatenate(
                [
                    np.zeros(1, np.uint64),
                    np.cumsum(code_points * self._powers[: len(code_points)]),
                ]
            )
            words = Grams(text_indices[starts], self._hash(prefix_sums, starts, stops))
            if not stem_length:
                yield words, None
                continue
            starts = starts[stops - starts > stem_length]
            yield words, Grams(
                text_indices[starts],
                ~self._hash(prefix_sums, starts, starts + stem_length),
            )

    def _hash(
        self, prefix_sums: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return mix_hashes(
            (prefix_sums[stops] - prefix_sums[starts]) * self._inverse_powers[starts]
        )

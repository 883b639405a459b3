"""Vectorized word tokenization and hashing for batches of texts."""

import string

import numpy as np

from pulselake.llm.arrays import GOLDEN_GAMMA, sliding_uint64, expand_counts, mix64

_WORD_BYTES = frozenset((string.digits + string.ascii_lowercase).encode()) | frozenset(
    range(0x80, 0x100)
)
_GAP, _WORD, _MARK = range(3)


class Words:
    """Tokenized UTF-8 texts. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Each ASCII character in ``punctuation`` is treated as a separate word. Word i is ``data[starts[i]:ends[i]]``,
    and text j contains words ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(self, texts: list[bytes], punctuation: bytes = b"") -> None:
        self.data = b"\0".join([b"", *texts, b""]).lower()
        class_table = bytes(
            _WORD if byte in _WORD_BYTES else _MARK if byte in punctuation else _GAP
            for byte in range(256)
        )
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_token_byte = byte_classes != _GAP
        is_continuation = (byte_classes[1:] & byte_classes[:-1]) == _WORD
        self.starts = np.flatnonzero(is_token_byte[1:] & ~is_continuation) + 1
        self.ends = np.flatnonzero(is_token_byte[:-1] & ~is_continuation) + 1
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)
        self._hash()

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, positions: np.ndarray | slice) -> list[bytes]:
        """Return the words at ``positions`` as bytes."""
        spans = zip(
            self.starts[positions].tolist(), self.ends[positions].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    def _hash(self) -> None:
        """Set ``heads`` to each word's first eight bytes and ``hashes`` to a hash of all its bytes."""
        byte_windows = sliding_uint64(self.data)
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        lengths = self.ends - self.starts
        self.heads = byte_windows[self.starts] & masks[np.minimum(lengths, 8)]
        self.hashes = mix64(self.heads)
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, block_indices = expand_counts(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[word_indices]
        byte_offsets = 8 * block_indices + 8
        tail_blocks = (
            byte_windows[self.starts[word_indices] + byte_offsets]
            & masks[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            self.hashes,
            word_indices,
            mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )

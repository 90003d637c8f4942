"""Word tokenization and character n-gram hashing for Arrow batches of full texts.

Words repeat, so each batch is dictionary-encoded first and expensive operations run once per distinct word.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from marketwake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_bytes,
    lengths_to_positions,
    unpack_bytes,
)

SLICE_BYTES = 2 << 20
SPACE = ord(" ")

# The multipliers of the SplitMix64 hash.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to a string or binary column, about `slice_bytes` bytes of whole values at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch, slice_bytes):
                yield function(batch[row_slice])
            _release_freed_memory()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each expression that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of about `slice_bytes` bytes each. A larger value is never split."""
    byte_offsets = unpack_bytes(values)[1][:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    return (
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(values)])
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a space after each text, and the text lengths including that space."""
    joined = " ".join([*texts.to_pylist(), ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy() + 1,
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of every code point, calling `classify` once per distinct character."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [classify(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


@dataclass(frozen=True)
class Words:
    """The lowercased, dictionary-encoded words of a batch of texts.

    `spelling` holds the code points of the distinct words, delimited by single spaces, and `widths` their lengths
    including one space. `codes` holds the word id of each token, and `lengths` the number of tokens in each text.
    """

    spelling: np.ndarray
    widths: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, categories: str = "LMN") -> "Words":
        """Tokenize into runs of characters in the given Unicode `categories`: letters, marks and numbers by default."""
        code_points, text_lengths = to_code_points(pc.utf8_lower(texts))
        word_mask = classify_code_points(
            code_points,
            lambda character: unicodedata.category(character)[0] in categories,
        ).view(bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_mask[ends] = True
        token_chars = code_points[word_mask]
        offsets = lengths_to_offsets(ends - starts + 1)
        token_chars[offsets[1:] - 1] = SPACE
        encoded = pack_bytes(token_chars, offsets).dictionary_encode()
        vocab_bytes, vocab_offsets = unpack_bytes(encoded.dictionary)
        return cls(
            spelling=np.insert(vocab_bytes.view(np.uint32), 0, SPACE).astype(np.uint64),
            widths=np.diff(vocab_offsets) // code_points.itemsize,
            codes=encoded.indices.to_numpy(),
            lengths=np.diff(np.searchsorted(starts, lengths_to_offsets(text_lengths))),
        )

    def __len__(self) -> int:
        return len(self.widths)

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        chars_with_position = self.spelling[1:] + (
            lengths_to_positions(self.widths).astype(np.uint64) << 32
        )
        return np.add.reduceat(
            _mix_hash(chars_with_position), lengths_to_offsets(self.widths)[:-1]
        ).view(np.int64)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and 64-bit hash of every character n-gram, padding each word with a space at both ends."""
        count = max(len(self.spelling) - size + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(size):
            hashes = (
                hashes + self.spelling[offset : offset + count]
            ) * HASH_MULTIPLIERS[0]
        word_ids = np.cumsum(self.spelling == SPACE) - 1
        within_word = (
            self.spelling != SPACE
            if size == 1
            else word_ids[:count] == word_ids[size - 2 : size - 2 + count]
        )
        return word_ids[:count][within_word], hashes[within_word].view(np.int64)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one row per distinct word, over the tokens of each text."""
        text_ids = lengths_to_parent_indices(self.lengths)
        sums = [
            np.bincount(text_ids, column[self.codes], len(self.lengths))
            for column in values.T
        ]
        return np.stack(sums, axis=1, dtype=float)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as arrays of text id, word id and count, ordered by text."""
        pairs, counts = np.unique(
            lengths_to_parent_indices(self.lengths) << 32 | self.codes,
            return_counts=True,
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _release_freed_memory() -> None:
    """Release unused memory. Spark reuses Python workers, so both pools would otherwise stay at their peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * HASH_MULTIPLIERS[1]
    return values ^ values >> 31

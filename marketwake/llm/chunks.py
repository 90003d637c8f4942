"""Tokenise a batch by deduplicating its chunks, where a chunk is roughly one word with its leading space.

Byte-level BPE pre-tokenises text with a pattern whose matches never continue from a word into a symbol, or from a
visible character into a space. Splitting at these boundaries therefore leaves the token ids unchanged, and each
distinct chunk needs to be encoded only once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marketwake.llm.arrays import concat_parts, pack_bytes, unpack_bytes
from marketwake.llm.text import SPACE

# Token ids are stored as contiguous little-endian uint32 values, the layout that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")

# Per-task memory budget for the cache of encoded chunks.
MEMO_BYTES = 32 << 20


class ChunkEncoder:
    """Encodes texts as packed token ids, calling `encode_chunks` only for chunks that are not cached."""

    def __init__(self, encode_chunks: Callable[[pa.Array], pa.Array]):
        self._encode_chunks = encode_chunks
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        data, text_offsets = unpack_bytes(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, pack_bytes(data, chunk_offsets)]
        ).dictionary_encode()
        new_chunks = dict_array.dictionary[num_cached:].cast(pa.large_string())
        self._chunks, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, self._encode_chunks(new_chunks)]
        )
        return concat_parts(
            self._ids,
            dict_array.indices[num_cached:],
            np.searchsorted(chunk_offsets, text_offsets),
        )

    def _forget(self) -> None:
        self._chunks = self._ids = pa.array([], pa.large_binary())


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets based only on ASCII bytes, since others may belong to a letter, symbol or whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_ascii, lowercased = data < 0x7F, data | 0x20
    # Exclude each text's first character so it cannot affect a trailing space in the previous text.
    is_visible = is_ascii & (data > SPACE) & ~is_boundary[:-1]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]
    is_boundary[1:-2] |= (data[1:-1] == SPACE) & (is_visible[:-2] | is_visible[2:])
    return np.flatnonzero(is_boundary)

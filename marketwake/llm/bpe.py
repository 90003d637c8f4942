"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that merging
the pair's bytes in isolation yields the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore takes
the longest match at each position and backtracks to shorter tokens only when an adjacent pair is incompatible.
"""

import base64
import math
import struct
import sys
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from marketwake.llm.arrays import concat_parts, unpack_bytes
from marketwake.llm.chunks import ID_TYPE, ChunkEncoder
from marketwake.llm.text import map_slices, sanitize_text

# Pre-tokenisation pattern for byte-level BPE: contractions, letters, numbers, punctuation and symbols, whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REMEMBERED_PAIRS = 250_000


def _find_unassigned_characters() -> frozenset[str]:
    """Return the letters and numbers known to the regex package but unassigned in Arrow's Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


UNASSIGNED_CHARACTERS = _find_unassigned_characters()


class BytePairCodec:
    """Encodes and decodes columns using a table of token ranks, where a token's rank is its id.

    Tokens are stored internally as Latin-1 strings because the Aho-Corasick automaton matches strings. Letters and
    numbers are classified by Arrow's Unicode version, which matches tiktoken's; the regex package uses a newer one.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._compatible: dict[tuple[str, str], bool] = {}

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a vocabulary with one Base64 token and its rank per line. The file need not exist on the executors."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as a binary of little-endian 32-bit token ids. Null or empty text yields an empty binary."""
        return map_slices(
            ChunkEncoder(self._encode_chunks), "binary", sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null yields an empty binary; an out-of-vocabulary id fails the job."""
        return map_slices(self._decode, "binary", coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and their `decoded` bytes, using one Python worker instead of two."""
        encoder = ChunkEncoder(self._encode_chunks)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return map_slices(
            encode_and_decode, "ids binary, decoded binary", sanitize_text(text)
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenise `text`, treating characters that are unassigned in Arrow's Unicode version as symbols."""
        if text.isascii() or UNASSIGNED_CHARACTERS.isdisjoint(text):
            return SPLIT_PATTERN.findall(text)
        masked_text = "".join(
            "\ufffd" if character in UNASSIGNED_CHARACTERS else character
            for character in text
        )
        return [
            text[slice(*match.span())] for match in SPLIT_PATTERN.finditer(masked_text)
        ]

    def encode_piece(self, data: bytes) -> list[int]:
        """Return the token ids for a single match of the split pattern."""
        piece = data.decode("latin-1")
        if piece in self._ranks:
            return [self._ranks[piece]]
        longest_match = [""] * len(piece)
        for end_index, token in self._automaton.iter(piece):
            longest_match[end_index + 1 - len(token)] = token

        # Only one compatible sequence reaches any position, so a dead-end position never needs to be revisited.
        is_dead_end = bytearray(len(piece) + 1)
        tokens, pos = [], 0
        while pos < len(piece):
            token = longest_match[pos]
            while token and (
                is_dead_end[pos + len(token)] or not self._may_follow(tokens, token)
            ):
                token = self._next_shorter(token)
            if token:
                longest_match[pos] = token
                tokens.append(token)
                pos += len(token)
            else:
                is_dead_end[pos] = True
                pos -= len(tokens.pop())
        return [self._ranks[token] for token in tokens]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(self._encode_chunk, chunks.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [
            token_id
            for piece in self.split(chunk)
            for token_id in self.encode_piece(piece.encode())
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or self._tokens.is_null().take(ids).true_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return concat_parts(self._tokens, ids, offsets // ID_TYPE.itemsize)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    def _next_shorter(self, token: str) -> str:
        """Return the longest proper prefix of `token` in the vocabulary, or an empty string for a single byte."""
        token = token[:-1]
        while token and token not in self._ranks:
            token = token[:-1]
        return token

    def _may_follow(self, tokens: list[str], token: str) -> bool:
        if not tokens:
            return self._is_reachable(token)
        pair = tokens[-1], token
        is_compatible = self._compatible.get(pair)
        if is_compatible is None:
            if len(self._compatible) >= REMEMBERED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[pair] = self._is_reachable(
                token
            ) and self._stay_apart(*pair)
        return is_compatible

    def _is_reachable(self, token: str) -> bool:
        """Return whether applying the merges to the token's bytes produces the token itself."""
        return self._history(token)[-1][0] == token

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in rank order and return whether no cross-boundary merge takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_rank), (head, _, right_rank) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, tail, left_rank = next(left_steps)
            else:
                head, _, right_rank = next(right_steps)

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, rank of the next merge) for each step of merging the token's bytes."""
        if token not in self._histories:
            parts, steps = list(token), []
            while True:
                merges = [
                    (self._ranks.get(a + b, math.inf), i)
                    for i, (a, b) in enumerate(zip(parts, parts[1:]))
                ]
                rank, pos = min(merges, default=(math.inf, 0))
                steps.append((parts[0], parts[-1], rank))
                if rank == math.inf:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._histories[token] = steps
        return self._histories[token]

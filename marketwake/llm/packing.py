"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length.

Implements best-fit packing (Ding et al., 2024) over the whole corpus. Spark counts the pieces of each length, the plan
is computed from that histogram alone, and each piece looks up its placement by its index among pieces of equal length.
"""

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketwake.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes
from marketwake.llm.best_fit import Placement, plan_best_fit
from marketwake.llm.chunks import ID_TYPE, ChunkEncoder
from marketwake.llm.frames import join_lookup
from marketwake.llm.text import map_slices, sanitize_text
from marketwake.workspace import materialize

SEQUENCE_TOKENS = 2048
SLICE_BYTES = 4 << 20

# Byte-level BPE alphabet: visible Latin-1 characters map to themselves, other bytes to code points from U+0100 upwards.
IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(
    IS_VISIBLE, np.arange(256), 255 + np.cumsum(~IS_VISIBLE)
).astype("<u2")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` file. The file need not exist on the executors."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        has_non_special_added_tokens = not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            tokenizer.normalizer
            or has_non_special_added_tokens
            or not is_plain_byte_level
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids (empty for null). Special token strings are encoded as plain text."""
        return map_slices(
            ChunkEncoder(self._encode_chunks),
            "binary",
            sanitize_text(text),
            SLICE_BYTES,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as packed token ids.

        Most chunks are a single word and are passed directly to the BPE model, at a third of the cost of a full
        encoding. Tokens cover a chunk's bytes exactly, so chunk boundaries are recovered from the token byte lengths.
        """
        data, offsets = unpack_bytes(chunks)
        byte_level_text = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize_word = self._tokenizer.model.tokenize
        word_mask = (
            pc.match_substring_regex(chunks, r"\A ?\pL+\z")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        token_ids = []
        for is_word, (start, end) in zip(word_mask, pairwise(offsets.tolist())):
            if is_word:
                token_ids += [
                    token.id for token in tokenize_word(byte_level_text[start:end])
                ]
            else:
                token_ids += self._tokenizer.encode(
                    data[start:end].tobytes().decode(), add_special_tokens=False
                ).ids
        ids = np.array(token_ids, ID_TYPE)
        return pack_bytes(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._tokenizer.id_to_token(i) or "")
                for i in range(self._tokenizer.get_vocab_size())
            ]
        )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: ByteLevelTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise `documents` (doc_id, text), append `end_id` to each, and split those longer than `capacity` tokens.

    Returns `doc_id`, a 0-based `piece` index, `start`, `length` and the packed `ids`. Only a document's first piece can
    be shorter than `capacity`. A null or empty text yields just `end_id`. Every row is treated as a separate document,
    even if its `doc_id` is null or duplicated.
    """
    ids = concat(tokenizer.encode("text"), lit(np.array(end_id, ID_TYPE).tobytes()))
    end = col("tokens") - (col("last_piece") - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return (
        documents.select("doc_id", ids.alias("ids"))
        .withColumn("tokens", expr(f"length(ids) div {ID_TYPE.itemsize}"))
        .withColumn("last_piece", expr(f"CAST((tokens - 1) div {capacity} AS int)"))
        .withColumn("piece", explode(sequence(lit(0), "last_piece")))
        .withColumns({"start": start, "length": end - start})
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            substring(
                "ids",
                col("start") * ID_TYPE.itemsize + 1,
                col("length") * ID_TYPE.itemsize,
            ).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces`, whose `length` must be from 1 to `capacity`.

    Existing columns with those two names are replaced; all others are preserved. Pieces are never shuffled by length
    alone: each partition numbers its own rows and only the counts are aggregated, so a very common length does not
    cause skew. The placement of equal-length pieces depends on the partitioning.
    """
    numbered = materialize(
        pieces.drop("sequence_id", "offset")
        .select(col("length").cast("long").alias("length"), struct("*").alias("piece"))
        .sortWithinPartitions("length")
        .withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = materialize(
        numbered.groupBy("length", "task").agg(
            count("*").alias("size"), F.min("serial").alias("first")
        )
    )
    length_counts = dict(partition_stats.groupBy("length").agg(F.sum("size")).collect())
    placements = np.array(
        list(plan_best_fit(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    # Safe to collect and broadcast: the capacity bounds both the number of distinct lengths and the plan size.
    plan = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(dict(zip(Placement._fields, placements.T)))
        )
    )

    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("size")
    partition_offsets = partition_stats.select(
        "length", "task", (preceding_count - col("first")).alias("shift")
    )
    index_in_placement = col("serial") + col("shift") - col("first_item")
    return (
        join_lookup(numbered, partition_offsets, ["length", "task"], "inner")
        .join(plan, "length")
        .withColumn("nth", index_in_placement)
        .filter("nth >= 0 AND nth < count")
        .selectExpr(
            "piece.*",
            "first_bin + nth div per_bin AS sequence_id",
            "first_offset + nth % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and the start `offsets` of its pieces."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )

"""Near-duplicate clustering of texts whose 64-bit SimHash fingerprints are within Hamming distance three.

A fingerprint is split into three segments, and each is Golay-decoded to a few indices that tolerate two bit flips.
Three differing bits can be distributed in two ways, each covered by its own bucket keys:

- One segment matches and the next differs in at most two bits. Key: the matching segment and an index of the next.
- Every segment differs in one bit, so the second and third each have a matching half. Key: those halves and an
  index of the first.

Near-duplicate fingerprints therefore always share one of about 35 keys of at least 32 bits, so no pair is missed.

A large group of near-duplicates matches on whole segments, which skews the buckets and would make pairwise
comparison quadratic. Members of an oversized bucket are rebucketed under finer keys instead. Each fine key omits four
of the 16 hex digits, and any three digits are omitted together by some key, so these keys miss no pair either. At
most 65,536 fingerprints can share a fine key, regardless of the group's size.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations, product, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from marketwake.llm import golay
from marketwake.llm.buckets import (
    map_tiles,
    find_candidate_buckets,
    min_reachable_ids,
    tiles,
    union_links,
)
from marketwake.llm.frames import document_key, with_document_key, join_lookup
from marketwake.llm.text import map_slices, sanitize_text
from marketwake.operators.ranking import top_n_per_group
from marketwake.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The bit offset and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

# The hex digit positions each fine key omits. Any three positions are covered by the set that adds their XOR.
FREE_DIGITS = [
    digits for digits in combinations(range(16), 4) if not reduce(xor, digits)
]

BucketKeys = Iterator[tuple[np.ndarray, np.ndarray]]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text: the bitwise majority of its word shingles' XXH64 hashes, repeats included.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words is a single
    shingle, and a null text or one without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = [
            _compute_simhash_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return map_slices(fingerprint_batch, "long", sanitize_text(text))


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `key`, `doc_id`, `fingerprint` and `component_id` of each row of `documents` (doc_id, text).

    The component id is the smallest `doc_id` in the row's connected component. Duplicate rows are preserved. Rows with
    a null id are clustered like any other, and a cluster with only null ids has a null component id.
    """
    return _cluster_documents(documents, shingle_words, max_distance).withColumn(
        "component_id", col("component_id.doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the one with the smallest `doc_id`, nulls last."""
    clusters = _cluster_documents(documents, shingle_words, max_distance)
    canonical_keys = (
        clusters.filter(col("component_id") == _dedup_sort_key())
        .select("key")
        .distinct()
    )
    # Match the join key types exactly: even a nullability mismatch adds a cast, which shuffles the texts a second time.
    keyed = with_document_key(documents).withColumn(
        "key", col("key").cast(canonical_keys.schema["key"].dataType)
    )
    tiebreaker = xxhash64(col("document").dropFields("text").cast("string"))
    deduplicated = top_n_per_group(keyed, ["key"], [tiebreaker], 1, "copy")
    return deduplicated.join(canonical_keys.hint("shuffle_hash"), "key").select(
        "document.*"
    )


def cluster_fingerprints(
    rows: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = 512,
    crowd_size: int = 16_384,
) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component, to `rows` (id, fingerprint).

    The input is read twice. Identical fingerprints collapse into one node, so exact duplicates cost no more than a
    single text. A bucket is oversized if it has more than `crowd_size` nodes. Both `crowd_size` and `slice_size`
    affect only performance, never the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all links only up to a distance of {MAX_DISTANCE}"
        )
    nodes = materialize(
        rows.groupBy(col("fingerprint").alias("node")).agg(
            F.min("id").alias("first_id")
        )
    )
    find_links = partial(_find_spanning_links, max_distance=max_distance)
    links = map_tiles(
        build_candidate_tiles(nodes, slice_size, crowd_size),
        find_links,
        "source long, target long",
    )
    components = nodes.join(min_reachable_ids(nodes, links), "node", "left").select(
        col("node").alias("fingerprint"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return join_lookup(rows, components, "fingerprint")


def build_candidate_tiles(
    nodes: DataFrame, slice_size: int, crowd_size: int
) -> DataFrame:
    """Build tiles whose candidate pairs include every pair of fingerprints (`node`) within Hamming distance three."""
    entries = _build_bucket_entries(nodes, fuzzy_keys)
    buckets = materialize(find_candidate_buckets(entries))
    is_oversized = col("open") > crowd_size
    coarse_tiles = tiles(entries, buckets.filter(~is_oversized), slice_size)
    oversized_buckets = buckets.filter(is_oversized).select("bucket")
    if oversized_buckets.isEmpty():
        return coarse_tiles
    skewed_nodes = materialize(
        join_lookup(entries, oversized_buckets, "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    # Each 8-byte fingerprint expands to 140 keys, so a low file count must not limit parallelism.
    num_partitions = max(
        len(skewed_nodes.inputFiles()),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    fine_entries = _build_bucket_entries(
        skewed_nodes.repartition(num_partitions, "node"), fine_keys
    )
    return coarse_tiles.unionByName(
        tiles(fine_entries, find_candidate_buckets(fine_entries), slice_size)
    )


def fuzzy_keys(fingerprints: np.ndarray) -> BucketKeys:
    """Yield positions in `fingerprints` and their bucket keys for each of the seven hash tables."""

    def extract_bits(offset: int, width: int) -> np.ndarray:
        return fingerprints >> offset & (1 << width) - 1

    def split_segment(offset: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        return extract_bits(offset, width // 2), extract_bits(
            offset + width // 2, width - width // 2
        )

    segments = [extract_bits(*segment) for segment in SEGMENTS]
    decoded = [golay.find_nearby_codewords(segment) for segment in segments]
    tables = list(zip(segments, decoded[1:] + decoded[:1]))
    tables += [
        (a << 16 | b, decoded[0])
        for a, b in product(split_segment(*SEGMENTS[1]), split_segment(*SEGMENTS[2]))
    ]
    for table_id, (exact_bits, (positions, indices)) in enumerate(tables):
        yield positions, table_id << 48 | exact_bits[
            positions
        ] << golay.INDEX_BITS | indices


def fine_keys(fingerprints: np.ndarray) -> BucketKeys:
    """Yield positions and bucket keys for each set in `FREE_DIGITS`, negative to avoid collisions with fuzzy keys."""
    digits = [fingerprints >> 4 * digit & 15 for digit in range(16)]
    positions = np.arange(len(fingerprints))
    for table_id, free_digits in enumerate(FREE_DIGITS):
        fixed_digits = (
            values for digit, values in enumerate(digits) if digit not in free_digits
        )
        yield positions, ~reduce(
            lambda key, values: key << 4 | values, fixed_digits, table_id
        )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = documents.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    clusters = cluster_fingerprints(
        materialize(fingerprints).withColumn("id", _dedup_sort_key()), max_distance
    )
    return clusters.select("key", "key.doc_id", "fingerprint", "component_id")


def _dedup_sort_key() -> Column:
    return struct(
        col("key.doc_id").isNull().alias("lacks_id"), "key.doc_id", "key.text_hash"
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
        > len(hashes) // 2
    )


def _build_bucket_entries(
    nodes: DataFrame, key_func: Callable[[np.ndarray], BucketKeys]
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            for positions, keys in key_func(fingerprints):
                yield pa.record_batch({"bucket": keys, "node": fingerprints[positions]})

    return nodes.select("node").mapInArrow(assign_buckets, "bucket long, node long")


def _find_spanning_links(
    rows: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches, comparing each row with the one `step` rows ahead in the same tile."""
    nodes = rows["node"].to_numpy()
    sides = rows["side"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(rows))
    left = np.arange(len(rows))
    step = 1
    while len(left := left[left + step < tile_ends[left]]):
        within_distance = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + step])
            <= max_distance
        ]
        linked = within_distance[
            sides[within_distance] == -sides[within_distance + step]
        ]
        union_links(roots, linked, linked + step)
        step += 1
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch(
        {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
    )

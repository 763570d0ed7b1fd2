"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

The method is from Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
If a fingerprint is split into ``b`` blocks, two that differ in at most ``k`` bits agree on at least
``b - k`` whole blocks. Joining on each combination of ``b - k`` blocks therefore makes every
near-duplicate pair a candidate, and candidates are then verified by Hamming distance.

Identical fingerprints are deduplicated first. Skewed buckets are split into tiles, and the tile
pairs are distributed across tasks. Tasks emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from starloom.llm.columns import (
    column,
    split_by_size,
    apply_chunked_kernel,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from starloom.llm.texts import TextBuffer, lengths_to_offsets, concat_ranges
from starloom.operators.components import resolve_connected_components
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint, materialize

HASH_SEED = 42
TILE_SIZE = 2048

# Blocks are added to the join key until a bucket's expected size is at most this many fingerprints.
_BUCKET_SIZE = 256
_MAX_KEY_BLOCKS = 4

# Per-task memory limits: shingles to hash, pairs to compare, and edges awaiting compaction.
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19
_MAX_BUFFERED_EDGES = 1 << 18

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(
    documents: DataFrame, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add a ``fingerprint`` column with the text's 64-bit SimHash as a signed long.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased, joined by single spaces and
    hashed with XXH64. Duplicate shingles are counted, and a text with fewer words is one shingle.
    A bit is 1 if it is set in more than half of the hashes, so a tie gives 0. Null texts and texts
    without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_struct_fields(
        documents, apply_chunked_kernel(kernel, "fingerprint long", sanitize_utf8(text))
    )


def fingerprint_hex(fingerprint: str = "fingerprint") -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(column(fingerprint)), 16, "0"))


def cluster_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return one row per document with its ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum key in the document's connected component. Duplicate rows are
    preserved. Rows with a null key are clustered like any other, but ``component_id`` is null only
    if every key in the component is null.
    """
    keyed_df = documents.select(column(key).alias("member"), column(text).alias("text"))
    members_df = materialize(
        with_fingerprints(keyed_df, "text", shingle_words).drop("text")
    )
    return _with_component_min(members_df, max_distance).select(
        col("member").alias(key), "fingerprint", col("lowest").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep only the row with the lowest key in each ``cluster_near_duplicates`` cluster.

    Null keys sort last, and duplicate rows are reduced to one. Null texts and texts without words
    all fall in one cluster. Texts are not shuffled if the rows to drop are few enough to broadcast.
    """
    row_id = struct(
        column(key).isNull().alias("no_key"),
        column(key).alias("key"),
        xxhash64(column(text)).alias("content"),
    )
    keyed_df = documents.select(row_id.alias("member"), column(text).alias("text"))
    members_df = materialize(
        with_fingerprints(keyed_df, "text", shingle_words).drop("text")
    )
    member_col = temp_column_name("member")
    duplicates_df = checkpoint(
        _with_component_min(members_df, max_distance)
        .groupBy(col("member").alias(member_col), expr("member = lowest AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    join_condition = row_id == col(member_col)
    unique_df = documents.join(
        broadcast_if_small(duplicates_df.select(member_col)),
        join_condition,
        "left_anti",
    )
    repeated_ids_df = duplicates_df.filter("stays").select(member_col)
    if repeated_ids_df.isEmpty():
        return unique_df
    repeated_rows_df = documents.join(
        broadcast_if_small(repeated_ids_df), join_condition
    )
    return unique_df.union(
        repeated_rows_df.dropDuplicates([member_col]).drop(member_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_blocks: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (``high``, ``low``) edges with the same connectivity as all near-duplicate pairs.

    ``key_blocks`` is the number of blocks in a join key. More blocks mean more replication of each
    fingerprint but smaller buckets. By default it is chosen from the number of fingerprints.
    Neither ``key_blocks`` nor ``tile_size`` affects the connected components.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    masks = build_block_masks(
        max_distance,
        key_blocks or _choose_num_key_blocks(distinct_df.count(), max_distance),
    )
    join_keys = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    bucket_cols = ["mask_no", "block_bits"]
    bucketed_df = distinct_df.select(
        "fingerprint", posexplode(join_keys).alias(*bucket_cols)
    )

    tile_counts_df = bucketed_df.groupBy(*bucket_cols).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles_df = (
        lookup_join(
            bucketed_df,
            broadcast_if_small(tile_counts_df.filter("tiles > 1")),
            bucket_cols,
        )
        .withColumn("tiles", coalesce("tiles", lit(1)))
        .groupBy(
            *bucket_cols, "tiles", pmod(xxhash64("fingerprint"), "tiles").alias("tile")
        )
        .agg(collect_list("fingerprint").alias("own"))
        .filter("size(own) > 1 OR tiles > 1")
    )
    left_df = tiles_df.withColumn("tile", explode(sequence("tile", col("tiles") - 1)))
    right_df = tiles_df.select(*bucket_cols, "tile", col("own").alias("other"))
    tile_pairs_df = left_df.join(
        right_df.hint("shuffle_merge"), [*bucket_cols, "tile"]
    ).select("own", "other")
    edges_df = tile_pairs_df.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "high long, low long",
    )
    # A retried task may emit a different forest. Materialize to avoid mixing edges across attempts.
    return materialize(edges_df)


def build_block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed 64-bit masks such that every near-duplicate pair matches under at least one."""
    num_blocks = max_distance + key_blocks
    boundaries = [64 * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _choose_num_key_blocks(num_fingerprints: int, max_distance: int) -> int:
    for key_blocks in range(1, _MAX_KEY_BLOCKS):
        if num_fingerprints <= _BUCKET_SIZE << (
            64 * key_blocks // (max_distance + key_blocks)
        ):
            return key_blocks
    return _MAX_KEY_BLOCKS


def _with_component_min(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``lowest``, the minimum ``member`` in the connected component of each ``fingerprint``."""
    components_df = resolve_connected_components(
        find_near_duplicate_edges(members_df, max_distance)
    )
    with_root_df = lookup_join(
        members_df, components_df.toDF("fingerprint", "root"), ["fingerprint"]
    )
    with_root_df = with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    component_mins_df = (
        with_root_df.groupBy("root")
        .agg(F.min("member").alias("lowest"), count("*").alias("members"))
        .filter("members > 1")
    )
    min_member = coalesce("lowest", "member").alias("lowest")
    return lookup_join(with_root_df, component_mins_df, ["root"]).select(
        "member", "fingerprint", min_member
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    chunk = TextBuffer.of_bytes(pc.ascii_lower(texts))
    keep_mask = chunk.in_word()
    words = chunk.runs(keep_mask)
    normalized_bytes = np.where(keep_mask, chunk.units, np.uint8(0x20))
    keep_mask[words.ends] = True
    joined_words = normalized_bytes[keep_mask].tobytes()
    word_starts = lengths_to_offsets(words.lengths + 1)

    word_counts = chunk.per_text(words.rows)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - shingle_widths + (word_counts > 0)
    first_word_idx = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    rows = words.rows[first_word_idx]
    hashes = _hash_slices(
        joined_words,
        word_starts[first_word_idx],
        word_starts[first_word_idx + shingle_widths[rows]] - 1,
    )

    # A histogram per byte is much cheaper than counting each of the 64 bits separately.
    num_bins = len(chunk) * 256
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=num_bins).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()]


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), "<u8")
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            data[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes[batch_slice] = np.fromiter(digests, np.uint64, len(shingles))
    return hashes


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile pair, compacting matches into a spanning forest as the buffer fills."""
    edge_buffer, num_edges = [], 0
    for batch in batches:
        for pairs in _find_close_pairs(batch["own"], batch["other"], max_distance):
            edge_buffer.append(pairs)
            num_edges += pairs.shape[1]
            if num_edges > _MAX_BUFFERED_EDGES:
                forest = _build_spanning_forest(np.hstack(edge_buffer))
                edge_buffer, num_edges = [forest], forest.shape[1]
                if num_edges > _MAX_BUFFERED_EDGES // 2:
                    yield pa.record_batch(list(forest), ["high", "low"])
                    edge_buffer, num_edges = [], 0
    if num_edges:
        yield pa.record_batch(
            list(_build_spanning_forest(np.hstack(edge_buffer))), ["high", "low"]
        )


def _find_close_pairs(
    left_tiles: pa.Array, right_tiles: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    left = left_tiles.flatten().to_numpy()
    right = right_tiles.flatten().to_numpy()
    left_sizes = left_tiles.value_lengths().to_numpy()
    right_sizes = right_tiles.value_lengths().to_numpy()
    candidate_starts = np.repeat(lengths_to_offsets(right_sizes)[:-1], left_sizes)
    candidate_counts = np.repeat(right_sizes, left_sizes)
    for start, stop in split_by_size(candidate_counts, _PAIRS_PER_BATCH):
        left_batch = np.repeat(left[start:stop], candidate_counts[start:stop])
        right_batch = right[
            concat_ranges(candidate_starts[start:stop], candidate_counts[start:stop])
        ]
        distances = np.bitwise_count((left_batch ^ right_batch).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        yield np.stack([left_batch[is_match], right_batch[is_match]])


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its component's minimum, using union-find."""
    encoded = pa.array(pairs.ravel()).dictionary_encode()
    nodes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    edges = ranks[encoded.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return np.stack([nodes[has_parent], nodes[roots[has_parent]]])

"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated first, so any number of copies becomes one point. The leaves of a
small top-level tree define the shards. Each point is assigned to one shard and is also sent as a
query to any others whose boundary its search radius overlaps. Each shard builds a tree of its own
points and searches it for neighbours of both those points and the incoming queries.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, repeat
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    deduplicate_by_key,
    materialize_corpus,
)
from tallyhouse.llm.vantage_tree import VantageTree
from tallyhouse.llm.workers import Batches, map_batches, row_chunks
from tallyhouse.operators.components import connected_components, local_stars
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import release

Pairs = Iterable[np.ndarray]

_SEED = 42
_POINTS_PER_BATCH = 1 << 16
# Sample size per shard for fitting the top-level tree. Affects shard balance, never results.
_SAMPLED_PER_SHARD = 128


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's key and SimHash `fingerprint`, stored as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles. Texts with fewer than `shingle_words` words form a single
    shingle, and texts with no words get a fingerprint of zero.
    """
    map_fn = partial(_fingerprints, shingle_words)
    return map_batches(
        select_keyed_texts(docs), map_fn, f"{KEY_SCHEMA}, fingerprint bigint"
    )


def near_pairs(
    fingerprint_df: DataFrame, max_distance: int = 3, shard_size: int = 2_000_000
) -> DataFrame:
    """Return all distinct `fingerprint` pairs `a` < `b` within Hamming distance `max_distance`."""
    points = materialize_corpus(
        fingerprint_df.select("fingerprint").dropna().distinct()
    )
    return _find_near_pairs(points, max_distance, shard_size, iter).select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        bit_count(col("a").bitwiseXOR(col("b"))).alias("distance"),
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2_000_000,
) -> DataFrame:
    """Return the key, `fingerprint`, `component_id` and `kept` flag for each input row.

    Fingerprints within `max_distance` bits are connected. `component_id` is the smallest `doc_id`
    in the connected component (null only if all IDs are null), and that document is kept. Texts
    with no words share a fingerprint, so they form one group. Each task holds about `shard_size`
    fingerprints.
    """
    fingerprint_df = materialize_corpus(fingerprints(docs, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *KEY)
    groups = materialize_corpus(
        fingerprint_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = _find_near_pairs(
        groups.select("fingerprint"), max_distance, shard_size, _build_spanning_edges
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = materialize_corpus(groups.join(components, "fingerprint"))
    canonical_docs = materialize_corpus(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    members = components.join(broadcast_if_small(canonical_docs), "component").select(
        "fingerprint", "leader"
    )
    canonical_key = coalesce("leader", "first").alias("leader")
    canonical_lookup = materialize_corpus(
        groups.join(members, "fingerprint", "left").select("fingerprint", canonical_key)
    )
    release(groups, components, canonical_docs)
    return fingerprint_df.join(
        broadcast_if_small(canonical_lookup), "fingerprint"
    ).select(
        *fingerprint_df.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` group, with its columns unchanged."""
    canonical_docs = near_duplicates(docs, shingle_words, max_distance).filter("kept")
    return deduplicate_by_key(
        docs,
        materialize_corpus(canonical_docs.groupBy(*KEY).agg(count("*").alias("rows"))),
    )


def _fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for rows in row_chunks(batches):
        texts = rows["text"].cast(pa.large_binary()).to_pylist()
        bits = b"".join(_simhash(text.lower().split(), shingle_words) for text in texts)
        yield rows.select(KEY).append_column(
            "fingerprint", pa.array(np.frombuffer(bits, np.int64))
        )


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _POINTS_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _POINTS_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_near_pairs(
    points: DataFrame,
    distance: int,
    shard_size: int,
    condense: Callable[[Pairs], Pairs],
) -> DataFrame:
    """Find near pairs `a`, `b` of materialized distinct fingerprints, applying `condense` per shard."""
    num_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, ceil(num_points / shard_size))
    sample_size = num_shards * _SAMPLED_PER_SHARD
    sample = points.sample(
        min(1.0, sample_size / max(num_points, 1)), seed=0
    ).toArrow()["fingerprint"]
    sample = np.union1d(sample.to_numpy(), [0]).view(np.uint64)
    top_tree = VantageTree(sample, ceil(len(sample) / num_shards), keep_empty=True)

    schema = "shard int, is_visit boolean, points binary"
    routed = map_batches(points, partial(_route_to_shards, top_tree, distance), schema)
    routed = routed.repartitionById(top_tree.leaves, "shard").sortWithinPartitions(
        "shard", "is_visit"
    )
    return map_batches(
        routed, partial(_search_shards, distance, condense), "a bigint, b bigint"
    )


def _route_to_shards(top: VantageTree, distance: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        points, shard_ids, is_local = map(
            np.concatenate, zip(*top.route(points, distance, one_way=True))
        )
        if (num_assigned := is_local.sum()) != len(batch):
            raise RuntimeError(
                f"{len(batch)} fingerprints became {num_assigned} residents of shards"
            )
        routing_keys = 2 * shard_ids + ~is_local
        order = np.argsort(routing_keys)
        unique_keys, group_starts = np.unique(routing_keys[order], return_index=True)
        yield pa.record_batch(
            {
                "shard": (unique_keys // 2).astype(np.int32),
                "is_visit": unique_keys % 2 == 1,
                "points": [
                    group.tobytes()
                    for group in np.split(points[order], group_starts[1:])
                ],
            }
        )


def _search_shards(
    distance: int, condense: Callable[[Pairs], Pairs], batches: Batches
) -> Batches:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        for pairs in condense(_find_pairs_in_shard(shard_rows, distance)):
            yield pa.record_batch(list(pairs.astype(np.int64).T.copy()), ["a", "b"])


def _find_pairs_in_shard(rows: Iterator[dict], distance: int) -> Pairs:
    """Yield the near pairs in one shard.

    The shard's own points must come first and are indexed in memory. Query points from other
    shards may be far more numerous, so they are streamed in batches.
    """
    tree = None
    for is_query, group in groupby(rows, itemgetter("is_visit")):
        points = chain.from_iterable(
            memoryview(row["points"]).cast("Q") for row in group
        )
        if not is_query:
            tree = VantageTree(np.fromiter(points, np.uint64))
            yield from tree.near_pairs(distance)
        while tree and len(
            queries := np.fromiter(islice(points, _POINTS_PER_BATCH), np.uint64)
        ):
            yield from tree.near(queries, distance)


def _build_spanning_edges(blocks: Pairs) -> Pairs:
    """Reduce arbitrarily dense pairs to a spanning forest with at most one edge per point."""
    forest = np.empty((0, 2), np.uint64)
    pending = []
    num_pending = 0
    for pairs in blocks:
        pending.append(pairs)
        num_pending += len(pairs)
        if num_pending > len(forest) + _POINTS_PER_BATCH:
            forest = local_stars(np.vstack([forest, *pending]))
            pending = []
            num_pending = 0
    yield local_stars(np.vstack([forest, *pending]).astype(np.int64))

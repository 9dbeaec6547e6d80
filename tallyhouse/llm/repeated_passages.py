"""Exact substring deduplication: remove all long passages repeated in a corpus (Lee et al., 2022)."""

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import Texts, lengths_to_segment_ids, concat_ranges
from tallyhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    semi_join_by_key,
    left_join_by_key,
    select_keyed_texts,
    materialize_corpus,
    text_or_empty,
)
from tallyhouse.llm.suffix_index import SuffixIndex, extract_anchors
from tallyhouse.llm.workers import (
    Batches,
    map_batches,
    map_groups,
    pack_rows,
    row_chunks,
    unpack_rows,
)
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import exists, publish
from tallyhouse.sources.scratch import release

_SPAN_COLUMNS = [*KEY, "start", "length"]
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, length int"
_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_POSITION_FIELDS = [*((name, pa.int64()) for name in KEY), ("start", pa.int32())]
_WINDOW_DIGEST_SCHEMA = pa.schema([*_POSITION_FIELDS, ("digest", pa.binary(16))])
_COMPARISON_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("length", "int32"), ("owner", "int32"), ("parcel", "binary")]
)
_WINDOWS_PER_PARTITION = 1_000_000


def find_repeated_spans(
    docs: DataFrame, min_length: int = 200, batches: int = 4, crowd_size: int = 512
) -> DataFrame:
    """Find the maximal byte spans covered by repeated substrings of `min_length` UTF-8 bytes.

    A substring is repeated if it also starts at another position in any document, including its
    own. Every occurrence is reported. Returns the document key, `start` and exclusive `end`.

    The corpus is added to a `SuffixIndex` in `batches` batches. Contexts with the same 32-byte
    prefix and 64-bit digest are duplicates. Those that share only the prefix are compared byte for
    byte over sliding windows. Groups of more than `crowd_size` contexts are treated as skewed, and
    their windows are partitioned by 128-bit digest instead. Neither parameter affects the result.
    """
    anchors = materialize_corpus(extract_anchors(docs, min_length))
    index = SuffixIndex()
    batch_col = pmod(xxhash64(*KEY), lit(batches))
    batch_matches = [
        index.add(anchors.filter(batch_col == batch_id)) for batch_id in range(batches)
    ]
    index.close()
    release(anchors)

    matches = reduce(DataFrame.union, batch_matches)
    shared_spans = _find_shared_windows(
        docs, matches.filter("is_rival"), min_length, crowd_size
    )
    spans = materialize_corpus(
        _merge_spans(
            matches.filter("is_copy").select(_SPAN_COLUMNS).union(shared_spans)
        )
    )
    release(*batch_matches)
    return spans


def remove_repeats(docs: DataFrame, min_length: int = 200, **options: int) -> DataFrame:
    """Add `removed` (sorted spans from `find_repeated_spans`) and `kept` (the remaining bytes).

    `kept` is binary because a span may end mid-character. Texts shorter than `min_length` are left
    intact. Duplicate rows count as repeats too, so the text is removed from both.
    """
    return _remove_spans(docs, find_repeated_spans(docs, min_length, **options))


class RepeatTracker:
    """Track repeated passages incrementally across batches and Spark applications.

    Each batch is scanned against the suffix arrays that earlier batches saved in `folder`, and only
    earlier texts with candidate matches are compared again. After any number of batches, the spans
    equal those from `find_repeated_spans` on the full corpus. Each `min_length` has its own index.
    Nothing is deleted: a level superseded by a larger one is simply no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = 200) -> None:
        self._spark, self._min_length = spark, min_length
        self._levels = f"{folder}/{min_length}_bytes/levels"
        self._spans = f"{folder}/{min_length}_bytes/spans"

    def add(
        self, batch_id: int, batch: DataFrame, corpus: DataFrame, crowd_size: int = 512
    ) -> None:
        """Ingest a batch of documents. `corpus` must contain all batches, including this one.

        Batch IDs are consecutive from 0, and batches may be empty. Completed batches are skipped,
        so an interrupted job is safe to rerun.
        """
        if self._has(batch_id):
            return
        if batch_id and not self._has(batch_id - 1):
            raise ValueError(
                f"batch {batch_id - 1} must be added before batch {batch_id}"
            )
        anchors = materialize_corpus(extract_anchors(batch, self._min_length))
        index = SuffixIndex.open(self._spark, self._levels, batch_id)
        matches = index.add(anchors, with_known=True)
        index.save(self._levels)
        index.close()

        candidates = matches.filter("is_rival")
        keys = materialize_corpus(candidates.select(*KEY).distinct())
        shared_spans = _find_shared_windows(
            semi_join_by_key(corpus, keys), candidates, self._min_length, crowd_size
        )
        spans = _merge_spans(
            matches.filter("is_copy").select(_SPAN_COLUMNS).union(shared_spans)
        )
        # Publish the spans last, because they act as the batch's commit marker.
        publish(spans, self._spans, f"batch={batch_id}")
        release(anchors, matches, keys)

    def spans(self) -> DataFrame:
        """Return the repeated spans of all completed batches, as in `find_repeated_spans`."""
        if not self._has(0):
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        stored_spans = self._spark.read.schema(_RUN_SCHEMA).parquet(self._spans)
        return _merge_spans(
            stored_spans.withColumn("length", col("end") - col("start")).select(
                _SPAN_COLUMNS
            )
        )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Add `removed` and `kept` to any ingested documents, like module-level `remove_repeats`."""
        return _remove_spans(docs, self.spans())

    def _has(self, batch_id: int) -> bool:
        return exists(self._spark, f"{self._spans}/batch={batch_id}")


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    removed = array_sort(collect_list(struct("start", "end"))).alias("removed")
    annotated = left_join_by_key(
        docs, materialize_corpus(spans.groupBy(*KEY).agg(removed))
    ).withColumns(
        {
            "removed": coalesce("removed", array()),
            "kept": text_or_empty().cast("binary"),
        }
    )
    kept_segments = zip_with(
        array_prepend("removed.end", 0),
        array_append("removed.start", length("kept")),
        lambda start, end: substring("kept", start + 1, end - start).cast("string"),
    )
    return annotated.withColumn("kept", array_join(kept_segments, "").cast("binary"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans."""
    doc_window = Window.partitionBy(*KEY).orderBy("start", "length")
    end = col("start") + col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*KEY, "run")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .drop("run")
    )


def _find_shared_windows(
    docs: DataFrame, candidates: DataFrame, size: int, crowd_size: int
) -> DataFrame:
    """Return the spans of windows that occur in more than one candidate context."""
    # One occurrence per context is enough: if there are more, all are already marked as duplicates.
    deduped = candidates.select(
        xxhash64("prefix").alias("group"), "digest", *_SPAN_COLUMNS
    )
    deduped = materialize_corpus(deduped.dropDuplicates(["group", "digest"]))
    group_sizes = deduped.groupBy("group").agg(count("*").alias("crowd"))
    skewed_groups = materialize_corpus(group_sizes.filter(col("crowd") > crowd_size))
    max_windows = size * (skewed_groups.agg(F.sum("crowd")).first()[0] or 0)
    num_partitions = max(
        shuffle_partitions(docs.sparkSession),
        ceil(max_windows / _WINDOWS_PER_PARTITION),
    )

    context_spans = materialize_corpus(
        deduped.join(broadcast_if_small(skewed_groups), "group", "left")
    )
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    is_skewed = col("crowd").isNotNull()
    # There are several candidates per document, so use a sort-merge join instead of a broadcast.
    contexts = join_null_safe(texts, context_spans.hint("merge"), KEY).select(
        *KEY,
        "start",
        "group",
        is_skewed.alias("is_crowded"),
        when(is_skewed, col("digest")).alias("salt"),
        substring("text", col("start") + 1, col("length")).alias("text"),
    )
    contexts = contexts.repartition("group", "salt").sortWithinPartitions("group")
    schema = f"{_SPAN_SCHEMA}, owner int, parcel binary"
    local_results = materialize_corpus(
        map_batches(contexts, partial(_compare, size, num_partitions), schema)
    )
    release(deduped, skewed_groups, context_spans)

    packed_digests = local_results.select("owner", "parcel").dropna()
    cross_chunk_spans = map_groups(
        packed_digests,
        "owner",
        num_partitions,
        partial(_compare_window_digests, size),
        _SPAN_SCHEMA,
    )
    return (
        local_results.filter(col("owner").isNull())
        .select(_SPAN_COLUMNS)
        .union(cross_chunk_spans)
    )


def _chunk_by_group(batches: Batches) -> Batches:
    """Rechunk contexts sorted by group so that only skewed groups are split across chunks."""
    pending = []
    for rows in row_chunks(batches):
        rows = pa.concat_batches([*pending, rows])
        carry_over = pc.and_not(
            pc.equal(rows["group"], rows["group"][-1]), rows["is_crowded"]
        )
        pending = [rows.filter(carry_over)]
        yield rows.filter(pc.invert(carry_over))
    yield from pending


def _compare(size: int, owners: int, batches: Batches) -> Batches:
    """Yield each chunk's repeated spans, plus packed digests of skewed groups' distinct windows."""
    for rows in filter(len, _chunk_by_group(batches)):
        texts = Texts.of(rows["text"])
        window_counts = np.diff(texts.offsets) - size + 1
        context_idx = lengths_to_segment_ids(window_counts)
        windows = sliding_window_view(texts.data, size)[
            concat_ranges(texts.offsets[:-1], window_counts)
        ]
        starts = concat_ranges(rows["start"].to_numpy(), window_counts).astype(np.int32)
        positions = (
            rows.select(KEY).take(context_idx).append_column("start", pa.array(starts))
        )

        values = pa.Array.from_buffers(
            pa.binary(size), len(windows), [None, pa.py_buffer(windows)]
        )
        codes = values.dictionary_encode().indices.to_numpy()
        repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
        run_starts = np.flatnonzero(
            np.diff(repeated + context_idx[repeated], prepend=-2) > 1
        )
        lengths = pa.array(
            np.diff(run_starts, append=len(repeated)) + size - 1, pa.int32()
        )
        yield _add_missing_columns(
            positions.take(repeated[run_starts]).append_column("length", lengths)
        )

        skewed_idx = np.flatnonzero(
            rows["is_crowded"].to_numpy(zero_copy_only=False)[context_idx]
        )
        unique_idx = skewed_idx[np.unique(codes[skewed_idx], return_index=True)[1]]
        digests = list(map(xxh3_128_digest, windows[unique_idx]))
        digest_rows = positions.take(unique_idx).append_column(
            "digest", pa.array(digests, pa.binary(16))
        )
        yield _add_missing_columns(
            pack_rows(
                digest_rows, np.frombuffer(b"".join(digests), np.uint64)[::2] % owners
            )
        )


def _add_missing_columns(rows: pa.RecordBatch) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(rows), field.type) for field in _COMPARISON_SCHEMA
    }
    return pa.record_batch(null_columns | dict(zip(rows.column_names, rows.columns)))


def _compare_window_digests(size: int, sent: pa.Table) -> pa.Table:
    digest_rows = unpack_rows(sent["parcel"], _WINDOW_DIGEST_SCHEMA)
    codes = digest_rows["digest"].chunk(0).dictionary_encode().indices.to_numpy()
    repeated = digest_rows.drop_columns("digest").filter(np.bincount(codes)[codes] > 1)
    return repeated.append_column(
        "length", pa.array(np.full(len(repeated), size, np.int32))
    )

"""Token ids stored as grammar-compressed shards that support decoding arbitrary ranges.

The documents' token ids form one stream in ascending `doc_id` order. A dataset directory contains
two Parquet tables:

`shards` has one row per run of whole documents: its `part`, its token `offset` within that
partition, the `doc_ids` and `doc_lengths`, and a Re-Pair grammar as little-endian arrays.
`terminals` and `rule_lengths` use 32 bits per entry; `rules` and `sequence` use `symbol_bytes`
bytes per symbol.

`parts` has one row per partition with its stream offset, `part_start`. It is written last, so a
dataset without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, left, lit, spark_partition_id

from tallyhouse.llm.arrays import Texts, lengths_to_offsets
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.grammar import Grammar, compress
from tallyhouse.llm.tokenizing import encode_chunks, read_vocabulary
from tallyhouse.llm.workers import Batches, map_batches, row_chunks
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import running_totals

_SHARD_SCHEMA = (
    "part int, offset bigint, size bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "symbol_bytes int, terminals binary, rules binary, rule_lengths binary, sequence binary"
)
_GRAMMAR_COLUMNS = ["symbol_bytes", "terminals", "rules", "rule_lengths", "sequence"]
# Rows are large, so the writer must check its size after every row to keep row groups small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_shards(
    docs: DataFrame,
    dataset_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = 1 << 20,
) -> "TokenShards":
    """Encode each text, append `end_id`, and write the ids to a directory with no existing shards.

    Each shard covers about `shard_bytes` of text, and an oversized document ends its shard. A null
    or empty text produces only `end_id`. Null `doc_id`s sort first, ties are ordered by text, and
    duplicate rows are preserved.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Many rows can share an id, so include a text prefix in the partition key to limit skew.
    sorted_texts = texts.repartitionByRange("doc_id", left("text", lit(64)))
    sorted_texts = sorted_texts.sortWithinPartitions("doc_id", "text")
    build_shards = partial(
        _shards, read_vocabulary(tokenizer_path), end_id, shard_bytes
    )
    shards = map_batches(
        sorted_texts.withColumn("part", spark_partition_id()),
        build_shards,
        _SHARD_SCHEMA,
    )
    shards.write.options(compression="zstd", **_SMALL_ROW_GROUP_OPTIONS).parquet(
        f"{dataset_dir}/shards"
    )

    written_shards = docs.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{dataset_dir}/shards"
    )
    parts = written_shards.groupBy("part").agg(F.sum("size").alias("size"))
    parts = running_totals(parts, ["part"], {"size": col("size")})
    part_starts = parts.select(
        "part", (col("running_size") - col("size")).alias("part_start")
    )
    part_starts.write.parquet(f"{dataset_dir}/parts")
    return TokenShards(docs.sparkSession, dataset_dir)


class TokenShards:
    """A reader for token shards. Returns `ids` as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, dataset_dir: str) -> None:
        parts = broadcast_if_small(spark.read.parquet(f"{dataset_dir}/parts"))
        shards = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{dataset_dir}/shards")
            .join(parts, "part")
        )
        self._shards = shards.withColumn("start", col("part_start") + col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`."""
        shards = self._shards.select(
            "start", "doc_ids", "doc_lengths", *_GRAMMAR_COLUMNS
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(shards, _decode_documents, schema)

    def between(self, start: int, end: int) -> DataFrame:
        """Decode the range `[start, end)` into one row of `start` and `ids` per overlapping shard."""
        low = greatest(lit(start), "start")
        high = least(lit(end), col("start") + col("size"))
        overlapping = self._shards.filter(low < high)
        overlapping = overlapping.select(
            "start", low.alias("low"), high.alias("high"), *_GRAMMAR_COLUMNS
        )
        return map_batches(overlapping, _decode_ranges, "start bigint, ids binary")


def _shards(
    vocabulary: str, end_id: int, shard_bytes: int, batches: Batches
) -> Batches:
    offset = 0
    for chunk, tokens in encode_chunks(vocabulary, row_chunks(batches, shard_bytes)):
        ids = np.insert(tokens.ids.astype(np.int64), tokens.offsets[1:], end_id)
        grammar = compress(ids)
        symbol_bytes = (
            2 if len(grammar.terminals) + len(grammar.rules) <= 1 << 16 else 4
        )
        yield pa.record_batch(
            {
                "part": chunk["part"][:1],
                "offset": [offset],
                "size": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "doc_lengths": [np.diff(tokens.offsets) + 1],
                "symbol_bytes": pa.array([symbol_bytes], pa.int32()),
                "terminals": [grammar.terminals.astype("<u4").tobytes()],
                "rules": [grammar.rules.astype(f"<u{symbol_bytes}").tobytes()],
                "rule_lengths": [grammar.rule_lengths.astype("<u4").tobytes()],
                "sequence": [grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()],
            }
        )
        offset += len(ids)


def _deserialize_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard = row.as_py()
            symbol_dtype = f"<u{shard['symbol_bytes']}"
            grammar = Grammar(
                np.frombuffer(shard["terminals"], "<u4"),
                np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
                np.frombuffer(shard["rule_lengths"], "<u4"),
                np.frombuffer(shard["sequence"], symbol_dtype),
            )
            yield shard, grammar


def _decode_documents(batches: Batches) -> Batches:
    for shard, grammar in _deserialize_grammars(batches):
        offsets = lengths_to_offsets(shard["doc_lengths"])
        ids = grammar.decode(0, offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(ids.view(np.uint8), 4 * offsets).to_arrow(pa.binary()),
            }
        )


def _decode_ranges(batches: Batches) -> Batches:
    for shard, grammar in _deserialize_grammars(batches):
        ids = grammar.decode(
            shard["low"] - shard["start"], shard["high"] - shard["start"]
        )
        yield pa.record_batch({"start": [shard["low"]], "ids": [ids.tobytes()]})

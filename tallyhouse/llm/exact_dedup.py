"""Exact deduplication by an exchange of Golomb-coded fingerprints (Sanders et al., 2013).

1. Each partition sorts short fingerprints of its texts and sends them to the owner of each
   fingerprint range, at about four bytes per document.
2. Each owner responds with a bitmap of the fingerprints that it received more than once.
3. Each partition rescans its texts against the responses. Only the duplicate candidates are
   shuffled. They are grouped by their bytes, so a hash collision never merges different texts.

Requests and responses are written to the shared checkpoint folder, so they survive executor loss.
Tasks read their responses from there with PyArrow. If only Spark can read the storage, responses
are joined to the texts instead, which shuffles all texts if the candidates are too many to
broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm import golomb
from tallyhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    deduplicate_by_key,
    materialize_corpus,
)
from tallyhouse.llm.workers import Batches, map_batches, map_groups, row_chunks
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import release, scratch_folder

_FINGERPRINTS_PER_PARTITION = 4_000_000
_REQUEST_SCHEMA = "owner int, count bigint, code binary, sender int"
_RESPONSE_SCHEMA = "owner int, bitmap binary, sender int"
_SCREENED_SCHEMA = (
    f"{KEY_SCHEMA}, text_sha256 string, fingerprint bigint, suspect binary"
)


def exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared and hashed after ASCII lowercasing. Each duplicate group keeps its largest
    `doc_id`. A null id is kept only if the group has no other, and if several rows share the
    retained id, exactly one of them is marked `kept`.

    About one unique text in 2^`spare_bits` is shuffled as a false positive. This setting never
    affects the results.
    """
    return _group_duplicates(docs, spare_bits).drop("version")


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the retained row of each `exact_duplicates` group, with its columns unchanged."""
    keep_id_rows = _group_duplicates(docs, spare_bits).filter(
        col("doc_id").eqNullSafe(col("keep_id"))
    )
    keys = keep_id_rows.groupBy(*KEY).agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    return deduplicate_by_key(docs, materialize_corpus(keys.filter("kept")))


def _group_duplicates(docs: DataFrame, spare_bits: int) -> DataFrame:
    screened = _screen_candidates(docs, spare_bits)
    unique = screened.filter(col("suspect").isNull()).select(
        *KEY,
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )
    candidates = screened.filter(col("suspect").isNotNull())
    rank = struct(*KEY, "row_no")
    content_keys = ["text_sha256", "suspect"]
    groups = candidates.groupBy(content_keys).agg(
        F.max(rank).alias("keeper"), count("*").alias("group_size")
    )
    # Force a sort-merge join: duplicates compress so well that Spark might try to broadcast them.
    verified = candidates.join(
        materialize_corpus(groups).hint("merge"), content_keys
    ).select(*KEY, "keeper.doc_id", "group_size", rank == col("keeper"), "text_sha256")
    return unique.union(verified)


def _screen_candidates(docs: DataFrame, spare_bits: int) -> DataFrame:
    """Return each row's key, `row_no` and digest, with candidates' lowercased text in `suspect`."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    row_count = docs.count()
    num_owners = max(
        shuffle_partitions(spark), ceil(row_count / _FINGERPRINTS_PER_PARTITION)
    )
    folder = scratch_folder(spark)
    exchange = _Exchange(
        folder.uri, num_owners, (row_count << spare_bits) // num_owners + 1
    )

    requests = map_batches(texts, exchange.send, _REQUEST_SCHEMA)
    requests.write.partitionBy("sender").parquet(f"{folder.path}/messages")
    requests = spark.read.schema(_REQUEST_SCHEMA).parquet(f"{folder.path}/messages")
    responses = map_groups(
        requests, "owner", num_owners, _build_response_bitmaps, _RESPONSE_SCHEMA
    )
    if exchange.is_readable():
        responses.repartition("sender").write.partitionBy("sender").parquet(
            f"{folder.path}/answers"
        )
        screened = _materialize_with_row_ids(
            map_batches(texts, exchange.screen, _SCREENED_SCHEMA)
        )
    else:
        screened = _screen_candidates_by_join(
            texts, requests.join(responses, ["owner", "sender"]), exchange
        )
    folder.remove()
    return screened


def _screen_candidates_by_join(
    texts: DataFrame, responses: DataFrame, exchange: "_Exchange"
) -> DataFrame:
    repeated = materialize_corpus(
        map_batches(responses, exchange.repeated, "repeated bigint").distinct()
    )
    rows = map_batches(texts, exchange.suspect_all, _SCREENED_SCHEMA)
    join_condition = col("fingerprint") == col("repeated")
    rows = rows.join(broadcast_if_small(repeated), join_condition, "left")
    candidate_text = when(col("repeated").isNotNull(), col("suspect"))
    screened = _materialize_with_row_ids(rows.withColumn("suspect", candidate_text))
    release(repeated)
    return screened


def _materialize_with_row_ids(screened: DataFrame) -> DataFrame:
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize_corpus(screened.select(*KEY, "text_sha256", "suspect", row_no))


@dataclass(frozen=True)
class _Exchange:
    """The sender side of the exchange. Each owner handles `span` consecutive fingerprints."""

    uri: str
    owners: int
    span: int

    def send(self, batches: Batches) -> Batches:
        fingerprints = [
            self._fingerprints(texts) for _, texts in _lowercase_batches(batches)
        ]
        if not fingerprints:
            return
        distinct, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
        # Send each fingerprint at most twice, which is enough to detect a duplicate.
        owner, offsets = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        owners, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
        yield pa.record_batch(
            {
                "owner": owners.astype(np.int32),
                "count": sizes,
                "code": [
                    golomb.encode(bucket) for bucket in np.split(offsets, starts[1:])
                ],
                "sender": np.full(
                    len(owners), TaskContext.get().partitionId(), np.int32
                ),
            }
        )

    def screen(self, batches: Batches) -> Batches:
        # Texts are candidates unless known to be unique, so rows can safely change partition.
        return self._screen(batches, self._cleared(TaskContext.get().partitionId()))

    def suspect_all(self, batches: Batches) -> Batches:
        return self._screen(batches, [])

    def repeated(self, responses: Batches) -> Batches:
        for row in chain.from_iterable(batch.to_pylist() for batch in responses):
            fingerprints, is_repeated = self._read_answer(row)
            yield pa.record_batch({"repeated": fingerprints[is_repeated]})

    def is_readable(self) -> bool:
        """Return whether PyArrow can access the exchange folder."""
        try:
            fs, folder = self._locate()
            return fs.get_file_info(folder).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return False

    def _screen(
        self, batches: Batches, unique_by_owner: Iterable[np.ndarray]
    ) -> Batches:
        # A sentinel above the largest fingerprint keeps the binary search in bounds.
        known_unique = np.concatenate([*unique_by_owner, [self.owners * self.span]])
        for rows, texts in _lowercase_batches(batches):
            fingerprints = self._fingerprints(texts)
            is_unique = (
                known_unique[np.searchsorted(known_unique, fingerprints)]
                == fingerprints
            )
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in KEY},
                    "text_sha256": [sha256(text).hexdigest() for text in texts],
                    "fingerprint": fingerprints,
                    "suspect": pa.array(texts, pa.binary(), mask=is_unique),
                }
            )

    def _fingerprints(self, texts: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64)
        return (hashes % (self.owners * self.span)).astype(np.int64)

    def _cleared(self, sender: int) -> Iterator[np.ndarray]:
        """Yield the sender's globally unique fingerprints in ascending order, grouped by owner."""
        for request, response in zip(
            self._mail("messages", sender), self._mail("answers", sender)
        ):
            fingerprints, is_repeated = self._read_answer(request | response)
            yield fingerprints[~is_repeated]

    def _read_answer(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Decode a merged request and response into fingerprints and a duplicate mask."""
        fingerprints = row["owner"] * self.span + golomb.decode(
            row["code"], row["count"]
        )
        bits = np.unpackbits(
            np.frombuffer(row["bitmap"], np.uint8), count=len(fingerprints)
        )
        return fingerprints, bits == 1

    def _locate(self) -> tuple[FileSystem, str]:
        # Hadoop and Arrow use different URI schemes for S3.
        return FileSystem.from_uri(self.uri.replace("s3a://", "s3://"))

    def _mail(self, kind: str, sender: int) -> list[dict]:
        fs, folder = self._locate()
        path = f"{folder}/{kind}/sender={sender}"
        if fs.get_file_info(path).type == FileType.NotFound:
            return []
        return (
            pq.read_table(path, filesystem=fs, use_threads=False)
            .sort_by("owner")
            .to_pylist()
        )


def _lowercase_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for rows in row_chunks(batches):
        yield rows, pc.ascii_lower(rows["text"]).cast(pa.large_binary()).to_pylist()


def _build_response_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a bitmap of duplicate fingerprints for each request sent to one owner."""
    counts = messages["count"].to_pylist()
    received = np.concatenate(
        list(map(golomb.decode, messages["code"].to_pylist(), counts))
    )
    _, inverse, frequencies = np.unique(
        received, return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(frequencies[inverse] > 1, np.cumsum(counts)[:-1])
    bitmaps = [np.packbits(is_repeated).tobytes() for is_repeated in duplicate_masks]
    return pa.table(
        {"owner": messages["owner"], "bitmap": bitmaps, "sender": messages["sender"]}
    )

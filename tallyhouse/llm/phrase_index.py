"""A positional inverted index with exact phrase and proximity search, using only Spark built-ins.

A word is a sequence of ASCII alphanumeric or non-ASCII characters. Only A-Z is lowercased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import KEY, key_columns, materialize_corpus, text_or_empty
from tallyhouse.operators.joins import broadcast_if_small, is_small, join_null_safe
from tallyhouse.session import settings
from tallyhouse.sources.scratch import release

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Posting lists are intersected in steps, ending at a phrase's rarest, third rarest and last term.
_STEP_ENDS = (1, 3)
_SHARDS = 8
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_CANDIDATE_COLUMNS = ("phrase_id", *KEY, "start")


def extract_words(text: Column) -> Column:
    """Tokenize text into words, using the same normalization as the index."""
    return transform(_extract_raw_words(text), _lower_ascii)


class PhraseIndex:
    """Postings (`term`, document key, zero-based word `position`) partitioned by term `shard`.

    Postings can be persisted anywhere and reloaded with `PhraseIndex(postings)`. To search
    several corpora together, union their postings.
    """

    def __init__(self, postings: DataFrame) -> None:
        self.postings = postings

    @classmethod
    def build(cls, docs: DataFrame) -> "PhraseIndex":
        """Index every word of every document and write the postings to scratch storage.

        Each task writes one segment per shard for its own documents, ordered by document and
        position. This needs no shuffle or sort, and spreads very common terms across segments.
        """
        words = posexplode(_extract_raw_words(col("text"))).alias("position", "term")
        postings = (
            docs.select(*key_columns(), text_or_empty().alias("text"))
            .select(*KEY, words)
            .withColumn("term", _lower_ascii(col("term")))
            .withColumn("shard", _shard_id())
        )
        # With fewer concurrent writers, Spark would sort all of a task's postings by shard.
        with settings(docs.sparkSession, {_MAX_WRITERS_CONF: str(_SHARDS + 1)}):
            return cls(materialize_corpus(postings, partition_by=["shard"]))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a unique `phrase_id` and its `terms`.

        Returns `phrase_id`, the document key, and each match's `start` and `length` in words.
        Each term may be up to `slop` positions from its expected position relative to the
        phrase's rarest term. `start` is the phrase start implied by that rarest term.

        Candidate starts are the rarest term's positions minus its offset in the phrase. These are
        intersected with the remaining posting lists in ascending order of frequency, so common
        terms are only looked up at the few remaining candidate positions.
        """
        terms = self._by_rarity(phrases)
        rarest_terms = broadcast_if_small(terms.filter(col("step") == 0))
        start = (col("position") - col("offset")).alias("start")
        anchor_postings = self._shards_with(rarest_terms).join(rarest_terms, "term")
        candidates = materialize_corpus(
            anchor_postings.select("phrase_id", *KEY, start, "length")
        )
        for step in range(1, len(_STEP_ENDS) + 1):
            previous = candidates
            candidates = self._intersect(candidates, terms, step, slop)
            release(previous)
        release(terms)
        return candidates

    def _shards_with(self, terms: DataFrame) -> DataFrame:
        """Prune the postings to the shards that the given terms hash to."""
        (shards,) = terms.agg(collect_set(_shard_id())).first()
        return self.postings.filter(col("shard").isin(shards))

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Assign each phrase term a lookup `step` by rarity. `needed` is the step's term count."""
        terms = phrases.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        vocabulary = materialize_corpus(terms.select("term").distinct())
        postings = self._shards_with(vocabulary)
        term_postings = postings.join(
            broadcast_if_small(vocabulary), "term", "left_semi"
        )
        frequencies = materialize_corpus(
            term_postings.groupBy("term").agg(count("*").alias("frequency"))
        )
        # An unindexed term has a null frequency, so it sorts first and rules out the phrase early.
        rank = row_number().over(
            Window.partitionBy("phrase_id").orderBy("frequency", "offset")
        )
        ranked_terms = materialize_corpus(
            terms.join(broadcast_if_small(frequencies), "term", "left")
            .withColumn("step", sum((rank > end).cast("int") for end in _STEP_ENDS))
            .withColumn(
                "needed", count("*").over(Window.partitionBy("phrase_id", "step"))
            )
        )
        release(vocabulary, frequencies)
        return ranked_terms

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, step: int, slop: int
    ) -> DataFrame:
        """Keep candidates where each term in this step is within `slop` of its expected position."""
        step_terms = terms.filter(col("step") == step).drop(
            "length", "frequency", "step"
        )
        expected_pos = col("start") + col("offset")
        probes = candidates.join(broadcast_if_small(step_terms), "phrase_id")
        probes = probes.withColumn(
            "position", explode(sequence(expected_pos - slop, expected_pos + slop))
        )
        probes = materialize_corpus(probes)
        probe_keys = [
            materialize_corpus(probes.select(name).distinct())
            for name in ("version", "term")
        ]
        postings = self._shards_with(probe_keys[-1])
        # These semi joins only prefilter postings before the shuffle, so skip any that need their own.
        for keys in filter(is_small, probe_keys):
            postings = postings.join(broadcast(keys), keys.columns, "left_semi")
        matched = (
            join_null_safe(
                probes.hint("merge"), postings, [*KEY, "position", "term"], "left_semi"
            )
            .groupBy(*_CANDIDATE_COLUMNS, "length", "needed")
            .agg(count_distinct("offset").alias("present"))
            .filter(col("present") == col("needed"))
            .select(candidates.columns)
        )
        already_complete = candidates.filter(
            col("length") <= _STEP_ENDS[step - 1]
        ).distinct()
        remaining_candidates = materialize_corpus(matched.union(already_complete))
        release(probes, *probe_keys)
        return remaining_candidates


def _shard_id() -> Column:
    return pmod(xxhash64("term"), lit(_SHARDS)).cast("int")


def _extract_raw_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _lower_ascii(word: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, letters.upper(), letters)
    )

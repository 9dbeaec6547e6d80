"""Detect benchmark contamination in training documents using a positional inverted index.

By default, each function builds an index and releases it afterwards. To check several benchmarks
against one corpus, build a `PhraseIndex` of the same documents once and pass it as `index`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
)

from tallyhouse.llm.corpus import (
    KEY,
    left_join_by_key,
    materialize_corpus,
    text_or_empty,
    anti_join_by_key,
)
from tallyhouse.llm.phrase_index import WORD, PhraseIndex, extract_words
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.sources.scratch import release


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Find every occurrence in `docs` of a benchmark n-gram of `window` words.

    `benchmark` has `item_id` and `text` columns. Shorter items form a single n-gram; items with no
    words never match. The result has the document key, `item_id`, and `start` and `length` in
    words. `slop` allows approximate matches, as in `PhraseIndex.search`.
    """
    occurrences, phrase_items = _search_windows(docs, benchmark, window, slop, index)
    matches = occurrences.join(broadcast_if_small(phrase_items), "phrase_id")
    return matches.select(*KEY, "item_id", "start", "length")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Add `n_words`, `n_hit` (the number of words in any match), `item_ids` and `contaminated`.

    `item_ids` holds the distinct IDs of matching items as sorted strings. Items with a null ID
    count towards `n_hit` but are omitted from `item_ids`.
    """
    occurrences, phrase_items = _search_windows(docs, benchmark, window, slop, index)
    start = col("start")
    end = col("start") + col("length")
    preceding = (
        Window.partitionBy(*KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = greatest(
        end - greatest(start, F.max(end).over(preceding), lit(0)), lit(0)
    )
    hits = (
        occurrences.withColumn("hit", new_hits)
        .groupBy(*KEY)
        .agg(F.sum("hit").alias("n_hit"))
    )
    item_ids = (
        occurrences.select(*KEY, "phrase_id")
        .distinct()
        .join(broadcast_if_small(phrase_items), "phrase_id")
        .groupBy(*KEY)
        .agg(array_sort(collect_set(col("item_id").cast("string"))).alias("item_ids"))
    )
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    )
    return left_join_by_key(
        with_counts, materialize_corpus(join_null_safe(hits, item_ids, KEY))
    ).withColumns(
        {
            "n_hit": least(coalesce("n_hit", lit(0)), "n_words"),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Drop documents with any benchmark match, leaving columns unchanged."""
    occurrences, _ = _search_windows(docs, benchmark, window, slop, index)
    return anti_join_by_key(
        docs, materialize_corpus(occurrences.select(*KEY).distinct())
    )


def _search_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index: PhraseIndex | None,
) -> tuple[DataFrame, DataFrame]:
    """Return occurrences of distinct benchmark n-grams and a `phrase_id` to `item_id` mapping."""
    last_start = greatest(size("words") - window + 1, lit(1))
    ngrams = materialize_corpus(
        benchmark.select("item_id", extract_words(text_or_empty()).alias("words"))
        .filter(size("words") > 0)
        .withColumn("first", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", col("first"), window).alias("terms"))
        .distinct()
    )
    unique_ngrams = ngrams.select("terms").distinct()
    phrases = materialize_corpus(
        unique_ngrams.withColumn("phrase_id", monotonically_increasing_id())
    )
    search_index = index or PhraseIndex.build(docs)
    occurrences = search_index.search(phrases, slop)
    if index is None:
        release(search_index.postings)
    return occurrences, ngrams.join(phrases, "terms").select("phrase_id", "item_id")

"""Token counts per section or field, computed by encoding each whole document once.

Encoding sections separately would count tokens that the model never sees, since a token can span
a section boundary. Instead, token character spans are interval-joined to section spans inside the
task that encoded them, which avoids a shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tokenizing import encode_chunks, read_vocabulary
from tallyhouse.llm.workers import Batches, map_batches, row_chunks

ATTRIBUTION_RULES = ("largest_overlap", "first_character", "last_character")

_SCHEMA = (
    "doc_id bigint, section_no bigint, section string, char_start bigint, char_end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


def count_by_line(
    docs: DataFrame, rule: str = "largest_overlap", tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per line, including its trailing newline. See `count_by_section`.

    A null or empty text is treated as one empty line with no tokens.
    """
    lines = split(text_or_empty(), r"\n(?!\z)")
    # The last line extends to the end of the text, with or without a trailing newline.
    sections = transform(
        lines, lambda line: _section_struct("line", F.length(line) + 1)
    )
    return count_by_section(docs, text_or_empty(), sections, rule, tokenizer_path)


def count_by_field(
    docs: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest_overlap",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens per field in the concatenation of `fields`. See `count_by_section`.

    Null fields are treated as empty. Each separator belongs to the preceding field.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    lengths = (F.length(value) + len(separator) for value in values)
    sections = array(*map(_section_struct, fields, lengths))
    return count_by_section(
        docs, concat_ws(separator, *values), sections, rule, tokenizer_path
    )


def count_by_section(
    docs: DataFrame,
    text: Column,
    sections: Column,
    rule: str = "largest_overlap",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per section of each input row, with its attributed token count in `n_tokens`.

    `sections` is an array of (`name`, `length`) structs describing consecutive character ranges
    from the start of `text`. The last section ends at the end of the text. If there are no
    sections, the whole text is treated as one unnamed section.

    Each token is attributed to exactly one section, so a document's counts sum to `doc_tokens`. For
    a token spanning several sections, `rule` selects the one with the `largest_overlap` (earliest
    on ties), or the one containing its `first_character` or `last_character`. `n_crossing` counts
    the boundary-crossing tokens that overlap a section, regardless of attribution.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    sections = when(size(sections) > 0, sections).otherwise(
        array(_section_struct(None, lit(0)))
    )
    sectioned_docs = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(text, lit("")).alias("text"),
        sections.alias("sections"),
    )
    return map_batches(
        sectioned_docs, partial(_counts, read_vocabulary(tokenizer_path), rule), _SCHEMA
    )


def _section_struct(name: str | None, length: Column) -> Column:
    return struct(lit(name).cast("string").alias("name"), length.alias("length"))


def _counts(vocabulary: str, rule: str, batches: Batches) -> Batches:
    for chunk, tokens in encode_chunks(vocabulary, row_chunks(batches)):
        sections = chunk["sections"].flatten()
        section_counts = chunk["sections"].value_lengths().to_numpy()
        doc_idx = lengths_to_segment_ids(section_counts)
        section_offsets = lengths_to_offsets(section_counts)
        # Character offsets are relative to the whole chunk, matching the token spans.
        doc_bounds = lengths_to_offsets(pc.utf8_length(chunk["text"]).to_numpy())
        char_offsets = lengths_to_offsets(
            np.maximum(pc.fill_null(sections.field("length"), 0).to_numpy(), 0)
        )
        char_start = np.minimum(
            char_offsets[:-1] - char_offsets[section_offsets[doc_idx]],
            np.diff(doc_bounds)[doc_idx],
        )
        bounds = np.append(doc_bounds[doc_idx] + char_start, doc_bounds[-1])

        n_tokens, n_crossing = _attribute_tokens(*tokens.spans(), bounds, rule)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "section_no": np.arange(len(doc_idx)) - section_offsets[doc_idx] + 1,
                "section": sections.field("name"),
                "char_start": char_start,
                "char_end": bounds[1:] - doc_bounds[doc_idx],
                "n_tokens": n_tokens,
                "n_crossing": n_crossing,
                "doc_tokens": np.diff(tokens.offsets)[doc_idx],
            }
        )


def _attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count the attributed and boundary-crossing tokens of each section delimited by `bounds`."""
    char_to_section = lengths_to_segment_ids(np.diff(bounds))
    first_section = char_to_section[starts]
    last_section = char_to_section[ends - 1]
    crossing_idx = np.flatnonzero(first_section < last_section)
    n_spanned = (last_section - first_section + 1)[crossing_idx]
    token_idx = np.repeat(crossing_idx, n_spanned)
    section_idx = concat_ranges(first_section[crossing_idx], n_spanned)
    overlap = np.minimum(ends[token_idx], bounds[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], bounds[section_idx])
    assignments = last_section if rule == "last_character" else first_section
    if rule == "largest_overlap":
        assignments[crossing_idx] = section_idx[
            np.lexsort([section_idx, -overlap, token_idx])[
                lengths_to_offsets(n_spanned)[:-1]
            ]
        ]
    count_per_section = partial(np.bincount, minlength=len(bounds) - 1)
    return count_per_section(assignments), count_per_section(section_idx[overlap > 0])

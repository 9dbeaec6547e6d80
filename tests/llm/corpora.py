"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "version",
    "score",
    "start",
    "SPANS",
    "copies",
    "size",
    "kept",
    "finding",
    "a.b",
    "___",
)

_SYLLABLES = "an ber cho da el fi gru ha in jo ké lu mo ñe or pa qui ro su tü".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and IDs."""
    return [
        (900, None, "odd"),
        (901, "", None),
        (902, " \t\n", "odd"),
        (None, random_text(900, 60), None),
        (None, None, None),
        (903, random_text(901, 80), "odd"),
        (903, random_text(901, 80), "odd"),
        (904, random_text(902, 40), "odd"),
        (904, random_text(903, 45), "other"),
        (-905, "ÄÖ İstanbul 漢字 😀\x00 a b\r\n", "odd"),
        (2**62, random_text(904, 90_000), "odd"),
    ]


def documents(spark, rows: Sequence[Sequence], partitions: int = 3):
    """Create a DataFrame of `doc_id`, `text` and optional `source`, plus name-collision columns."""
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("unrelated"))
    return (
        create_df(spark, rows, SCHEMA)
        .repartition(partitions)
        .withColumns(conflicting_columns)
    )

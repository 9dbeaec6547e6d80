"""Tests that PII detection matches reference regexes and learns missed values from context.

All addresses and numbers are synthetic test data.
"""

import random
import re
from string import ascii_lowercase

from tallyhouse.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df
from tests.test_growth import counted


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def learned_values(pii_df):
    rows = pii_df.collect()
    return {
        (s.kind, row.text[s.start : s.end])
        for row in rows
        for s in row.spans
        if s.is_learned
    }


def test_detected_spans_match_reference_regexes(spark, as_if_large):
    rng = random.Random(4)
    parts = [
        *"@@..  -+_(😀é\n",
        "a",
        "b.c",
        "7",
        "25",
        "256",
        "1.2",
        "0.0",
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices([*parts, "+1 555", "010-0199"], k=40)) for _ in range(400)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000001.2.3.4", "9" * 30 + ".1.1.1"]
    texts += ["1 " * 50_000, "x@" + "y." * 50_000 + "z", "n@example.org " * 5000]
    rows = [
        *enumerate(texts),
        (None, "a@b.c"),
        (800, "a@b.c x@y.z"),
        (800, "a@b.c x@y.z"),
    ]
    rows += edge_case_rows()
    expected = [(row[0], reference_spans(row[1])) for row in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_FORMATS
    )
    actual = find_personal_data(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, [tuple(s[:3]) for s in r.spans if not s.is_learned]) for r in actual
    ]
    assert_same_rows(actual, expected)


def test_span_offsets_account_for_surrounding_text(spark):
    rng = random.Random(5)
    values = [
        "a.b+c@d-e.org",
        "10.0.0.1",
        "999.0.0.1",
        "4111 1111 1111 1111",
        "12",
        "@",
        "+",
    ]
    values += ["+1 (555) 010-0199", "+1" + " (.-) " * 30 + "555 010 0199"]
    fillers = [
        "",
        " ",
        "\n",
        " a ",
        "(x)",
        "é",
        " 😀 漢字。",
        "x" * 200,
        f" {random_text(1, 30)} ",
    ]
    texts = [
        "".join(rng.choice(fillers) + rng.choice([*values, ""]) for _ in range(8))
        for _ in range(300)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *edge_case_rows(),
    ]
    expected = [(row[0], reference_spans(row[1])) for row in rows]
    rows += [(800, f" {'x' * 200_000} 10.0.0.1 {'a ' * 100_000}{'y' * 200_000}@b.org")]
    expected += [(800, [("email", 400_011, 600_017), ("ip", 200_002, 200_010)])]
    actual = find_personal_data(
        documents(spark, rows), bootstrap=BootstrapConfig(iterations=0)
    ).collect()
    actual = [
        (r.doc_id, [tuple(s[:3]) for s in r.spans if not s.is_learned]) for r in actual
    ]
    assert_same_rows(actual, expected)


def test_non_pii_numbers_cause_no_shuffle(spark, tmp_path):
    rows = [(n, f"On 3 May {1900 + n} all 12 of them left") for n in range(100)]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    with counted(spark, tmp_path) as metrics:
        pii_df = find_personal_data(docs)
    assert metrics["shuffled"] == 0
    assert [row.spans for row in pii_df.collect()] == [[]] * len(rows)


def test_bootstrap_learns_new_patterns_from_discovered_values(spark):
    texts = [f"Please call +1 555 010 01{n:02} soon" for n in range(60)]
    texts += [f"Please call 555-02{n:02} soon or fax: 555-02{n:02}" for n in range(12)]
    texts += [
        "Our fax: 555-0399",
        "Order 555-0444 has shipped",
        "Please call mother soon",
    ]
    docs = documents(spark, list(enumerate(texts)))
    first_pass_values = {("phone", f"555-02{n:02}") for n in range(12)}
    assert (
        learned_values(
            find_personal_data(docs, bootstrap=BootstrapConfig(iterations=1))
        )
        == first_pass_values
    )
    assert learned_values(find_personal_data(docs)) == first_pass_values | {
        ("phone", "555-0399")
    }


def test_bootstrap_learns_new_kind_from_seeds_and_ignores_generic_patterns(spark):
    texts = [f"badge ST-100{n} and see ST-100{n}" for n in range(8)]
    texts += ["badge ZZ-77777", *(f"see page-{n}00" for n in range(20))]
    seeds = create_df(
        spark, [(f"ST-100{n}", "staff") for n in range(8)], "value string, kind string"
    )
    actual = learned_values(
        find_personal_data(documents(spark, list(enumerate(texts))), seeds)
    )
    assert actual == {
        ("staff", "ZZ-77777"),
        *(("staff", f"ST-100{n}") for n in range(8)),
    }


def test_any_token_can_be_a_seed_or_match_a_learned_pattern(spark):
    texts = [f"Mail u{n}@example.org, the u{n}@example.org" for n in range(20)]
    texts += [f"the {letter}word" for letter in "abcdefghijklmnopqrst"]
    cases = {
        "😀 Mail jane@intranet! Or mail bo.": "😀 Mail [EMAIL]! Or mail [EMAIL].",
        "Mail müller85": "Mail [EMAIL]",
        "jane@intranet left": "[EMAIL] left",
        "bo is a word too": "bo is a word too",
        "Mail a+b@example.org": "Mail [EMAIL]",
        "the aword": "the aword",
        "(E-MAIL kim": "(E-MAIL [EMAIL]",
        "kim will mail ": "kim will mail ",
        "ann left": "[USER] left",
        "login Юля": "login [USER]",
    }
    names = ["ann", "bea", "cy", "dov", "eve", "fay", "gus", "zoë"]
    texts += [f"login {name}" for name in names]
    seeds = create_df(
        spark, [(name, "user") for name in names], "value string, kind string"
    )
    rows = [
        *enumerate([*texts, "", None]),
        *((None, text) for text in [*cases, *cases]),
    ]
    pii_df = find_personal_data(
        documents(spark, rows), seeds, BootstrapConfig(iterations=1)
    )
    redacted_df = redact(pii_df).filter("doc_id IS NULL").select("text")
    assert_same_rows(redacted_df, [(text,) for text in cases.values()] * 2)


def test_token_search_does_not_shuffle_neighbouring_words(spark, as_if_large, tmp_path):
    rng = random.Random(6)
    filler = " ".join("".join(rng.choices(ascii_lowercase, k=99)) for _ in range(2000))
    rows = [
        (1, f"ann {filler} ann"),
        (2, "- ann"),
        (2, "- ann"),
        (2, "a ann."),
        (None, "ann"),
    ]
    docs = create_df(spark, [*rows, (3, None), (4, "")], "doc_id bigint, text string")
    seeds = create_df(
        spark, [("ann", "user"), (None, "user")], "value string, kind string"
    )
    with counted(spark, tmp_path) as metrics:
        pii_df = find_personal_data(docs, seeds, BootstrapConfig(iterations=0))
    expected = [(1, [0, 200_004]), *[(2, [2])] * 3, (None, [0]), (3, []), (4, [])]
    assert_same_rows(pii_df.select("doc_id", "spans.start"), expected)
    # Without broadcast joins, each word is shuffled once as a token and once within its document.
    assert metrics["shuffled_bytes"] < 2.5 * len(filler)


def test_redaction(spark):
    rows = [(1, "😀 10.0.0.1 or a@b.org!"), (2, None), (3, "a@1.2.3.4 x"), (4, "plain")]
    redacted_df = redact(find_personal_data(documents(spark, rows))).select(
        "doc_id", "text"
    )
    expected = [
        (1, "😀 [IP] or [EMAIL]!"),
        (2, None),
        (3, "[EMAIL][IP] x"),
        (4, "plain"),
    ]
    assert_same_rows(redacted_df, expected)


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []

"""Finding personal data by fixed formats and by contexts learned from them, in built-ins only.

Emails, IP addresses, card numbers and phone numbers in their usual formats are the seeds. The words
around a seed are lexical patterns. As in Snowball (Agichtein and Gravano, 2000), a pattern earns
confidence from the values that it is seen with, and a value from its patterns, over and over.
Trusted patterns so discover identifiers that no format describes.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyhouse.functions.conditions import any_of
from tallyhouse.llm.corpus import (
    KEY,
    left_join_by_key,
    select_keyed_texts,
    materialize_corpus,
    text_or_empty,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import release

# Possessive repeats and look-behinds keep matching linear, and the stack flat, on any text.
FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidates wherever they stand: letters and digits, with inner punctuation, that include a digit.
_CANDIDATE_REGEX = (
    r"(?<![A-Za-z0-9._/@-])(?=[A-Za-z._/@-]*+[0-9])"
    r"[A-Za-z0-9]++(?:(?:[._/@-]|(?<=[0-9])\x20(?=[0-9]))[A-Za-z0-9]++)*+"
)
_MIN_CANDIDATE_LENGTH = 6
_DIGITS_AND_AT = "0123456789@"
# Prose is whole words with no digit or at sign, and the breaks around them. No format or candidate
# may reach into it, so its second character rules out the punctuation inside a phone number.
_DELIMITER_REGEX = r"[^A-Za-z0-9._%+/@-]"
_PROSE_REGEX = rf"{_DELIMITER_REGEX}[^{_DIGITS_AND_AT}\x20().-][^{_DIGITS_AND_AT}]*{_DELIMITER_REGEX}"
# Candidates as seeds or in a trusted pattern's slot: of any script and length, with a digit or not.
_TOKEN_REGEX = (
    r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+"
    r"(?:(?:[._/@%+-]|(?<=[0-9])\x20(?=[0-9]))[\p{L}\p{M}\p{N}]++)*+"
)
_GAP_REGEX = r"[^\p{L}\p{N}]*+"
# A piece is a token with the gap before it, so the lengths of pieces add up to offsets.
_GAP_AND_TOKEN_REGEX = _GAP_REGEX + _TOKEN_REGEX
_NUMERIC_KINDS = ["ip", "card", "phone"]
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """How far patterns and values are trusted.

    A pattern's confidence in a kind is the summed confidence of its distinct values of that kind,
    over the number of all its values plus `doubt`, so a few lucky values prove nothing. Patterns
    of at least `min_confidence` are used. With the defaults that takes five known values.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 3.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans`: structs of `kind`, `start`, exclusive `end`, `confidence` and `is_learned`.

    Offsets count code points. Spans are ordered by kind, as in `FORMATS`, and then by start. A text
    with none, such as a null or empty one, has an empty array.

    A format's matches are leftmost and do not overlap each other. One that fails its check is
    dropped without a retry: parts of at most 255, 13 to 19 digits that pass Luhn's test, or 9 to 15
    digits. Learned spans never overlap those that stay. `seeds` may list further known entities by
    `value` and `kind`, such as staff numbers, which may be of new kinds.

    Any token can be a seed or be discovered, but a plain word is never taken for an IP address or
    a card or phone number. A discovered token that could be an ordinary word or a small number is
    marked only in the slots of trusted patterns. Other values are marked wherever they stand.
    """
    mentions = materialize_corpus(_mentions(docs))
    formatted = mentions.filter(col("kind").isNotNull()).drop("value", "patterns")
    discovered = _bootstrap_spans(docs, mentions, seeds, bootstrap)

    learned = discovered.withColumn("is_learned", lit(True))
    certain = formatted.withColumns({"confidence": lit(1.0), "is_learned": lit(False)})
    place = array_position(array_append(lit(list(FORMATS)), col("kind")), col("kind"))
    span = struct("kind", "start", "end", "confidence", "is_learned").alias("span")
    ordered = array_sort(collect_list(struct(place.alias("place"), span)))["span"]
    spans = materialize_corpus(
        certain.unionByName(learned).groupBy(*KEY).agg(ordered.alias("spans"))
    )
    release(mentions, discovered)
    return left_join_by_key(docs, spans).withColumn("spans", coalesce("spans", array()))


def redact(found: DataFrame) -> DataFrame:
    """Replace the `spans` of `find_personal_data` in the `text` by tags such as `[EMAIL]`.

    Spans that overlap each leave a tag. A null text stays null.
    """
    by_start = array_sort("spans", lambda one, other: one["start"] - other["start"])

    def hide(done: Column, span: Column) -> Column:
        between = substring("text", done["end"] + 1, span["start"] - done["end"])
        tagged = concat(done["text"], between, lit("["), upper(span["kind"]), lit("]"))
        return struct(
            tagged.alias("text"), greatest(done["end"], span["end"]).alias("end")
        )

    def finish(done: Column) -> Column:
        return concat(done["text"], substr("text", done["end"] + 1))

    nothing = struct(lit("").alias("text"), lit(0).alias("end"))
    return found.withColumn("text", aggregate(by_start, nothing, hide, finish))


def _mentions(docs: DataFrame) -> DataFrame:
    """Valid matches of the formats, and with no `kind` the candidates that overlap none of them."""
    # These all need a digit or an at sign. `_tokens` reads the other texts too.
    texts = select_keyed_texts(docs.filter(_has_digit_or_at_sign()))
    rows = (
        _find_regex_matches(texts, {**FORMATS, None: _CANDIDATE_REGEX})
        .select(
            *KEY,
            "kind",
            "number",
            col("match.value"),
            (length("match.before") + length("match.value")).alias("advance"),
            _context_patterns(col("match.before"), col("match.after")).alias(
                "patterns"
            ),
        )
        .filter(col("value").isNotNull())
        .distinct()
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*KEY, "kind").orderBy("number"))
        .cast("int")
    )
    placed = rows.withColumns({"start": end - length("value"), "end": end})
    return _drop_overlapping_mentions(placed.filter(_is_valid(col("value"))))


def _has_digit_or_at_sign() -> Column:
    # Eleven searches of the bytes cost less than decoding the text for one regex.
    text = text_or_empty().cast("binary")
    return any_of([contains(text, lit(sign.encode())) for sign in _DIGITS_AND_AT])


def _drop_overlapping_mentions(placed: DataFrame) -> DataFrame:
    """The mentions that have a `kind`, and those others that overlap none of them."""
    has_kind = col("kind").isNotNull()
    document = Window.partitionBy(*KEY)
    taken_until = F.max(when(has_kind, col("end"))).over(document.orderBy("start"))
    taken_from = F.min(when(has_kind, col("start"))).over(
        document.orderBy(desc("start"))
    )
    overlaps = (taken_until > col("start")) | (taken_from < col("end"))
    free = placed.withColumn(
        "stays", has_kind | ~coalesce(overlaps, lit(False))
    ).filter("stays")
    return free.select(*KEY, "kind", "start", "end", "value", "patterns")


def _find_tokens(docs: DataFrame, mentions: DataFrame, wanted: DataFrame) -> DataFrame:
    """The tokens outside the formats' matches whose `value`, or `cue`, is in a stored table."""
    (by,) = wanted.columns
    hits = _tokenize_with_positions(select_keyed_texts(docs), by).join(
        broadcast_if_small(wanted), by, "left_semi"
    )
    hits = materialize_corpus(
        hits.groupBy(*KEY).agg(sort_array(collect_set("number")).alias("hits"))
    )

    def with_neighbours(number: Column, place: Column) -> Column:
        passed = coalesce(get("hits", place - 1), lit(-1))
        since = F.slice("pieces", passed + 2, number - passed)
        earlier, previous, piece, after = (
            get("pieces", number + step) for step in range(-2, 2)
        )
        return struct(
            number.alias("number"),
            length(array_join(since, "")).alias("advance"),
            concat_ws("", earlier, previous).alias("before"),
            piece.alias("piece"),
            after.alias("after"),
        )

    pieces = regexp_extract_all("text", lit(rf"\G{_GAP_AND_TOKEN_REGEX}"), 0)
    rows = left_join_by_key(select_keyed_texts(docs), hits).filter(
        col("hits").isNotNull()
    )
    # Made by a generator, the array is computed once however often it is used.
    rows = rows.select(*KEY, "hits", explode(array(pieces)).alias("pieces"))
    rows = rows.select(*KEY, inline(transform("hits", with_neighbours)))
    rows = rows.withColumn("value", regexp_extract("piece", _TOKEN_REGEX, 0))
    gap = left("piece", length("piece") - length("value"))
    patterns = _context_patterns(concat("before", gap), col("after")).alias("patterns")
    rows = rows.select(*KEY, "number", "value", patterns, "advance").distinct()
    end = F.sum("advance").over(Window.partitionBy(*KEY).orderBy("number")).cast("int")
    placed = rows.withColumns({"start": end - length("value"), "end": end})
    has_kind = col("kind").isNotNull()
    placed = placed.unionByName(mentions.filter(has_kind), allowMissingColumns=True)
    tokens = materialize_corpus(_drop_overlapping_mentions(placed).filter(~has_kind))
    release(hits)
    return tokens


def _tokenize_with_positions(texts: DataFrame, by: str) -> DataFrame:
    """Every token's `number` in its text, with only its `value` or only its `cue`."""
    if by == "value":
        values = regexp_extract_all("text", lit(_TOKEN_REGEX), 0)
        return texts.select(*KEY, posexplode(values).alias("number", "value"))
    # Two pieces and a gap lead up to a token. The first tokens get zeros, which are no one's cue.
    padded = concat(lit("0\n0\n"), "text")
    leads = regexp_extract_all(
        padded,
        lit(
            rf"\G(?=({_GAP_AND_TOKEN_REGEX}{_GAP_AND_TOKEN_REGEX}{_GAP_REGEX}).){_GAP_AND_TOKEN_REGEX}"
        ),
        1,
    )
    rows = texts.select(*KEY, posexplode(leads).alias("number", "before"))
    # No wanted cue is empty. A join on one that can be null would compute it twice more to filter.
    cue = coalesce(_context_patterns(col("before"), lit(""))[0], lit(""))
    return rows.select(*KEY, "number", cue.alias("cue"))


class _TokenSearch:
    """Finds tokens by their `value` or their `cue`, and reads the texts again only for new ones."""

    def __init__(self, docs: DataFrame, mentions: DataFrame, by: str) -> None:
        self._docs = docs
        self._mentions = mentions
        self._by = by
        self._found = mentions.limit(0)
        self._asked = self._found.select(col("value").alias(by))
        self.stored: list[DataFrame] = []

    def find(self, wanted: DataFrame) -> DataFrame:
        """The mentions of all tokens that were wanted so far."""
        new = wanted.select(self._by).subtract(self._asked)
        if not new.isEmpty():
            new = materialize_corpus(new)
            found = _find_tokens(self._docs, self._mentions, new)
            self._asked, self._found = self._asked.union(new), self._found.union(found)
            self.stored += [new, found]
        return self._found


def _find_regex_matches(
    texts: DataFrame, regexes: Mapping[str | None, str]
) -> DataFrame:
    """Each kind's matches with the text between them, whose lengths add up to their offsets.

    They are sought in the text without its prose. The whole text is read again only for the kinds
    of which it has a valid match.
    """
    values, gaps = [], []
    for kind, regex in regexes.items():
        name = lit(kind).cast("string")
        matched = regexp_extract_all("without_prose", lit(regex), 0)
        values.append(struct(name.alias("kind"), matched.alias("value")))
        gap = lit(rf"(?s)((?:{_PROSE_REGEX}|(?!{regex}).)*+)(?:{regex}|\z)")
        gaps.append(
            when(col("kind").eqNullSafe(name), regexp_extract_all("text", gap, 1))
        )
    after = F.slice("before", 2, size("before")).alias("after")
    matches = posexplode(arrays_zip("value", "before", after)).alias("number", "match")
    return (
        texts.withColumn("without_prose", regexp_replace("text", _PROSE_REGEX, "\n"))
        .select(*KEY, "text", inline(array(*values)))
        .filter(exists("value", _is_valid))
        .withColumn("before", coalesce(*gaps))
        .select(*KEY, "kind", matches)
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """A mention's contexts: the word before it, the two words before it, and one on either side."""
    word = r"\p{L}++"
    gap = r"[^\p{L}\p{N}]{0,4}+"
    reach = lit(_CONTEXT_CHARACTERS)
    before = lower(right(before, reach))
    after = lower(left(after, reach))
    one = regexp_substr(before, lit(rf"{word}{gap}\z"))
    two = regexp_substr(before, lit(rf"{word}{gap}{word}{gap}\z"))
    following = regexp_substr(after, lit(rf"\A{gap}{word}"))
    slot = lit("<>")
    return array(concat(one, slot), concat(two, slot), concat(one, slot, following))


def _is_valid(value: Column) -> Column:
    kind = col("kind")
    digits = regexp_replace(value, "[^0-9]", "")
    is_byte = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return (
        when(
            kind == "ip", forall(split(value, r"\."), lambda part: part.rlike(is_byte))
        )
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(kind.isNotNull() | (length(value) >= _MIN_CANDIDATE_LENGTH))
    )


def _passes_luhn(digits: Column) -> Column:
    from_right = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    doubled = transform(
        from_right, lambda digit, place: digit.cast("int") * (1 + place % 2)
    )
    total = aggregate(
        doubled, lit(0), lambda so_far, n: so_far + n - 9 * (n > 9).cast("int")
    )
    return total % 10 == 0


def _bootstrap_spans(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """The spans that no format matches, with their likeliest `kind` and the `confidence` in it."""
    known = mentions.select("value", "kind").dropna()
    seeds = known.limit(0) if seeds is None else seeds.select("value", "kind").dropna()
    certain = known.union(seeds).withColumn("confidence", lit(1.0))
    values = materialize_corpus(_select_most_likely_kind(certain))
    value = col("value")
    is_distinctive = (length(value) >= _MIN_CANDIDATE_LENGTH) & value.rlike(
        r"[\p{N}._@]"
    )
    by_value = _TokenSearch(docs, mentions, "value")
    by_cue = _TokenSearch(docs, mentions, "cue")
    anywhere = by_value.find(seeds)
    in_slots = mentions.limit(0)
    spent = []
    for _ in range(bootstrap.iterations):
        links = materialize_corpus(_build_pattern_value_pairs(mentions.union(anywhere)))
        patterns = materialize_corpus(
            _select_trusted_patterns(links, values, bootstrap)
        )
        if patterns.isEmpty():
            release(links, patterns)
            break
        # To vouch for any token, a pattern must earn its trust again among all that fill its slot.
        used = links.join(broadcast_if_small(patterns), "pattern", "left_semi")
        tokens = by_cue.find(used)
        fillers = _build_pattern_value_pairs(tokens).join(
            broadcast_if_small(patterns), "pattern", "left_semi"
        )
        fillers = materialize_corpus(used.unionByName(fillers).distinct())
        specific = materialize_corpus(
            _select_trusted_patterns(fillers, values, bootstrap)
        )
        inferred = _infer_value_confidence(links, patterns).union(
            _infer_value_confidence(fillers, specific)
        )
        earlier = values
        values = materialize_corpus(_select_most_likely_kind(certain.union(inferred)))
        release(earlier, links, patterns, fillers)
        spent.append(specific)
        slots = tokens.withColumn("pattern", explode("patterns"))
        slots = slots.join(broadcast_if_small(specific), "pattern", "left_semi")
        in_slots = slots.select(mentions.columns)
        accepted = in_slots.join(broadcast_if_small(values), "value", "left_semi")
        anywhere = by_value.find(accepted.filter(is_distinctive))
    candidates = mentions.filter(col("kind").isNull()).union(anywhere).union(in_slots)
    spans = candidates.drop("kind", "patterns").join(
        broadcast_if_small(values), "value"
    )
    spans = materialize_corpus(spans.drop("value").distinct())
    release(values, *spent, *by_value.stored, *by_cue.stored)
    return spans


def _build_pattern_value_pairs(mentions: DataFrame) -> DataFrame:
    """Each `pattern` with each `value` in its slot, and its `cue`: the word before the slot."""
    cue = col("patterns")[0].alias("cue")
    return (
        mentions.select(explode("patterns").alias("pattern"), cue, "value")
        .dropna()
        .distinct()
    )


def _select_trusted_patterns(
    links: DataFrame, values: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    breadth = links.groupBy("pattern").agg(count("*").alias("values"))
    return (
        links.join(broadcast_if_small(values), "value")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"))
        .join(breadth, "pattern")
        .withColumn("confidence", col("support") / (col("values") + bootstrap.doubt))
        .filter(col("confidence") >= bootstrap.min_confidence)
    )


def _infer_value_confidence(links: DataFrame, patterns: DataFrame) -> DataFrame:
    fits = ~col("kind").isin(_NUMERIC_KINDS) | col("value").rlike(r"[\p{N}@]")
    votes = (
        links.join(broadcast_if_small(patterns), "pattern")
        .filter(fits)
        .groupBy("value", "kind")
    )
    # A value is wrong only if all of its patterns are.
    return votes.agg((1 - product(1 - col("confidence"))).alias("confidence"))


def _select_most_likely_kind(values: DataFrame) -> DataFrame:
    best = values.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")

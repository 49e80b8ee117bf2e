"""Detect personal data (PII), first by format and then by surrounding context.

Email and IP addresses, card numbers and international phone numbers are matched by format. These
matches also seed pattern bootstrapping: the words around each candidate identifier form context
patterns, such as `reach me _`, and patterns that mostly match seeds are used to discover
identifiers in unknown formats.

Only native DataFrame operations are used; no Python runs on the executors. Texts are scanned once.
Only the candidates and the passthrough columns of rows with unresolved candidates are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    format_string,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from racklens.llm.bootstrapping import BootstrapResult, BootstrapThresholds, bootstrap
from racklens.llm.columns import let, find_regex_matches
from racklens.llm.identifiers import (
    CANDIDATE_PATTERN,
    CANDIDATE_LENGTHS,
    IDENTIFIER_FORMATS,
    NON_PII_PATTERN,
    IdentifierFormat,
)
from racklens.operators.joins import salted_join
from racklens.scratch import materialize

# Span kind for identifiers discovered from context.
DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 64

# Match up to two words on either side. Separators are skipped, but a digit ends the context.
_WORD, _SIGNS = r"(\p{L}+)", r"[^\p{L}\p{N}]"
_WORDS_BEFORE = rf"(?<!\p{{L}})(?:{_WORD}{_SIGNS}{{1,5}})?{_WORD}{_SIGNS}{{0,5}}\z"
_WORDS_AFTER = rf"^{_SIGNS}{{0,5}}{_WORD}(?:{_SIGNS}{{1,5}}{_WORD})?"


@dataclass(frozen=True)
class PersonalData:
    """Rows with their `spans`, and the trusted `patterns` (see `bootstrapping.BootstrapResult`)."""

    rows: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    formats: Sequence[IdentifierFormat] = IDENTIFIER_FORMATS,
    thresholds: BootstrapThresholds = BootstrapThresholds(),
    seeds: DataFrame | None = None,
) -> PersonalData:
    """Return each row's `keep` columns and a `spans` array locating the PII in its full text.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `confidence`, and the
    context `pattern` that detected it, if any. Spans are sorted by start, then by the order of
    `formats`, with discovered spans last; spans of different kinds may overlap. Every occurrence of
    a discovered identifier is flagged, case-insensitively.

    `seeds` supplies known personal identifiers, such as customer numbers, in a `value` column of
    any length. They are flagged with confidence 1 and, like format matches, count as evidence for
    their context patterns. A seed is ignored if it is null, does not match `CANDIDATE_PATTERN` or
    matches `NON_PII_PATTERN`.

    Null or empty texts have no spans, and runtime is linear in text length. Each input row produces
    one output row, including duplicates and null ids, but duplicates add no evidence. Other columns
    are ignored, a `spans` column in `keep` is overwritten, and empty input gives empty output.
    """
    keep = [name for name in keep if name.lower() != "spans"]
    text = coalesce(col(text_col).cast("string"), lit(""))
    extracted = docs.select(
        monotonically_increasing_id().alias("row"),
        struct(*keep).alias("kept"),
        concat(*(_find_format_spans(text, fmt) for fmt in formats)).alias("certain"),
        _candidates(text, formats).alias("candidates"),
    )
    has_unresolved = exists("candidates.is_seed", isnull)
    # Materialize so that the generated row ids stay stable across task retries.
    scanned = materialize(extracted.withColumn("in_doubt", has_unresolved))
    mentions = scanned.select("row", inline("candidates"))
    bootstrap_result = _bootstrap_patterns(mentions, thresholds, seeds)
    unresolved = mentions.filter("is_seed IS NULL").select(
        "row", "start", "end", "instance"
    )
    span = _span(DISCOVERED_KIND, *map(col, ("start", "end", "confidence", "pattern")))
    discovered = (
        salted_join(unresolved, bootstrap_result.instances, ["instance"])
        .groupBy("row")
        .agg(collect_list(span).alias("discovered"))
    )
    spans = concat("certain", coalesce("discovered", array()))
    sorted_spans = _sort_spans(spans, [*(fmt.kind for fmt in formats), DISCOVERED_KIND])
    resolved_rows = scanned.filter("in_doubt").join(discovered, "row", "left")
    rows = scanned.filter("NOT in_doubt").unionByName(
        resolved_rows, allowMissingColumns=True
    )
    return PersonalData(
        rows.select("kept.*", sorted_spans.alias("spans")), bootstrap_result.patterns
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`, merging overlapping spans. Null text stays null."""
    # UTF-32 is fixed-width, so a substring can be extracted without scanning from the start.
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def redact_encoded(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_slice = encoded.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(byte_order_mark, byte_slice), "UTF-32")

        def replace_spans(ends: Column) -> Column:
            def render_segment(span: Column, index: Column) -> Column:
                # A span overlaps no earlier span iff as many spans have ended as have started.
                placeholder = format_string("[%s]", upper(span["kind"]))
                preceding_text = decode_slice(ends[index], span["start"])
                return when(
                    ends[index] <= span["start"], concat(preceding_text, placeholder)
                )

            tail = decode_slice(array_max(ends), length(text))
            return concat(array_join(transform(spans, render_segment), ""), tail)

        return let(sort_array(array_prepend(spans["end"], 0)), replace_spans)

    return when(size(spans) > 0, let(encode(text, "UTF-32"), redact_encoded)).otherwise(
        text
    )


def summarize_spans(
    spans_df: DataFrame, formats: Sequence[IdentifierFormat] = IDENTIFIER_FORMATS
) -> DataFrame:
    """Return span counts per format, their spans' SHA-256, and all `spans` as `kind:start:end,...`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long")

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = [fmt.kind for fmt in formats]
    return spans_df.select(
        *spans_df.columns[:-1],
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND).alias("n_discovered"),
    )


def _bootstrap_patterns(
    mentions: DataFrame, thresholds: BootstrapThresholds, seeds: DataFrame | None
) -> BootstrapResult:
    """Run bootstrapping, including any supplied seeds as generation 0 instances."""
    if seeds is None:
        return bootstrap(mentions, thresholds)
    seed_instances = seeds.select(
        _instance_hash(col("value").cast("string")).alias("instance")
    ).distinct()
    seed_instances = materialize(
        seed_instances.withColumns({"confidence": lit(1.0), "generation": lit(0)})
    )
    contexts = mentions.select("instance", "patterns", "is_seed").distinct()
    is_seed = coalesce("is_seed", col("generation") == 0)
    seeded = salted_join(contexts, seed_instances, ["instance"], "left").withColumn(
        "is_seed", is_seed
    )
    result = bootstrap(seeded, thresholds)
    return BootstrapResult(
        result.patterns,
        result.instances.unionByName(seed_instances, allowMissingColumns=True),
    )


def _instance_hash(value: Column) -> Column:
    return unhex(md5(lower(value)))


def _span(
    kind: str, start: Column, end: Column, confidence: Column, pattern: Column
) -> Column:
    names = "kind", "start", "end", "confidence", "pattern"
    values = lit(kind), start, end, confidence, pattern.cast("string")
    return struct(*(value.alias(name) for name, value in zip(names, values)))


def _sort_spans(spans: Column, kinds: list[str]) -> Column:
    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(kinds), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def _find_format_spans(text: Column, fmt: IdentifierFormat) -> Column:
    prefiltered = when(text.contains(fmt.mark), text)
    valid_matches = F.filter(
        find_regex_matches(prefiltered, fmt.pattern),
        lambda match: fmt.is_valid(match["value"]),
    )
    span_metadata = lit(1.0), lit(None)
    return transform(
        valid_matches,
        lambda match: _span(fmt.kind, match.start, match.end, *span_metadata),
    )


def _candidates(text: Column, formats: Sequence[IdentifierFormat]) -> Column:
    """Extract candidate mentions with their offsets. Those containing a valid format are seeds."""

    def build_mention(match: Column) -> Column:
        value = match["value"]
        is_seed = reduce(or_, (_contains_format(value, fmt) for fmt in formats))
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            _instance_hash(value).alias("instance"),
            when(is_seed, True)
            .when(value.rlike(NON_PII_PATTERN), False)
            .alias("is_seed"),
            _context_patterns(match["before"], match["after"]).alias("patterns"),
        )

    matches = find_regex_matches(text, CANDIDATE_PATTERN, _CONTEXT_CHARS)
    candidates = F.filter(
        matches, lambda match: length(match["value"]).between(*CANDIDATE_LENGTHS)
    )
    return transform(candidates, build_mention)


def _contains_format(value: Column, fmt: IdentifierFormat) -> Column:
    return exists(regexp_extract_all(value, lit(fmt.pattern), 0), fmt.is_valid)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build `b _`, `a b _`, `b _ c` and `_ c d` from `a b _ c d`, omitting any that lack a word."""

    def build_patterns(words: Column) -> Column:
        a, b, c, d = (words[index] for index in range(4))
        slot, space = lit("_"), lit(" ")
        left = concat(b, space, slot)
        right = concat(space, c)
        trigrams = (
            concat(a, space, left),
            concat(left, right),
            concat(slot, right, space, d),
        )
        return F.filter(array(left, *trigrams), isnotnull)

    sides = (before, _WORDS_BEFORE), (after, _WORDS_AFTER)
    words = array(*(regexp_extract(*side, group) for side in sides for group in (1, 2)))
    return let(
        transform(words, lambda word: when(word != "", lower(word))), build_patterns
    )

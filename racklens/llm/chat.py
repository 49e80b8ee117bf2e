r"""Format conversations as training texts that parse back into exactly their original turns.

    conversation = { turn_start role role_end text turn_end "\n" }

The parser matches each control string at its first occurrence. Each turn is rendered unescaped,
parsed and compared with its source; on a mismatch, the escape level is raised until it round-trips.
Most turns therefore stay unchanged, and no text can inject an extra turn.

A control string is escaped with a backslash after its first character: `</turn>` becomes
`<\/turn>`, so it never appears in the output as an unintended delimiter. The parser drops a
backslash that precedes another backslash or the second character of a control string.

Everything here is a native column expression; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    format_string,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from racklens.llm.columns import let
from racklens.operators.bounded import broadcast_if_small
from racklens.operators.numbering import number_rows
from racklens.scratch import materialize, materialize_counted

# Escape levels: none, control strings only, or control strings and backslashes.
_AS_IT_IS, _CONTROLS, _BACKSLASHES = _LEVELS = range(3)

# The audit output columns, the counts summed across parts, and the source column of each digest.
_AUDIT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCES = {"turns_sha256": "lines", "loss_sha256": "trained"}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings delimiting turns. Each needs at least two characters and no backslash."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in astuple(self)):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns with `role` and `text`. Malformed turns are null."""

        def parse_turn(segment: Column) -> Column:
            def unescape_if_valid(turn: Column) -> Column:
                is_well_formed = self.render(turn) == concat(
                    lit(self.turn_start), segment
                )
                unescaped = _turn_struct(
                    self.unescape(turn["role"]), self.unescape(turn["text"])
                )
                return when(is_well_formed, unescaped)

            content = substring_index(segment, self.turn_end, 1)
            role = substring_index(content, self.role_end, 1)
            text = substr(content, F.length(role) + len(self.role_end) + 1)
            return let(_turn_struct(role, text), unescape_if_valid)

        segments = split(formatted, _quote_regex(self.turn_start))
        return transform(
            F.filter(segments, lambda segment, i: (i > 0) | (segment != "")), parse_turn
        )

    def render(self, turn: Column) -> Column:
        """Render a turn whose role and text are already escaped."""
        return concat(self.opening(turn), turn["text"], lit(self.turn_end + "\n"))

    def opening(self, turn: Column) -> Column:
        """Return the header that precedes the text of an escaped turn."""
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))

    def escape(self, turn: Column) -> Column:
        """Escape a turn at the lowest level that round-trips through the parser."""

        def try_escape(level: int) -> Column:
            role = _escape_control_strings(turn["role"], astuple(self), level)
            text = _escape_control_strings(
                turn["text"], (self.turn_start, self.turn_end), level
            )
            return let(
                _turn_struct(role, text),
                lambda escaped: when(
                    self.parse(self.render(escaped)) == array(turn), escaped
                ),
            )

        return coalesce(*map(try_escape, _LEVELS))

    def unescape(self, text: Column) -> Column:
        """Restore the original value of an escaped role or text."""
        escapable = "|".join(_quote_regex(control[1]) for control in astuple(self))
        return regexp_replace(text, rf"\\(\\|{escapable})", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Aggregate `turn`, `role`, `text` rows into a `formatted` text and `loss_mask` per `conv_id`.

    The mask has one span (0-based `start` and `length`, in UTF-8 bytes) for the text of each turn
    from `trained_roles`, in order. The full text is re-parsed and validated against its source; an
    error is raised if the template cannot round-trip it. Turns are shuffled once. Use
    `format_in_parts` for conversations that may be too long for one row.

    Null roles and texts are treated as empty. Rows are ordered by turn (nulls last), then by role
    and text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input yields no rows.
    """
    df = _select_source_turns(turns).withColumn("chunk", lit(None).cast("long"))
    return _format_chunks(df, template, trained_roles, 2**62).drop("part", "is_whole")


def format_in_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Like `format_conversations`, but split long conversations into rows formatted in parallel.

    A row has at most `part_turns` turns, regardless of their numbering, and at most `part_bytes`
    before its last turn. `part` is the 0-based position of its first turn, and `is_whole` marks an
    unsplit conversation. Concatenating the parts gives the full text; each part has its own mask.
    """
    df = _select_source_turns(turns)
    turn_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, n_long = materialize_counted(
        turn_counts.filter(F.col("count") > part_turns)
    )
    chunks = df.withColumn("chunk", lit(None).cast("long"))
    if n_long:
        long_ids = broadcast_if_small(long_ids)
        join_condition = expr("conv_id <=> long_id")
        # A materialized id breaks ties between duplicate rows, so they also spread across tasks.
        long_df = df.join(long_ids, join_condition, "semi")
        long_df = materialize(long_df.withColumn("copy", monotonically_increasing_id()))
        numbered = number_rows(
            long_df, ["conv_id"], [*_turn_order(), "copy"], "position"
        )
        long_chunks = numbered.select(
            *df.columns, F.col("position") - F.col("position") % part_turns
        )
        chunks = chunks.join(long_ids, join_condition, "anti").union(long_chunks)
    return _format_chunks(chunks, template, trained_roles, part_bytes)


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_spans(data: Column) -> Column:
        parts = transform(
            loss_mask, lambda span: data.substr(span["start"] + 1, span["length"])
        )
        return transform(parts, lambda part: template.unescape(part.cast("string")))

    return let(formatted.cast("binary"), extract_spans)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation and return counts and SHA-256 digests of its content.

    `turns_sha256` covers each turn's role and text, both newline-terminated, and `loss_sha256`
    covers all unescaped text in the mask. Compare them with the source to validate a stored
    training set.
    """
    digests = {name: sha2(text_col, 256) for name, text_col in _DIGEST_SOURCES.items()}
    return (
        _parse_formatted(formatted, template)
        .withColumns(digests)
        .select(*_AUDIT_COLUMNS)
    )


def audit_parts(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Like `audit_conversations`, but for `format_in_parts` output; one row per conversation.

    Parts are read once and parsed map-side. SHA-256 digests of parts cannot be combined, so each of
    a split conversation's two digest inputs is then reassembled in a single task.
    """
    is_whole = F.col("is_whole")
    digests = {
        name: when(is_whole, sha2(col, 256)) for name, col in _DIGEST_SOURCES.items()
    }
    digest_inputs = create_map(
        *(c for name, col in _DIGEST_SOURCES.items() for c in (lit(name), col))
    )
    parsed = materialize(
        _parse_formatted(parts, template)
        .withColumns(digests)
        .select(
            *_AUDIT_COLUMNS,
            "part",
            "is_whole",
            when(~is_whole, digest_inputs).alias("texts"),
        )
    )
    ordered_texts = sort_array(collect_list(struct("part", "text")))["text"]
    multipart_audits = (
        parsed.select(
            "conv_id", "part", *_COUNT_COLUMNS, explode("texts").alias("name", "text")
        )
        .groupBy("conv_id", "name")
        .agg(
            sha2(array_join(ordered_texts, ""), 256).alias("digest"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .groupBy("conv_id", *_COUNT_COLUMNS)
        .pivot("name", list(_DIGEST_SOURCES))
        .agg(F.max("digest"))
    )
    return parsed.filter(is_whole).select(*_AUDIT_COLUMNS).unionByName(multipart_audits)


def _select_source_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        coalesce(F.col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    return turns.select("conv_id", "turn", _turn_struct(role, text).alias("source"))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("source")]


def _format_chunks(
    chunks: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    part_bytes: int,
) -> DataFrame:
    """Format turns grouped by `chunk` (its start position, or null for an unsplit conversation)."""
    # A single struct key preserves the partitioning even if the optimizer constant-folds `chunk`.
    keyed = chunks.select(struct("conv_id", "chunk").alias("key"), "turn", "source")
    window = Window.partitionBy("key").orderBy(*_turn_order())
    turn_bytes = octet_length(template.render(F.col("escaped")))
    offset = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    position = coalesce("key.chunk", lit(0)) + row_number().over(window) - 1
    is_last = F.col("key.chunk").isNull() & lead(lit(False), default=True).over(window)
    parts = (
        keyed.repartition("key")
        .withColumn("escaped", template.escape(F.col("source")))
        .withColumns({"offset": offset, "position": position, "is_last": is_last})
        .groupBy("key", expr(f"offset DIV {part_bytes}"))
        .agg(
            sort_array(collect_list(struct("offset", "source", "escaped"))).alias(
                "turns"
            ),
            F.min("position").alias("part"),
            F.max("is_last").alias("is_last"),
        )
        .withColumn("conv_id", F.col("key.conv_id"))
    )

    def build_loss_span(turn: Column) -> Column:
        header_bytes = octet_length(template.opening(turn["escaped"]))
        start = turn["offset"] - F.col("turns")[0]["offset"] + header_bytes
        length = octet_length(turn["escaped"]["text"])
        return struct(start.cast("int").alias("start"), length.alias("length"))

    def validate_round_trip(formatted: Column) -> Column:
        error_msg = format_string(
            "conversation %s does not parse back into its turns", "conv_id"
        )
        is_identical = template.parse(formatted) == F.col("turns.source")
        return when(is_identical, formatted).otherwise(raise_error(error_msg))

    rendered = transform("turns.escaped", lambda turn: template.render(turn))
    trained_turns = F.filter(
        "turns", lambda turn: turn["source"]["role"].isin(*trained_roles)
    )
    return parts.select(
        "conv_id",
        "part",
        expr("part = 0 AND is_last").alias("is_whole"),
        let(array_join(rendered, ""), validate_round_trip).alias("formatted"),
        transform(trained_turns, build_loss_span).alias("loss_mask"),
    )


def _parse_formatted(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each row's parsed turns as `lines`, its loss mask text as `trained`, and audit counts."""
    text = F.col("formatted")
    loss_text = array_join(extract_masked_texts(text, F.col("loss_mask"), template), "")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return formatted.withColumns(
        {"turns": template.parse(text), "trained": loss_text}
    ).withColumns(
        {
            "lines": array_join(lines, ""),
            "n_turns": size("turns").cast("long"),
            "loss_chars": F.length("trained").cast("long"),
            "formatted_chars": F.length(text).cast("long"),
        }
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _quote_regex(literal: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in literal)


def _escape_control_strings(
    text: Column, controls: Sequence[str], level: int
) -> Column:
    if level == _AS_IT_IS:
        return text
    if level == _BACKSLASHES:
        text = replace(text, lit("\\"), lit("\\\\"))
    pattern = "|".join(
        f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
        for control in controls
    )
    return regexp_replace(text, pattern, r"$0\\")

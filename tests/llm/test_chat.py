import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from racklens.llm import jobs, sql
from racklens.llm.chat import (
    ChatTemplate,
    audit_conversations,
    audit_parts,
    format_conversations,
    format_in_parts,
    extract_masked_texts,
)
from tests.llm.support import (
    assert_matches_statement,
    index_by_id,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows, get_final_plan

COLUMNS = "conv_id long, turn long, role string, text string"

# All turns here are synthetic. These fragments combine into delimiters and escape sequences.
FRAGMENTS = [
    "#",
    "### ",
    "</turn>",
    "<",
    "/turn>",
    "\\",
    ": ",
    " ",
    "\n",
    "é😀",
    "<|im_end|>",
    "|",
]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>")]
)
def test_text_round_trips_and_loss_mask_covers_only_assistant_turns(spark, template):
    rng = random.Random(0)

    def generate_random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(1500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        table(spark, COLUMNS, rng.sample(rows, len(rows))), template
    )
    text_col = col("formatted")
    masked_col = extract_masked_texts(text_col, col("loss_mask"), template)
    rows_by_id = index_by_id(
        formatted_df.select("conv_id", text_col, template.parse(text_col), masked_col)
    )
    for conv_id, turns in enumerate(chats):
        _, output, parsed, masked_texts = rows_by_id[conv_id]
        assert list(map(tuple, parsed)) == turns
        assert masked_texts == [text for role, text in turns if role == "assistant"]
        assert (
            output.count(template.turn_start)
            == output.count(template.turn_end)
            == len(turns)
        )


def test_escapes_turn_text_only_where_needed(spark):
    texts = [r"C:\dir # a: b", r"a\b </turn>", r"\### Assistant: </turn> ok"]
    turns_df = table(
        spark, COLUMNS, [(1, i, "user", text) for i, text in enumerate(texts)]
    )
    assert format_conversations(turns_df).first().formatted.splitlines() == [
        r"### user: C:\dir # a: b</turn>",
        r"### user: a\b <\/turn></turn>",
        r"### user: \\#\## Assistant: <\/turn> ok</turn>",
    ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 1, None, None),
        (None, 0, "user", "b"),
    ]
    rows += [(None, 0, "assistant", "é")] * 2
    turns_df = table(spark, COLUMNS, rows).withColumns(
        {"source": lit(1), "offset": lit(1)}
    )
    transcript = "assistant\né\nassistant\né\nuser\nb\n\n\nassistant\nz\n"
    transcript, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "ééz")
    )
    audit_row = audit_conversations(format_conversations(turns_df)).first()
    assert audit_row[:5] == (None, 5, transcript, 3, loss_digest)
    assert audit_conversations(format_conversations(turns_df.limit(0))).count() == 0


def test_handles_very_long_turns_and_conversations(spark):
    text_expr = "repeat('é### ', if(id = 0, 500000, 20)) AS text"
    turns_df = spark.range(30_000).selectExpr(
        "1 conv_id", "id turn", "'assistant' role", text_expr
    )
    audit_row = audit_conversations(format_conversations(turns_df)).first()
    assert (audit_row.n_turns, audit_row.loss_chars) == (
        30_000,
        2_500_000 + 29_999 * 100,
    )


def test_skewed_conversation_splits_into_parts_that_concatenate_to_full_text(spark):
    key_exprs = (
        "if(id < 1000, 0, id DIV 4) AS conv_id",
        "if(id < 1000, id, id % 4) AS turn",
    )
    message_exprs = (
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('### é ', id) AS text",
    )
    turns_df = spark.range(3000).selectExpr(*key_exprs, *message_exprs)
    parts_df = format_in_parts(turns_df, part_turns=50)
    full_df = format_conversations(turns_df)
    parts = [
        row.formatted
        for row in parts_df.filter("conv_id = 0").orderBy("part").collect()
    ]
    assert [part.count("</turn>") for part in parts] == [50] * 20
    assert "".join(parts) == full_df.filter("conv_id = 0").first().formatted
    assert_same_rows(audit_parts(parts_df), audit_conversations(full_df))


def test_sparse_and_null_turn_numbers_do_not_split_conversation(spark):
    rows = [(1, 1023, "user", "a"), (1, 1024, "assistant", "b"), (1, None, "user", "c")]
    turns_df = table(spark, COLUMNS, [*rows, (1, -(10**12), "system", "s")])
    (full_row,), (part_row,) = (
        format_conversations(turns_df).collect(),
        format_in_parts(turns_df).collect(),
    )
    assert (
        full_row.formatted == part_row.formatted
        and full_row.formatted.count("</turn>") == 4
    )
    assert (part_row.part, part_row.is_whole, part_row.loss_mask) == (
        0,
        True,
        full_row.loss_mask,
    )


def test_splits_parts_by_byte_size_and_between_duplicate_rows(spark):
    rows = [(None, None, "assistant", "same")] * 25
    rows += [(1, i, "assistant", "é" * 300) for i in range(5)]
    turns_df = table(spark, COLUMNS, rows)
    parts_df = format_in_parts(turns_df, part_turns=10, part_bytes=1000)
    expected = [(None, start, False) for start in (0, 10, 20)] + [
        (1, start, False) for start in (0, 2, 4)
    ]
    assert_same_rows(parts_df.select("conv_id", "part", "is_whole"), expected)
    assert_same_rows(
        audit_parts(parts_df), audit_conversations(format_conversations(turns_df))
    )
    assert audit_parts(format_in_parts(turns_df.limit(0))).collect() == []


def test_job_matches_sql_and_python_references(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    result_df = jobs.audit_chats(spark, str(data_dir))
    assert_matches_statement(result_df, sql.CHAT_DIGESTS, data_dir)
    sample_rows = read_sample_rows(data_dir, "conversations")
    rows = sorted(
        (row["conv_id"], row["turn"], row["role"], row["text"] or "")
        for row in sample_rows
    )
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        messages = [row[2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(assistant_text), digests[1])
        )
    assert_same_rows(result_df.drop("formatted_chars"), expected)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_root):
    plan = get_final_plan(jobs.format_chats(spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from racklens.llm import jobs
from racklens.llm.bpe import BytePairEncoding, decode, encode
from racklens.llm.tables import TOKENIZER
from racklens.llm.vocabularies import vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
)

# Synthetic fragments whose tokenization depends on the surrounding text.
FRAGMENTS = ["a", " ", "\n", "'", "s", "'ll", "!", "0", "é", "語", "😀"]
FRAGMENTS += ["<|endoftext|>", "<|", " the"]
RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 333]))
)


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.from_file(vocabulary_file(TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(vocabulary_file(TOKENIZER)))


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(RUNS, st.floats(0, 1))
def test_concatenating_encoded_halves_matches_full_encoding(
    encoding, library, runs, split_ratio
):
    text = "".join(fragment * n_repeats for fragment, n_repeats in runs)
    split_at = int(len(text) * split_ratio)
    token_ids = encoding.concatenate(
        encoding.encode(text[:split_at]), encoding.encode(text[split_at:])
    )
    assert token_ids.tolist() == expected_ids(library, text)


def test_unicode_splitting_matches_reference_tokenizer(encoding, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
    ]
    text = "".join(
        f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points
    )
    assert encoding.encode(text).tolist() == expected_ids(library, text)


def test_encodes_very_long_whitespace_run(encoding, library):
    text = "\n" * 1_100_001 + " x"
    assert encoding.encode(text).tolist() == expected_ids(library, text)


def test_chunked_encoding_matches_full_encoding_at_any_tree_depth(
    spark, encoding, library
):
    long_texts = [
        generate_text(1, 9000),
        "a" * 5001,
        "=" * 9001,
        "語😀" * 700,
        "x<|endoftext|>" * 99,
        generate_text(2, 40),
    ]
    rows = [(1, text) for text in (*long_texts, long_texts[0], *EDGE_CASE_TEXTS)] + [
        (None, long_texts[1])
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("tree", "doc", "token_ids", "place")}
    )
    result = decode(encode(docs_df, encoding, leaf_bytes=100), encoding).collect()
    assert sorted(row.text or "" for row in result) == sorted(
        text or "" for _, text in rows
    )
    for row in result:
        assert row.token_ids == expected_ids(library, row.text)
        assert (row.decoded, row.tree, row.doc) == (row.text or "", "tree", "doc")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, encoding, library):
    sequences = [expected_ids(library, "語😀")[1:], [50256, 99_999, 64], []]
    tokens_df = table(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in (*sequences, None, [None, -1, 64])],
    )
    decoded = [row.decoded for row in decode(tokens_df, encoding).collect()]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_job_digests_match_reference_tokenizer(spark, data_root, library):
    rows_by_id = index_by_id(jobs.tokenize(spark, str(data_root / "sf0.01")))
    for doc in read_sample_rows(data_root / "sf0.01", "documents"):
        ids = expected_ids(library, doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert list(rows_by_id[doc["doc_id"]][1:]) == [len(ids), *digests]


def test_empty_input_returns_no_rows(spark, encoding):
    assert decode(encode(make_documents(spark, []), encoding), encoding).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairEncoding.from_file(vocabulary_file("word_bpe_49k.json"))


def test_job_leaves_arrow_batch_size_unset(spark, data_root):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.unset(conf_key)
    assert jobs.tokenize(session, str(data_root / "sf0.001")).count() > 0
    assert session.conf.get(conf_key, None) is None

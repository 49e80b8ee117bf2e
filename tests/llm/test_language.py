import math
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from racklens.llm import jobs, language
from racklens.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    identify_languages,
    train_language_model,
)
from racklens.llm.tables import LANGUAGE_PIECES, read_documents
from racklens.llm.vocabularies import read_pieces, vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b" aba",
    b"bb",
    b"xy",
]


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=2).T
    model = LanguageModel(
        PieceTrie(PIECES), ["p", "q"], np.zeros(2), np.log(probabilities)
    )

    @cache
    def likelihood(suffix: bytes, lang_idx: int) -> float:
        matches = [
            (n, piece) for n, piece in enumerate(PIECES) if suffix.startswith(piece)
        ]
        terms = (
            probabilities[n, lang_idx] * likelihood(suffix[len(p) :], lang_idx)
            for n, p in matches
        )
        return sum(terms) if suffix else 1.0

    texts = ["ababba", "Aba, abab 7 bbb-xy é", "", "a a a"]
    for text, actual in zip(texts, model.log_likelihoods(pa.array(texts))):
        normalized = "".join(
            f" {word}" for word in re.findall("[a-zé]+", text.lower())
        ).encode()
        assert actual == pytest.approx(
            [math.log(likelihood(normalized, lang_idx)) for lang_idx in (0, 1)]
        )


def test_forward_and_backward_match_without_underflow_on_long_word():
    lattice = Lattice(PieceTrie(PIECES), pa.array([b"ab" * 2000]))
    weights = np.full((len(lattice.piece), 1), -9.0)
    forward = lattice.forward(weights)[lattice.final[0], 0]
    assert -9 * 4001 < forward < -9 * 1000
    assert lattice.backward(weights)[0, 0] == pytest.approx(forward)


def test_predicts_language_of_held_out_documents(spark, data_root):
    predictions = index_by_id(jobs.identify_languages(spark, str(data_root / "sf0.01")))
    docs = read_sample_rows(data_root / "sf0.01", "documents")
    held_out = [doc for doc in docs if predictions[doc["doc_id"]].held_out]
    correct = [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    assert len(predictions) == len(docs) and 0.2 < len(held_out) / len(docs) < 0.3
    assert np.mean(correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_unseen_languages_score_low_and_trained_languages_score_high(spark, data_root):
    pieces = read_pieces(vocabulary_file(LANGUAGE_PIECES))
    docs = read_documents(spark, str(data_root / "sf0.001"))
    model = train_language_model(docs.filter("doc_id % 2 = 0"), pieces)
    # Synthetic sentences in languages absent from the sample documents.
    unseen_texts = [
        "Wir gehen heute Abend gemeinsam ins Kino.",
        "Сегодня холодно.",
        "今天天气很好。",
    ]
    for row in identify_languages(make_documents(spark, unseen_texts), model).collect():
        assert row.score < 0.01 and row.lang_pred in model.languages
    assert identify_languages(docs, model).filter("score < 0.5").isEmpty()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    labelled = [("abab aba", "p"), ("xyxy xy", "q"), (None, "r"), ("zzz", None)]
    model = train_language_model(
        table(spark, "text string, lang string", labelled), PIECES
    )
    texts = [*EDGE_CASE_TEXTS, "aba", "aba", "xy " * 400_000]
    docs = make_documents(spark, texts).withColumns(
        {"SCORE": lit("old"), "a.b": lit(1)}
    )
    result = identify_languages(docs, model)
    predictions = index_by_id(result.drop("text"))
    assert model.languages == ["p", "q"]
    assert result.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    assert [tuple(predictions[n][-2:]) for n in range(4)] == [("und", 0.0)] * 4
    assert [predictions[n].lang_pred for n in range(6, 10)] == ["q", "p", "p", "q"]


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(table(spark, "text string, lang string", []), PIECES)
    assert (
        identify_languages(make_documents(spark, ["word"]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).count() == 0


def reference_word_counts(text: str) -> Counter:
    return Counter(
        b" " + word for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )


def reference_forward_backward(
    word: bytes, probabilities: dict
) -> tuple[list[float], list[float], list[tuple]]:
    """Return the forward and backward probabilities per byte offset, and the matched piece spans."""
    spans = combinations(range(len(word) + 1), 2)
    piece_spans = [(a, b) for a, b in spans if word[a:b] in probabilities]
    forward = [1.0] + [0.0] * len(word)
    backward = [0.0] * len(word) + [1.0]
    for a, b in piece_spans:
        forward[b] += forward[a] * probabilities[word[a:b]]
    for a, b in reversed(piece_spans):
        backward[a] += probabilities[word[a:b]] * backward[b]
    return forward, backward, piece_spans


def reference_em(
    labelled: list[tuple[str, str]], pieces: list[bytes]
) -> dict[str, dict]:
    """Return piece probabilities per language after three expectation-maximisation iterations."""
    word_counts = {lang: Counter() for lang in sorted({lang for _, lang in labelled})}
    for text, lang in set(labelled):
        word_counts[lang].update(reference_word_counts(text))
    models = dict.fromkeys(word_counts, dict.fromkeys(pieces, 1 / len(pieces)))
    for _ in range(3):
        piece_counts = {lang: dict.fromkeys(pieces, 1e-9) for lang in word_counts}
        for lang, model in models.items():
            for word, frequency in word_counts[lang].items():
                forward, backward, piece_spans = reference_forward_backward(word, model)
                for a, b in piece_spans:
                    span_prob = forward[a] * model[word[a:b]] * backward[b]
                    piece_counts[lang][word[a:b]] += frequency * span_prob / backward[0]
        probs = np.array([list(counts.values()) for counts in piece_counts.values()])
        probs /= probs.sum(axis=1, keepdims=True)
        smoothed = 0.99 * probs + 0.01 * (probs.mean(axis=0) + 1 / len(pieces)) / 2
        models = {
            lang: dict(zip(pieces, row))
            for lang, row in zip(word_counts, smoothed.tolist())
        }
    return models


@pytest.mark.parametrize("n_cells", [2, 7, 1 << 18])
def test_training_matches_reference_em_for_any_lattice_size(
    spark, monkeypatch, n_cells
):
    monkeypatch.setattr(language, "_LATTICE_CELLS", n_cells)
    labelled = [
        ("ababbaabbb" * 5 + " aba b", "p"),
        ("abxy" * 9 + " xy xy " + "abxy" * 9, "q"),
    ] * 2
    model = train_language_model(
        table(spark, "text string, lang string", labelled), PIECES
    )
    expected = [
        list(probs.values()) for probs in reference_em(labelled, PIECES).values()
    ]
    assert np.exp(model.log_probs.T) == pytest.approx(np.array(expected))


def test_job_matches_reference(spark, data_root, tmp_path):
    # Truncate the sample texts so that their languages are somewhat ambiguous.
    sample_rows = read_sample_rows(data_root / "sf0.001", "documents")
    docs = [row | {"text": row["text"][:16]} for row in sample_rows]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    train_set = {
        (doc["text"], doc["lang"])
        for doc, is_held_out in zip(docs, held_out)
        if not is_held_out
    }
    models = reference_em(
        list(train_set), read_pieces(vocabulary_file(LANGUAGE_PIECES))
    )
    lang_counts = Counter(lang for _, lang in train_set)
    expected = []
    for doc, is_held_out in zip(docs, held_out):
        words = list(reference_word_counts(doc["text"]).elements())
        joint = {
            lang: lang_counts[lang]
            / len(train_set)
            * math.prod(reference_forward_backward(w, model)[1][0] for w in words)
            for lang, model in models.items()
        }
        uniform = dict.fromkeys(models[doc["lang"]], 1 / len(models[doc["lang"]]))
        unseen_joint = language.FOREIGN_ODDS * math.prod(
            reference_forward_backward(w, uniform)[1][0] for w in words
        )
        best_lang = max(joint, key=joint.get)
        prediction = (
            (best_lang, joint[best_lang] / (sum(joint.values()) + unseen_joint))
            if words
            else ("und", 0.0)
        )
        expected.append((doc["doc_id"], is_held_out, *prediction))
    assert_same_rows(jobs.identify_languages(spark, str(tmp_path)), expected)


def test_trains_on_long_texts_without_spaces(spark, monkeypatch):
    monkeypatch.setattr(language, "_LATTICE_CELLS", 1000)
    # Synthetic Chinese and Thai sentences, repeated to many times the lattice size limit.
    labelled = [
        ("今天天气很好我们去公园散步" * 200, "zh"),
        ("วันนี้อากาศดีเราไปเดินเล่น" * 200, "th"),
    ]
    model = train_language_model(
        table(spark, "text string, lang string", labelled), PIECES
    )
    prediction = identify_languages(
        make_documents(spark, ["我们今天去散步"]), model
    ).first()
    assert prediction.lang_pred == "zh" and prediction.score > 0.99


def test_breaks_language_ties_alphabetically(spark):
    labelled = table(spark, "text string, lang string", [("abab", "q"), ("abab", "p")])
    result = identify_languages(
        make_documents(spark, ["abab"]), train_language_model(labelled, PIECES)
    )
    assert result.first()[-2:] == ("p", pytest.approx(0.5, abs=1e-3))

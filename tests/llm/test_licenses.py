import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, transform

from racklens.llm import jobs, licenses
from racklens.llm.license_notices import FAMILIES, NORMALIZATION_RULES
from racklens.llm.licenses import (
    classify_paragraphs,
    load_model,
    save_model,
    scan_licenses,
    train_license_model,
)
from racklens.sources.inputs import read_as_stored
from tests.llm import license_wordings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows, get_final_plan

# Synthetic notices worded differently from every template, mapped to the expected license family.
NOTICES = {
    "This library is made available under the terms of the MIT licence.": "MIT",
    "Copyright 2020 Ann Example. All Rights Reserved": "Proprietary",
    "// Code is licensed under the Apache License,\n// Version 2.0; see the file NOTICE": "Apache",
    "It is distributed under the GNU Lesser General Public License v2.1 or later.": "LGPL",
    "You can redistribute it under the terms of the GNU General Public License.": "GPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Text is available under CC BY-NC-ND 3.0.": "CC-BY-NC",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "My driving license expired under strange circumstances.": "unknown",
    "Wir gehen mit dem Hund.": "unknown",
    "The Apache helicopter landed.": "unknown",
    "Licensed under the Imaginary Source License.": "unknown",
}

# Substrings that identify the license notices in the sample documents.
MARKERS = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public": "GPL",
    "MIT License": "MIT",
    "rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_as_stored(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def plain_ngrams(text: str, masks=None) -> set[str]:
    """Return the n-grams of a normalized sentence, masking names if `masks` is given."""
    text = text.lower()
    for pattern, replacement in NORMALIZATION_RULES:
        text = re.sub(pattern, replacement.replace("$", "\\"), text)
    words, sizes, prefix = re.findall(r"[a-z\xdf-ɏ]+|\?", text), (1, 2), ""
    if masks:
        text = " ".join(words)
        for pattern, replacement in masks:
            text = re.sub(pattern, replacement, text)
        words, sizes, prefix = ["^", *text.split(), "$"], (1, 2, 3), "~"
    return {
        prefix + " ".join(words[i : i + n]) for n in sizes for i in range(len(words))
    }


def reference_scanner(model):
    """Build a scanner returning (paragraph index, family, similarity, probability) per confirmed match."""
    weights = dict(model.weights.collect())
    templates = {
        key: list(map(plain_ngrams, family.templates()))
        for key, family in FAMILIES.items()
    }
    family_counts = Counter(
        ngram
        for family_templates in templates.values()
        for ngram in set().union(*family_templates)
    )

    def logit(ngrams: set[str], head: int) -> float:
        return sum(weights[ngram][head] for ngram in (ngrams | {""}) & weights.keys())

    def sum_inverse_freq(ngrams: set[str]) -> float:
        return sum(1 / family_counts[ngram] for ngram in ngrams)

    def classify_sentence(sentence: str):
        ngrams = plain_ngrams(sentence)
        masked = plain_ngrams(sentence, model.masks)
        notice_prob = 1 / (
            1 + math.exp((model.unknown_shift - logit(masked, 0)) / model.temperature)
        )
        for head, (family, family_templates) in enumerate(templates.items(), 1):
            probability = notice_prob / (1 + math.exp(-logit(ngrams, head)))
            similarity = max(
                round(
                    sum_inverse_freq(ngrams & template) / sum_inverse_freq(template), 6
                )
                for template in family_templates
            )
            if (
                probability >= 0.5
                and similarity >= 0.7
                and re.search(model.keywords, sentence)
            ):
                yield family, similarity, probability

    def scan(text: str) -> list[tuple]:
        best_scores = {}
        for index, paragraph in enumerate(
            re.split(r"\n\s*\n|(?<=[.!?|*#%&$>])\n", text)
        ):
            for sentence in re.split(r"(?<=[.!?;])\s", paragraph):
                for family, *scores in classify_sentence(sentence):
                    best_scores[index, family] = max(
                        scores, best_scores.get((index, family), scores)
                    )
        return [(*key, *scores) for key, scores in best_scores.items()]

    return scan


def test_scan_matches_reference_without_python_udfs(spark, model):
    texts = [*NOTICES, *license_wordings.NOTICES, *license_wordings.NON_NOTICES]
    texts += license_wordings.RESTRICTIVE_NOTICES
    result = classify_paragraphs(make_documents(spark, texts), model)
    scan = reference_scanner(model)
    result = result.where("confirmed").drop("template", "restricts", "confirmed")
    assert_same_rows(
        result, [(n, *row) for n, text in enumerate(texts) for row in scan(text)]
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))


@pytest.mark.parametrize(
    "truth, min_precision",
    [
        (
            license_wordings.NOTICES | dict.fromkeys(license_wordings.NON_NOTICES, []),
            0.95,
        ),
        (license_wordings.ADDITIONAL_NOTICES, 0.85),
        (license_wordings.RARE_LICENSE_NOTICES, 0.85),
    ],
)
def test_precision_and_recall_on_held_out_notices(spark, model, truth, min_precision):
    rows = index_by_id(scan_licenses(make_documents(spark, truth), model))
    predicted = {
        (text, family) for n, text in enumerate(truth) for family in rows[n].licenses
    }
    expected = {
        (text, family) for text, families in truth.items() for family in families
    }
    print(
        f"{len(predicted & expected)} right; false: {predicted - expected}; missed: {expected - predicted}"
    )
    assert len(predicted & expected) >= max(
        min_precision * len(predicted), 0.85 * len(expected)
    )
    assert (model.temperature, model.unknown_shift) != (1, 0)


def test_restrictive_notices_are_never_classified_as_free(spark, model):
    result = scan_licenses(
        make_documents(spark, license_wordings.RESTRICTIVE_NOTICES), model
    )
    categories = Counter(row.category for row in result.collect())
    assert (
        categories.keys() == {"restricted", "unknown"}
        and categories["restricted"] >= 24
    )


def test_additional_terms_and_unlisted_licenses_are_not_classified_as_free(
    spark, model
):
    texts = [*license_wordings.QUALIFIED_NOTICES, *license_wordings.UNQUALIFIED_NOTICES]
    rows = index_by_id(scan_licenses(make_documents(spark, texts), model))
    free_licenses = {
        text: rows[n].license
        for n, text in enumerate(texts)
        if rows[n].category not in ("restricted", "unknown")
    }
    assert free_licenses == license_wordings.UNQUALIFIED_NOTICES


def test_breaks_restrictiveness_ties_by_probability_then_name_descending(spark, model):
    text = "License: ISC, Apache.\n\nThis work is licensed under the terms of the BSD License."
    matches = reference_scanner(model)(text)
    assert (
        scan_licenses(make_documents(spark, [text]), model).first().license
        == max(
            (round(probability, 9), family) for _, family, _, probability in matches
        )[1]
    )
    scaled_weights = transform("weights", lambda weight: 1000 * weight)
    saturated_model = replace(
        model, weights=model.weights.withColumn("weights", scaled_weights)
    )
    tied_row = scan_licenses(make_documents(spark, [text]), saturated_model).first()
    assert (tied_row.license, tied_row.licenses) == ("ISC", ["Apache", "BSD", "ISC"])


def test_detected_licenses_match_sample_markers(sample, model, data_root):
    predictions = index_by_id(scan_licenses(sample, model))
    for doc in read_sample_rows(data_root / "sf0.01", "documents"):
        expected = [
            family for marker, family in MARKERS.items() if marker in doc["text"]
        ]
        assert predictions[doc["doc_id"]].licenses == expected
    assert {row.license for row in predictions.values()} == {
        "unknown",
        *MARKERS.values(),
    }


def test_detects_paraphrased_notices_and_ignores_non_notices(spark, model):
    predictions = index_by_id(scan_licenses(make_documents(spark, NOTICES), model))
    assert {text: predictions[n].license for n, text in enumerate(NOTICES)} == NOTICES


def test_saved_model_round_trips_and_is_not_overwritten_or_retrained(
    spark, model, tmp_path, data_root, monkeypatch
):
    docs = make_documents(spark, NOTICES)
    model_dir = str(tmp_path)
    save_model(spark, model, model_dir)
    assert_same_rows(
        scan_licenses(docs, load_model(spark, model_dir)), scan_licenses(docs, model)
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, model_dir)
    monkeypatch.delattr(licenses, "train_license_model")
    assert (
        jobs.scan_licenses(spark, str(data_root / "sf0.001"), folder=model_dir).count()
        > 0
    )


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    docs = make_documents(spark, ["redistribution in binary forms"])
    (row,) = classify_paragraphs(docs, model).collect()
    assert row.similarity < 0.6 and not row.confirmed and 0 < row.probability <= 1


def test_handles_edge_case_rows_and_selects_most_restrictive_license(spark, model):
    multi_license_text = f"Released under the MIT License.\n{generate_text(1, 200_000)}.\nLicensed under CC BY-NC 4.0."
    rows = [
        (None, multi_license_text),
        (-1, "All rights reserved."),
        (-1, "All rights reserved."),
    ]
    docs = table(
        spark, "doc_id long, text string", [*rows, *enumerate(EDGE_CASE_TEXTS)]
    )
    result = scan_licenses(docs.withColumns({"id": lit(1), "family": lit(1)}), model)
    actual = result.drop("probability").collect()
    assert actual.count((None, "CC-BY-NC", "restricted", ["CC-BY-NC", "MIT"], 2)) == 1
    assert actual.count((-1, "Proprietary", "proprietary", ["Proprietary"], 1)) == 2
    assert sum(row[1:] == ("unknown", "unknown", [], 0) for row in actual) == len(
        EDGE_CASE_TEXTS
    )


def test_empty_input_returns_no_rows(spark, model):
    assert scan_licenses(make_documents(spark, []), model).count() == 0

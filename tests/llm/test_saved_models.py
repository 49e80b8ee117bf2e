import pytest

from racklens.llm import jobs, language, quality
from racklens.llm.tables import read_documents
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("job", "module", "apply"),
    [
        (jobs.identify_languages, language, language.identify_languages),
        (jobs.score_quality, quality, quality.score_quality),
    ],
)
def test_saved_model_round_trips_and_is_not_overwritten(
    spark, data_root, tmp_path, job, module, apply
):
    data_dir = str(data_root / "sf0.001")
    model_dir = str(tmp_path / "model")
    expected = job(spark, data_dir, folder=model_dir)
    model = module.load_model(spark, model_dir)
    scored = apply(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    ).drop("text")
    assert_same_rows(scored, expected.select(*scored.columns))
    with pytest.raises(FileExistsError):
        module.save_model(spark, model, model_dir)

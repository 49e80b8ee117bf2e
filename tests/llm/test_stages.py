import json

import pytest

from racklens import files
from racklens.llm.stages import resume_stages, run_stages
from racklens.scratch import materialize, shared_folder
from tests.llm.support import index_by_id, make_documents


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_documents(spark, ["word"] * 12).write.parquet(
        str(tmp_path / "input" / "documents.parquet")
    )
    return str(tmp_path / "input")


def make_multiples_filter(divisor: int):
    return lambda spark, docs, data_dir: materialize(docs).filter(
        f"doc_id % {divisor} = 0"
    )


def broken(spark, docs, data_dir):
    raise RuntimeError("stopped")


def test_cleans_up_intermediate_outputs(spark, data_dir):
    existing_names = files.list_names(spark, shared_folder(spark))
    stages = [
        ("all", make_multiples_filter(1)),
        ("even", make_multiples_filter(2)),
        ("last", make_multiples_filter(3)),
    ]
    assert index_by_id(run_stages(spark, stages, data_dir)).keys() == {0, 6}
    (output_name,) = set(files.list_names(spark, shared_folder(spark))).difference(
        existing_names
    )
    assert output_name.startswith("last-")


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    checkpoint_dir = tmp_path / "run"
    with pytest.raises(RuntimeError, match="stopped"):
        resume_stages(
            spark,
            [("even", make_multiples_filter(2)), ("last", broken)],
            data_dir,
            str(checkpoint_dir),
        )
    for last_stage in (make_multiples_filter(3), broken):
        result = resume_stages(
            spark,
            [("even", broken), ("last", last_stage)],
            data_dir,
            str(checkpoint_dir),
        )
        assert index_by_id(result).keys() == {0, 6}
    manifests = [
        json.loads((checkpoint_dir / f"{name}.json").read_text())
        for name in ("even", "last")
    ]
    assert [(manifest["n_in"], manifest["n_out"]) for manifest in manifests] == [
        (12, 6),
        (6, 2),
    ]


def test_resume_rejects_different_input_or_stage_order(
    spark, data_dir, data_root, tmp_path
):
    stages = [
        ("none", lambda spark, docs, data_dir: docs.limit(0)),
        ("even", make_multiples_filter(2)),
    ]
    checkpoint_dir = str(tmp_path / "run")
    assert resume_stages(spark, stages, data_dir, checkpoint_dir).count() == 0
    for args in [(stages[::-1], data_dir), (stages, str(data_root / "sf0.001"))]:
        with pytest.raises(ValueError, match="was made from"):
            resume_stages(spark, *args, checkpoint_dir)


@pytest.mark.parametrize("changed", ["documents", "benchmark"])
def test_resume_rejects_stale_checkpoint_after_table_change(
    spark, data_dir, tmp_path, changed
):
    args = (
        spark,
        [("all", lambda spark, docs, data_dir: docs)],
        data_dir,
        f"{tmp_path}/run",
    )
    resume_stages(*args)
    make_documents(spark, ["late"]).write.parquet(
        f"{data_dir}/{changed}.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="has changed since"):
        resume_stages(*args)

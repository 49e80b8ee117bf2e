"""Run pipeline stages over a corpus in order, each reading the previous stage's Parquet output."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from racklens import files
from racklens.llm.tables import read_documents
from racklens.scratch import materialize, shared_folder, workspace
from racklens.sources.inputs import table_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
Stages = Sequence[tuple[str, Stage]]


def run_stages(spark: SparkSession, stages: Stages, data_dir: str) -> DataFrame:
    """Run all stages and return the final output, which is retained until the application exits.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_documents(spark, data_dir)
    previous_output = None
    for name, stage in stages:
        output = files.ManagedFolder(spark, shared_folder(spark), name)
        output.remove_at_exit()
        docs = _run_stage(stage, docs, data_dir, output)
        if previous_output:
            previous_output.remove()
        previous_output = output
    return docs


def resume_stages(
    spark: SparkSession, stages: Stages, data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Run any incomplete stages and return the final output. All outputs stay in `checkpoint_dir`.

    A stage is complete once its manifest `<name>.json` exists, recording its `input`, `output` and
    row counts `n_in` and `n_out`. Partial output from an interrupted stage is never read. An error
    is raised if a manifest was written for a different input directory or stage order, or if an
    input file has since been added, removed or rewritten. Use a new checkpoint directory after
    changing a stage's settings.
    """
    docs = read_documents(spark, data_dir)
    source = files.qualify_path(spark, data_dir)
    input_fingerprint = _fingerprint(spark, data_dir)
    for name, stage in stages:
        if f"{name}.json" not in files.list_names(spark, checkpoint_dir):
            output = files.ManagedFolder(spark, checkpoint_dir, name)
            n_out = _run_stage(stage, docs, data_dir, output).count()
            new_manifest = {
                "input": source,
                "tables": input_fingerprint,
                "output": output.name,
            }
            new_manifest |= {"n_in": docs.count(), "n_out": n_out}
            files.write_text_atomically(
                spark,
                checkpoint_dir,
                f"{name}.json",
                json.dumps(new_manifest, indent=1),
            )
        manifest = json.loads(files.read_text(spark, f"{checkpoint_dir}/{name}.json"))
        if manifest["input"] != source:
            raise ValueError(
                f"{name} in {checkpoint_dir} was made from {manifest['input']}, not {source}"
            )
        if manifest.get("tables", input_fingerprint) != input_fingerprint:
            raise ValueError(
                f"{data_dir} has changed since {name} was written to {checkpoint_dir}"
            )
        log.info(
            "%s kept %d of %d documents", name, manifest["n_out"], manifest["n_in"]
        )
        source = manifest["output"]
        docs = spark.read.parquet(f"{checkpoint_dir}/{source}/rows")
    return docs


def _fingerprint(spark: SparkSession, data_dir: str) -> int:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    hashes = xxhash64("path", "length", "modificationTime")
    return reader.load(table_path(data_dir, "*")).agg(bit_xor(hashes)).first()[0]


def _run_stage(
    stage: Stage, docs: DataFrame, data_dir: str, output: files.ManagedFolder
) -> DataFrame:
    """Run a stage, materialize its output and clean up its intermediate tables."""
    with workspace(docs.sparkSession):
        return materialize(
            stage(docs.sparkSession, docs, data_dir), f"{output.path}/rows"
        )

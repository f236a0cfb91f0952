"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. Cheap filters run first and mixing runs last, so
that the mix targets count only words that will be used for training.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from enrichflow.llm.decontamination import drop_contaminated
from enrichflow.llm.lines import remove_duplicate_lines
from enrichflow.llm.mixing import round_robin_weights, mix_sources
from enrichflow.llm.quality import drop_low_quality, train_quality_model
from enrichflow.llm.queries import SOURCE_WEIGHTS
from enrichflow.llm.simhash import drop_near_duplicates
from enrichflow.llm.steps import Checkpoint, get_or_create_checkpoint, run_step
from enrichflow.session import build_session
from enrichflow.sources.dataset import Dataset
from enrichflow.sources.folders import Folder

INPUTS = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, null and empty texts, and those the quality model rejects.

    The model is trained on the ``labels`` table.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, Dataset(spark, sf_dir)["labels"])
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Rows are retained even if they become empty."""
    return remove_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the smallest id in each group.

    Exact duplicate rows form a group, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with ``benchmark``. Rows with no words are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir)["benchmark"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each distinct document containing words up to twice, numbered by ``copy_no``."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = run_step(stage(spark, docs, sf_dir), name).rows
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, Checkpoint]:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and skip completed stages.

    Returns the rows and row count of every stage. Raises ``ValueError`` if ``work_dir`` was
    initialized with input tables of a different location or size.
    """
    work_folder = Folder(spark, work_dir)
    tables = [Folder(spark, sf_dir) / f"{name}.parquet" for name in INPUTS]
    input_sizes = {table.uri: table.size() for table in tables}
    if (saved_sizes := work_folder.read_note("inputs.json")) is None:
        work_folder.write_note("inputs.json", input_sizes)
    elif saved_sizes != input_sizes:
        raise ValueError(
            f"{work_folder} holds the stages of other inputs: {saved_sizes}"
        )

    docs = Dataset(spark, sf_dir)["documents"]
    checkpoints = {}
    for name, stage in STAGES:
        checkpoints[name] = get_or_create_checkpoint(
            work_folder / name, partial(stage, spark, docs, sf_dir)
        )
        docs = checkpoints[name].rows
    return checkpoints


def main() -> None:
    """Run the pipeline on a folder of tables and write the mix to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument(
        "--work", help="keep the stages here, so that a stopped run can go on"
    )
    args, spark = parser.parse_args(), build_session()
    if args.work:
        *_, final_checkpoint = resume(spark, args.tables, args.work).values()
        final_checkpoint.rows.write.parquet(args.output)
    else:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

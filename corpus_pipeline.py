"""From raw documents to token ids: drop toxic text, boilerplate, near copies and benchmark leaks.

Each stage takes a session, the documents that the stage before kept, and the data folder with the
``labels`` and ``benchmark`` tables. All but the last return the columns that they were given. An
empty table passes through every stage as an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.line_templates import drop_recurring_lines
from riskloom.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    encode_with_digests,
    read,
    train_toxicity_model,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import build_session, make_run_path
from riskloom.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Null and empty texts have no toxicity features.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate recurring lines across documents and update ``n_chars`` if present.

    All rows are retained, and null text stays null. Recurring lines are kept only in the first
    document that contains them, so one complete copy of a heavily duplicated text is preserved.
    """
    cleaned_df = drop_recurring_lines(docs, keep_first=True, count_column=None)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash cluster. All blank texts form one cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are retained."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ``ids``, with digests of the IDs and the decoded text.

    Null text is encoded as the end-of-sequence ID.
    """
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_contamination),
    ("sentencepiece_encoding", tokenise),
]


def get_last_completed_stage(spark: SparkSession, folder: str) -> int:
    """Return the 1-based index of the last stage with committed output, or 0 if there is none."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is no run in {folder}")
    committed = [files.exists(spark, f"{folder}/{name}/_SUCCESS") for name, _ in STAGES]
    return max(
        (index for index, is_done in enumerate(committed, start=1) if is_done),
        default=0,
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``.

    Each stage writes Parquet for the next stage to read. Output goes to a new directory named
    after the stage, under ``output_dir`` or, by default, the shared directory.

    ``resume_from`` is the output directory of an interrupted run on the same data. Processing
    resumes after that run's last completed stage, and the directory is only read.
    """
    run_dir = output_dir or make_run_path(spark, "corpus")
    num_completed = get_last_completed_stage(spark, resume_from) if resume_from else 0
    if num_completed:
        last_stage_name, _ = STAGES[num_completed - 1]
        docs = spark.read.parquet(f"{resume_from}/{last_stage_name}")
    else:
        docs = read(spark, sf_dir)
    for name, stage in STAGES[num_completed:]:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--resume-from", help="the output folder of an interrupted run")
    paths = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        paths.data_dir,
        paths.output_dir,
        paths.resume_from,
    )

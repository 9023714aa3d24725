"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from riskloom.llm import pieces
from tests.llm.corpora import index_by_doc_id, generate_text

TEXT, NUMBER = pa.string(), pa.int64()
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": NUMBER, "text": TEXT, "n_chars": NUMBER, "score": TEXT}
)
LABELS_SCHEMA = pa.schema({"doc_id": NUMBER, "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": NUMBER, "text": TEXT})


def write_corpus_dir(
    data_dir, texts: list[str | None], labels: list[int], benchmark_texts: list[str]
) -> str:
    lengths = [None if text is None else len(text) for text in texts]
    columns = [range(len(texts)), texts, lengths, [None] * len(texts)]
    tables = {
        "documents": pa.table(columns, schema=DOCUMENTS_SCHEMA),
        "labels": pa.table([range(len(labels)), labels], schema=LABELS_SCHEMA),
        "benchmark": pa.table(
            [range(len(benchmark_texts)), benchmark_texts], schema=BENCHMARK_SCHEMA
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 20)
    bodies = [generate_text(rng, 60) for _ in range(60)]
    # "vrusk" is an insult made up for the test.
    texts = [f"{body}. You vrusk." if n < 10 else body for n, body in enumerate(bodies)]
    texts[20:26] = [f"{bodies[n]}\nPrinted on day {n}" for n in range(20, 26)]
    texts[30:32] = bodies[30], bodies[30].upper()
    texts[40] = f"{bodies[40]} {benchmark_text}"
    texts += [None, ""]
    data_dir = write_corpus_dir(tmp_path, texts, [1] * 10 + [0] * 40, [benchmark_text])

    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    remaining_ids = set(range(62))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(10)), set(), {31, 61}, {40}]
    ):
        stage_output = pq.read_table(tmp_path / "out" / name)
        remaining_ids -= removed_ids
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(remaining_ids)
        assert stage_output.schema.equals(DOCUMENTS_SCHEMA)
        assert all(
            len(row["text"] or "") == (row["n_chars"] or 0)
            for row in stage_output.to_pylist()
        )
    decoded = {
        doc_id: row.text
        for doc_id, row in index_by_doc_id(pieces.decode(result)).items()
    }
    assert decoded == {
        n: bodies[n] if 20 < n < 26 else texts[n] or "" for n in remaining_ids
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def make_append_stage(suffix):
        return lambda _, docs, __: docs.withColumn("text", concat("text", suffix))

    def run(suffixes, output, previous_output=None):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip("abc", map(make_append_stage, suffixes))),
        )
        resume_from = previous_output and str(tmp_path / previous_output)
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / output), resume_from)

    data_dir = write_corpus_dir(tmp_path, ["text "], [], [])
    error_expr = raise_error("stopped on purpose")
    with pytest.raises(Exception, match="stopped on purpose"):
        run([lit("a"), error_expr, error_expr], "first")
    first_run_files = sorted((tmp_path / "first").rglob("*.parquet"))
    with pytest.raises(Exception, match="stopped on purpose"):
        run([error_expr, lit("b"), error_expr], "second", "first")
    assert (
        run([error_expr, error_expr, lit("c")], "third", "second").first().text
        == "text abc"
    )
    assert (
        run([error_expr, error_expr, error_expr], "fourth", "third").first().text
        == "text abc"
    )
    assert sorted((tmp_path / "first").rglob("*.parquet")) == first_run_files
    with pytest.raises(FileNotFoundError):
        run([error_expr, error_expr, error_expr], "fifth", "mistyped")


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_only_corpus(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_corpus_dir(tmp_path, texts, [], [])
    ).count() == len(texts)

import pytest

import corpus_pipeline
from kerbside.llm import jobs
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support.compare import as_values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # Low-quality documents are synthetic: prose with symbols after every word.
    texts = {
        n: generate_text(600, n).replace(" ", "### " if n % 5 == 0 else " ")
        for n in range(100)
    }
    # Add an exact duplicate, a near duplicate (Hamming distance <= 2), a benchmark-contaminated text and two blanks.
    texts |= {
        200: texts[1],
        201: texts[2] + " mi nu",
        202: f"{generate_text(600, 202)} {generate_text(12, 900)}",
        203: None,
        204: "",
    }
    docs = [
        (n, text, ["en", "de", None][n % 3], ["a", None][n % 2])
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 5 > 0), 0) for n in range(70)]
    write_corpus(
        spark,
        tmp_path,
        [*docs, docs[3], (None, generate_text(600, 7), "en", "a")],
        labels,
        [(1, generate_text(30, 900))],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == jobs.read_table(spark, str(tmp_path), "documents").dtypes
        for stage_df in stage_dfs
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        as_values(stage_df, "doc_id") for stage_df in stage_dfs
    )
    original_ids = [n for n in range(100) if n % 5]
    assert filtered_ids == sorted([*original_ids, 3, 200, 201, 202])
    assert deduplicated_ids == [*original_ids, 202]
    assert decontaminated_ids == original_ids
    assert set(mixed_ids) < set(decontaminated_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    ) == pytest.approx(0.9 * len(decontaminated_ids), abs=6)
    assert as_values(encoded_df, "doc_id") == mixed_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Tests for running a corpus job by name from the command line."""

from rollcall.llm.__main__ import main


def test_job_saves_one_row_per_vector(spark, small_data, tmp_path):
    main(
        [
            "embedding_duplicates",
            f"--data={small_data}",
            f"--save={tmp_path / 'result'}",
        ]
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        result.count() == spark.read.parquet(f"{small_data}/embeddings.parquet").count()
    )

"""Tests for each corpus pipeline stage, using injected toxic and duplicate documents."""

import random

import corpus_pipeline
from rollcall.llm.frames import stage
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, add_conflicting_columns
from tests.support import records

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_input_tables(spark, data_dir, rows, labels):
    rows = [(doc_id, text, None, text and len(text) or 0) for doc_id, text in rows]
    add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_removes_injected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(14)
    clean = {doc_id: generate_text(rng, 300, 10**9) for doc_id in range(30)}
    # Synthetic toxic documents, each containing an insult.
    toxic = {
        doc_id: f"{generate_text(rng, 50, 10**9)} idiot" for doc_id in range(100, 130)
    }
    duplicate_passage = " ".join(clean[3].split()[:60])
    unique_text = generate_text(rng, 200, 10**9)
    injected = {
        200: f"{generate_text(rng, 50, 10**9)} 1d10t",
        201: clean[1],
        202: clean[2].replace(" ", "\n", 1).replace("1 w", "1\nw"),
        203: f"{unique_text}|{duplicate_passage}|",
    }
    labels = [*((doc_id, 0) for doc_id in clean), *((doc_id, 1) for doc_id in toxic)]
    write_input_tables(
        spark, tmp_path, [*(clean | toxic | injected).items(), *EDGE_CASE_ROWS], labels
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        result = stage(apply_stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, rows = result, records(result)
        stage_outputs[name] = {row["doc_id"]: row["text"] for row in rows}
        assert clean.items() <= stage_outputs[name].items()
        assert all(row["n_chars"] == len(row["text"] or "") for row in rows)

    assert not {200, *toxic} & set(stage_outputs["toxicity"])
    assert 201 in stage_outputs["toxicity"] and 201 not in stage_outputs["line_dedup"]
    assert (
        202 in stage_outputs["line_dedup"]
        and 202 not in stage_outputs["simhash_near_dedup"]
    )
    assert stage_outputs["suffix_array_dedup"][203] == f"{unique_text}||"
    pieces = records(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)))
    assert {piece["doc_id"] for piece in pieces} == set(
        stage_outputs["suffix_array_dedup"]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lintel.llm import jobs
from lintel.llm.corpus import SCHEMAS, read_corpus, materialize
from lintel.llm.secret_scan import scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_rows

JOBS = [
    jobs.bpe_round_trip,
    jobs.toxicity_scores,
    jobs.personal_data,
    jobs.leaked_secrets,
    jobs.near_duplicate_documents,
    jobs.warc_round_trip,
    jobs.document_licenses,
    jobs.packed_documents,
    jobs.document_quality,
    jobs.highest_inner_products,
    corpus_pipeline.run,
]


def ids(df):
    return sorted(doc_id for (doc_id,) in df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, samples, tmp_path):
    sample_dir = str(samples / "sf0.01")
    corpus_df = read_corpus(spark, sample_dir)
    edge_cases_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    stage_dfs = [
        with_clashing_columns(
            corpus_df.unionByName(edge_cases_df, allowMissingColumns=True)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    input_df, high_quality_df, non_toxic_df, deduplicated_df, redacted_df, packed_df = (
        stage_dfs
    )

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert ids(high_quality_df) == ids(
        jobs.document_quality(spark, sample_dir).filter("kept")
    )
    assert ids(non_toxic_df) == sorted(
        {*ids(high_quality_df)}
        - {*ids(jobs.toxicity_scores(spark, sample_dir).filter("predicted = 1"))}
    )
    non_toxic_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert ids(deduplicated_df) == ids(
        jobs.near_duplicate_documents(spark, str(tmp_path)).filter(
            "doc_id = component_id"
        )
    )
    assert (
        len(ids(high_quality_df)) > len(ids(non_toxic_df)) > len(ids(deduplicated_df))
    )
    assert [
        any(scan(row.text) for row in df.collect())
        for df in (deduplicated_df, redacted_df)
    ] == [True, False]
    assert (
        ids(deduplicated_df) == ids(redacted_df) == ids(packed_df.filter("start = 0"))
    )
    assert_rows(packed_df, corpus_pipeline.run(spark, sample_dir))


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(spark, tables_dir, name, [])
    return str(tables_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []

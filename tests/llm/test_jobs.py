"""Test every job and the pipeline on sample, edge-case and empty corpora."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from hashlib import sha256
from html import unescape

import pytest

import corpus_pipeline
from martwright.llm import jobs, plain_sql
from martwright.llm.__main__ import main
from martwright.llm.secret_scan import MASK, find_pattern_secrets
from martwright.llm.tables import DOCUMENT_COLUMNS, read_documents
from martwright.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    run_duckdb_query,
    with_colliding_columns,
)
from tests.support.losses import run_with_injected_failures
from tests.support.spark import assert_same_rows

CORPORA = ["sample", "odd", "empty"]


@pytest.fixture(scope="module")
def result(spark, corpora):
    """Yield a getter for job output. Small jobs mostly wait, so a corpus's jobs run concurrently."""
    pool = ThreadPoolExecutor(4)

    def run_job(job, corpus):
        return job(spark, corpora[corpus]).toArrow()

    @cache
    def submit_jobs(corpus):
        return {job: pool.submit(run_job, job, corpus) for job in jobs.JOBS}

    yield lambda job, corpus: submit_jobs(corpus)[job].result().to_pylist()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def labels(corpora):
    return {
        row["doc_id"]: row for row in run_duckdb_query(corpora["sample"], "FROM labels")
    }


@pytest.mark.parametrize("job", jobs.JOBS)
@pytest.mark.parametrize("corpus", CORPORA)
def test_each_input_row_appears_once_in_output(result, corpora, job, corpus):
    key, table = (
        ("page_id", "pages") if job is jobs.page_texts else ("doc_id", "documents")
    )
    rows = [row for row in result(job, corpus) if row.get("start", 0) == 0]
    assert_same_rows(
        rows, run_duckdb_query(corpora[corpus], f"SELECT {key} FROM {table}")
    )
    rows_with_key = [row for row in rows if row[key] is not None]
    assert all(
        value is not None
        for row in rows_with_key
        for name, value in row.items()
        if name != "url"
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.quality_verdicts, plain_sql.TEXT_COUNTS_SQL, id="text_counts"
        ),
        pytest.param(jobs.source_mix, plain_sql.SOURCE_SIZES_SQL, id="source_sizes"),
        pytest.param(
            jobs.secret_findings, plain_sql.PATTERN_MATCH_COUNTS_SQL, id="matches"
        ),
    ],
)
@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_counts_match_reference_sql(result, corpora, job, sql, corpus):
    assert_same_rows(result(job, corpus), run_duckdb_query(corpora[corpus], sql))


def test_tagger_adds_no_spans_to_prose_with_pii(result):
    rows = result(jobs.secret_findings, "sample")
    assert any(row["spans"] for row in rows)
    assert all(
        sha256(row["spans"].encode()).hexdigest() == row["base_sha256"] for row in rows
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials for testing.
    text = f"😀 Token = '{'a1' * 12}' secret=short AKIA{'B' * 16}"
    create_documents_df(spark, [text]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [row] = jobs.secret_findings(spark, str(tmp_path)).collect()

    expected_spans = ["assign:2:35", "hex:11:35", "access:50:70"]
    assert [
        span for span in row.spans.split(",") if not span.startswith("crf")
    ] == expected_spans
    assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)


def test_language_predictions_are_accurate_on_held_out_documents(result, corpora):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in run_duckdb_query(corpora["sample"], "FROM documents")
    }
    held_out = [
        row for row in result(jobs.predicted_languages, "sample") if row["held_out"]
    ]
    num_correct = sum(row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out)
    assert len(held_out) > 200 and num_correct >= 0.98 * len(held_out)


def test_quality_rules_reject_low_quality_and_keep_clean_documents(result, labels):
    rows = [
        row for row in result(jobs.quality_verdicts, "sample") if not row["base_failed"]
    ]
    outcomes = {
        (labels[r["doc_id"]]["quality"], r["kept"])
        for r in rows
        if r["doc_id"] in labels
    }
    assert outcomes == {(1, True), (0, False)}


def test_resampling_ranks_high_quality_documents_first(result, labels):
    rows = result(jobs.importance_sample, "sample")
    good_rows, bad_rows = (
        [row for row in rows if labels.get(row["doc_id"], {}).get("quality") == quality]
        for quality in (1, 0)
    )
    # Sampling is random, and noise outweighs the signal for texts of only one or two words.
    concordant_pairs = sum(
        good["rank"] < bad["rank"] for good in good_rows for bad in bad_rows
    )
    assert concordant_pairs > 0.999 * len(good_rows) * len(bad_rows)
    assert all(row["selected"] for row in good_rows)
    assert sum(row["selected"] for row in rows) == round(
        len(rows) * len(good_rows) / len(labels)
    )


def test_extracts_exact_article_text_from_sample_pages(result, corpora):
    def extract_article(html):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        texts = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = run_duckdb_query(corpora["sample"], "FROM pages")
    expected = [
        {"page_id": page["page_id"], "text": extract_article(page["html"])}
        for page in pages
    ]
    assert_same_rows(result(jobs.page_texts, "sample"), expected)


def test_packs_sample_with_low_padding_overhead(result):
    chunks = result(jobs.packed_pieces, "sample")
    total_capacity = (
        len({chunk["sequence_id"] for chunk in chunks}) * jobs.SEQUENCE_TOKENS
    )
    assert sum(chunk["length"] for chunk in chunks) > 0.98 * total_capacity


@pytest.mark.parametrize(
    "job", [jobs.packed_pieces, jobs.source_mix, jobs.near_duplicates]
)
def test_results_are_unchanged_after_recomputing_lost_shuffle_output(
    spark, result, corpora, job
):
    expected = result(job, "odd")
    for rows in run_with_injected_failures(spark, lambda: job(spark, corpora["odd"])):
        assert_same_rows(rows, expected)


def test_cli_writes_job_output(spark, result, corpora, tmp_path):
    main(["source_mix", corpora["odd"], str(tmp_path / "mix")])
    written_rows = spark.read.parquet(str(tmp_path / "mix")).toArrow().to_pylist()
    assert_same_rows(written_rows, result(jobs.source_mix, "odd"))


def test_each_pipeline_stage_applies_its_transformation(spark, corpora):
    docs = read_documents(spark, corpora["odd"])
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, with_colliding_columns(docs), corpora["odd"]))
        outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed, chunks = outputs

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert (
        set(range(200))
        <= set(count_ids(filtered))
        <= {*range(200), *range(220, 224), None}
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([5, 5, 220, 221])
    [changed] = set(masked) - set(deduplicated)
    assert changed.text.endswith(f"password={MASK} ") and changed.n_chars == len(
        changed.text
    )
    assert count_ids(masked) == count_ids(deduplicated) and not any(
        find_pattern_secrets(row.text) for row in masked
    )
    assert set(mixed) < set(masked) and max(count_ids(mixed).values()) > 1
    assert count_ids(chunk for chunk in chunks if chunk.start == 0) == count_ids(mixed)


def test_downstream_stages_handle_unfiltered_input(spark, corpora):
    docs = read_documents(spark, corpora["odd"]).filter(
        "doc_id > 220 OR doc_id IS NULL"
    )
    downstream_stages = corpus_pipeline.STAGES[1:-1]
    deduplicated, masked, mixed = (
        stage(spark, docs, corpora["odd"]).collect() for _, stage in downstream_stages
    )
    assert [row.text for row in deduplicated if not (row.text or "").split()] == [None]
    assert len(set(masked) - set(docs.collect())) == 1 and len(masked) == docs.count()
    assert set(mixed) <= set(docs.collect())


def test_pipeline_handles_empty_corpus(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()

"""Tests for the built-in corpus jobs and the pipeline on realistic, edge-case and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pytest

import corpus_pipeline
from aerolake.llm import jobs, jobs_sql
from aerolake.llm.__main__ import main
from aerolake.session import stage
from tests.llm.support import (
    SYLLABLES,
    TextGenerator,
    documents,
    plain_shingles,
    run_sql,
    write_corpus,
)
from tests.support.compare import assert_same_rows, values

PER_DOCUMENT_JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.near_duplicate_components,
    jobs.document_shards,
)
JOBS = (
    corpus_pipeline.run,
    *PER_DOCUMENT_JOBS,
    jobs.url_verdicts,
    jobs.benchmark_leaks,
    jobs.packed_sequences,
)


class JobResults:
    """Results of all jobs for one data directory. Jobs run concurrently because small jobs leave cores idle."""

    def __init__(self, spark, data_dir):
        self.data_dir = data_dir
        with ThreadPoolExecutor(4) as pool:
            self._results = {
                job: pool.submit(self._run, job, spark.newSession()) for job in JOBS
            }

    def _run(self, job, session):
        return job(session, self.data_dir).toArrow()

    def of(self, job):
        return self._results[job].result()

    def table(self, name):
        return run_sql(f"FROM {name}", self.data_dir).to_pylist()


@pytest.fixture(scope="module")
def realistic(spark, given_dir):
    return JobResults(spark, given_dir)


@pytest.fixture(scope="module", params=["realistic", "odd_corpus", "empty_corpus"])
def outcomes(request, spark):
    fixture_value = request.getfixturevalue(request.param)
    return (
        fixture_value
        if request.param == "realistic"
        else JobResults(spark, fixture_value)
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_returns_one_row_per_document(outcomes, job):
    rows = outcomes.of(job).to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in outcomes.table("documents")
    )
    assert all(0 <= row.get("score", 0) <= 1 for row in rows)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
        (jobs.quality_verdicts, jobs_sql.BASE_RULE_COUNTS),
        (jobs.url_verdicts, jobs_sql.MATCHING_URL_RULES),
    ],
    ids=["components", "base rules", "url rules"],
)
def test_exact_columns_match_reference_sql(outcomes, job, sql):
    expected = run_sql(sql, outcomes.data_dir)
    assert_same_rows(outcomes.of(job).select(expected.column_names), expected)


def test_benchmark_leaks_match_brute_force(outcomes):
    docs = [
        (row["doc_id"], plain_shingles(row["text"]))
        for row in outcomes.table("documents")
    ]
    items = [
        (row["item_id"], plain_shingles(row["text"]))
        for row in outcomes.table("benchmark")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, a in docs
        for item_id, b in items
        if b and len(a & b) >= 0.8 * len(b)
    }
    assert {
        (row["doc_id"], row["item_id"])
        for row in outcomes.of(jobs.benchmark_leaks).to_pylist()
    } == expected


def test_packing_covers_all_documents_and_pipeline_retains_subset(outcomes):
    all_ids = {row["doc_id"] for row in outcomes.table("documents")}
    packed_ids, retained_ids = (
        set(outcomes.of(job)["doc_id"].to_pylist())
        for job in (jobs.packed_sequences, corpus_pipeline.run)
    )
    assert packed_ids == all_ids >= retained_ids and bool(retained_ids) == bool(all_ids)


def test_shard_metadata_matches_document_text(outcomes):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in outcomes.table("documents")
    }
    for row in outcomes.of(jobs.document_shards).to_pylist():
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 16,
            zlib.crc32(text),
            "rows",
        )


@pytest.mark.parametrize(
    ("job", "fold", "table", "truth", "answer", "accuracy"),
    [
        (jobs.toxicity_scores, (0, 5), "labels", "toxic", "predicted", 0.94),
        (jobs.quality_scores, (2, 4), "labels", "quality", "predicted", 0.97),
        (jobs.document_languages, (2, 4), "documents", "lang", "lang_pred", 0.99),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_models_meet_accuracy_threshold_on_held_out_fold(
    realistic, job, fold, table, truth, answer, accuracy
):
    rows = realistic.of(job).to_pylist()
    labels = {row["doc_id"]: row[truth] for row in realistic.table(table)}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % fold[1] == fold[0])
        for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        fmean(row[answer] == labels[row["doc_id"]] for row in held_out_rows) >= accuracy
    )


def test_pipeline_retains_most_high_quality_documents_and_drops_leaks_and_duplicates(
    realistic,
):
    retained_ids = set(realistic.of(corpus_pipeline.run)["doc_id"].to_pylist())
    component_ids = {
        row["doc_id"]: row["component_id"]
        for row in realistic.of(jobs.near_duplicate_components).to_pylist()
    }
    contaminated_ids = set(realistic.of(jobs.benchmark_leaks)["doc_id"].to_pylist())
    assert (
        len({component_ids[doc_id] for doc_id in retained_ids}) == len(retained_ids)
        and not retained_ids & contaminated_ids
    )
    high_quality_ids = {
        row["doc_id"] for row in realistic.table("labels") if row["quality"]
    }
    assert (
        fmean(
            doc_id in retained_ids
            for doc_id in high_quality_ids - contaminated_ids
            if component_ids[doc_id] == doc_id
        )
        > 0.95
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, tmp_path):
    generator = TextGenerator(19)
    clean_rows = [
        (n, generator.prose(200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 6)
    ]
    item = generator.prose(30)
    dropped_by_stage = {
        "language_id": [
            (20, None, "aa"),
            (21, "", None),
            (22, "1 2 3 4 5 6 7 8 9 10 11", "aa"),
        ],
        "quality_rules": [
            (23, generator.prose(200).upper(), "aa"),
            (24, "ka to mi " * 50, "aa"),
            (25, "ka to", "aa"),
        ],
        "near_duplicates": [
            clean_rows[0],
            (26, *clean_rows[1][1:]),
            (None, generator.edited(clean_rows[3][1], 2), None),
        ],
        "decontamination": [(27, f"{generator.prose(5000)} {item}", "aa")],
    }
    data_dir = write_corpus(tmp_path, benchmark=[(0, item)])
    docs = documents(spark, sum(dropped_by_stage.values(), clean_rows))
    columns, (*filters, (_, pack)) = docs.columns, corpus_pipeline.STAGES
    for name, stage_fn in filters:
        docs = stage(stage_fn(spark, docs, data_dir))
        del dropped_by_stage[name]
        assert docs.columns == columns
        assert Counter(values(docs, "doc_id")) == Counter(
            row[0] for row in sum(dropped_by_stage.values(), clean_rows)
        )
    assert set(values(pack(spark, docs, data_dir), "doc_id")) == set(
        range(len(clean_rows))
    )


def test_cli_runs_job(spark, odd_corpus, tmp_path):
    main(["benchmark_leaks", "--data", odd_corpus, "--output", str(tmp_path / "leaks")])
    assert values(spark.read.parquet(str(tmp_path / "leaks")), "doc_id", "item_id") == [
        (-2, 0),
        (-1, None),
    ]

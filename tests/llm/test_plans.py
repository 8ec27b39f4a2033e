"""The ready-made plans on the sample tables, on odd rows and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dimledger.llm import plans, plans_sql, rows
from dimledger.operators.hot_keys import HOT_ROWS_SETTING
from dimledger.scratch import materialize
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tests.support import FORCE_SKEW_HANDLING_CONF, to_multiset, run_sql, settings

REPORTS_WITH_SQL = [
    (plans.benchmark_contamination, plans_sql.BENCHMARK_CONTAMINATION),
    (plans.repeated_passages, plans_sql.REPEATED_PASSAGES),
    (plans.exact_copies, plans_sql.EXACT_DUPLICATES),
]
OTHER_REPORTS = [
    plans.toxicity_scores,
    plans.surrogate_texts,
    plans.language_model_scores,
    plans.near_copies,
    plans.credential_spans,
]

# A corpus made up for the test, with something for each stage of the pipeline to remove.
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(n, f"{generate_text(n, 80)} ida@example.com") for n in range(60)] + [
    (60, generate_text(60, 30_000))
]
TOXIC_DOCS = [(n, f"{generate_text(n, 40)} you nitwit") for n in range(100, 130)]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, CLEAN_DOCS[1][1].replace(" ", "\n "))]
NEAR_DUPLICATE_DOCS = [
    (300, f"{CLEAN_DOCS[60][1]} and more"),
    (301, CLEAN_DOCS[2][1].upper()),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 60)} {BENCHMARK_ITEM}")]
CORPUS = (
    CLEAN_DOCS
    + TOXIC_DOCS
    + DUPLICATE_DOCS
    + NEAR_DUPLICATE_DOCS
    + CONTAMINATED_DOCS
    + EDGE_CASE_ROWS
)


def write_tables(folder, n_rows):
    ids, texts = zip(*CORPUS)
    sources = [None if n % 9 == 0 else f"s{n % 2}" for n in range(len(ids))]
    toxic = [int(row in TOXIC_DOCS) for row in CORPUS]
    clashing = {
        name: [name] * len(ids) for name in (*CONFLICTING_COLUMNS, "score", "toxic")
    }
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": sources, **clashing},
        "labels": {"doc_id": [*ids, 0, 999], "toxic": [*toxic, None, 1]},
        "benchmark": {
            "item_id": [1, 1, 2, None],
            "text": [BENCHMARK_ITEM, BENCHMARK_ITEM, None, BENCHMARK_ITEM],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns).slice(0, n_rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.001"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), None),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), 0),
    }


def run_in_parallel(function, cases):
    with ThreadPoolExecutor(5) as pool:
        return list(pool.map(function, cases))


@pytest.mark.parametrize(
    ("plan", "statement"),
    REPORTS_WITH_SQL,
    ids=[plan.__name__ for plan, _ in REPORTS_WITH_SQL],
)
def test_a_plan_returns_the_rows_of_its_statement(spark, folders, plan, statement):
    def compare(folder):
        result, (columns, expected) = plan(spark, folder), run_sql(folder, statement)
        assert result.columns == columns
        assert to_multiset(result) == to_multiset(expected)

    run_in_parallel(compare, folders.values())


def test_reports_cover_every_row_and_are_the_same_with_hot_keys_split(
    spark, folders, monkeypatch
):
    def results():
        every_plan = [*OTHER_REPORTS, *dict(REPORTS_WITH_SQL), plans.mixed_documents]
        return run_in_parallel(
            lambda plan: to_multiset(plan(spark, folders["odd"])), every_plan
        )

    plain = results()
    for report in plain[:-1]:
        assert to_multiset(row[:1] for row in report.elements()) == to_multiset(
            row[:1] for row in CORPUS
        )
    monkeypatch.setattr(rows, "BROADCAST_FILE_BYTES", -1)
    with settings(spark, {**FORCE_SKEW_HANDLING_CONF, HOT_ROWS_SETTING: "1"}):
        assert results() == plain


def test_the_other_reports_are_empty_for_empty_tables(spark, folders):
    assert all(
        run_in_parallel(
            lambda plan: plan(spark, folders["empty"]).isEmpty(), OTHER_REPORTS
        )
    )


def test_each_stage_removes_what_it_is_for_and_nothing_else(spark, folders):
    lost = {
        "toxicity": TOXIC_DOCS,
        "exact_dedup": [*DUPLICATE_DOCS, (901, ""), (903, "twice")],
        "simhash_near_dedup": [*NEAR_DUPLICATE_DOCS, (902, " \t\n")],
        "decontamination": CONTAMINATED_DOCS,
    }
    docs = plans.read_table(spark, folders["odd"], "documents")
    *filters, (_, mix) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(lost)
    for name, stage in filters:
        kept = materialize(stage(spark, docs, folders["odd"]))
        before, after = to_multiset(docs), to_multiset(kept)
        assert kept.dtypes == docs.dtypes and after <= before
        assert to_multiset(
            row[:2] for row in (before - after).elements()
        ) == to_multiset(lost[name])
        docs = kept
    mixed = mix(spark, docs, folders["odd"]).collect()
    assert mixed and {row[:-2] for row in mixed} <= set(after)


def test_the_pipeline_runs_on_empty_tables(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).isEmpty()

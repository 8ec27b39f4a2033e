import pyarrow.parquet as pq

from dimledger.llm.digest_index import DigestIndex, text_digests
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan

FIRST_BATCH = [
    (5, "a b"),
    (7, "a \n\tb"),
    (6, " a b"),
    (8, "A b"),
    (9, "long " * 400_000),
]
SECOND_BATCH = [
    (1, "a\rb"),
    (11, "new"),
    (10, "new"),
    (12, "a b"),
    (13, "long\n" * 400_000),
]


def test_reopened_index_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    folder = tmp_path / "it's an index"
    with DigestIndex(spark, str(folder), buckets=4) as index:
        assert to_multiset(
            index.deduplicate(create_documents_df(spark, FIRST_BATCH))
        ) == to_multiset(FIRST_BATCH) - to_multiset([FIRST_BATCH[1]])
    assert not spark.catalog.tableExists(index.table)
    index = DigestIndex(spark.newSession(), str(folder), buckets=99)
    for _ in range(2):
        assert to_multiset(
            index.deduplicate(create_documents_df(index.spark, SECOND_BATCH))
        ) == to_multiset(SECOND_BATCH[2:4])
        assert (index.buckets, index.entries().count()) == (4, 6)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in folder.rglob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 6 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    merged_index = DigestIndex(index.spark, str(tmp_path / "merged"), buckets=1)
    merged_index.absorb(index)
    assert (
        to_multiset(merged_index.entries()) == to_multiset(index.entries())
        and len(merged_index.entries().inputFiles()) == 1
    )


def test_anti_join_shuffles_only_the_incoming_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(text_digests(create_documents_df(spark, FIRST_BATCH[:4])))
    plan = get_executed_plan(
        index.unseen(text_digests(create_documents_df(spark, SECOND_BATCH[:4])))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_removes_duplicates_and_prefers_non_null_ids(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (None, "twice"), (None, "no id"), (903, "other")]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "kept")
    deduplicated_rows = (
        DigestIndex(spark, str(tmp_path), buckets=2).deduplicate(docs_df).collect()
    )
    assert preserves_conflicting_columns(deduplicated_rows) and to_multiset(
        row[:2] for row in deduplicated_rows
    ) == to_multiset(
        [(900, None), (902, " \t\n"), (None, "no id"), (903, "twice"), (903, "other")]
    )

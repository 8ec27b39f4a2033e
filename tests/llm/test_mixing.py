import math
from collections import Counter
from itertools import accumulate, count
from statistics import correlation, fmean, pvariance

import pytest
from pyspark.sql import functions as F

from dimledger.llm.mixing import poisson_quantile, replicate, compute_sampling_rates
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    create_repeated_rows_df,
    count_rows_per_partition,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, settings, table

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"web": 2, "books": 1, None: 1, "absent": 5}
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1m",
}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 16 + ["books", None, None, "unlisted"]
    return table(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(n, "text", sources[n % 20]) for n in range(20_000)],
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    means = 0.0, 0.01, 1.0, 7.5, 2000.0
    cases = [(p, mean) for p in (1e-12, 0.3, 0.5, 1 - 1e-9) for mean in means]
    cases_df = table(spark, "p double, mean double", cases)
    quantiles_df = cases_df.select("*", poisson_quantile(F.col("p"), F.col("mean")))
    assert to_multiset(quantiles_df) == to_multiset(
        (p, mean, compute_expected_quantile(p, mean) if mean else 0)
        for p, mean in cases
    )


def test_mixture_has_target_weights_and_poisson_copy_counts(docs):
    mixed_df = replicate(docs, compute_sampling_rates(docs, WEIGHTS))
    rows = mixed_df.collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 10_000, "books": 5000, None: 5000}, rel=0.04
    )
    copy_counts = Counter(row.doc_id for row in rows)
    book_copy_counts = [copy_counts[n] for n in range(16, 20_000, 20)]
    assert (fmean(book_copy_counts), pvariance(book_copy_counts)) == pytest.approx(
        (5, 5), rel=0.12
    )
    assert all(row.copy_no < copy_counts[row.doc_id] for row in rows)
    ids = [row.doc_id for row in rows]
    assert abs(correlation(ids[:-1], ids[1:])) < 0.03
    assert "Python" not in get_executed_plan(mixed_df)


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    rates_df = compute_sampling_rates(docs)
    assert to_multiset(replicate(docs, rates_df)) == to_multiset(
        replicate(docs.repartition(3), rates_df)
    )
    first, second = (
        to_multiset(replicate(docs, rates_df, seed).select("doc_id")) for seed in (0, 1)
    )
    assert first != second


def test_mixing_handles_edge_case_rows(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (1, None, "void"),
        (2, "x" * 18, "plain"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, SOURCE_DOCUMENTS_SCHEMA, rows), "rate", "copy_no"
    )
    rates_df = compute_sampling_rates(docs_df, epochs=30)
    assert to_multiset(rates_df) == to_multiset(
        [("odd", 18, 0.5, 30), ("plain", 18, 0.5, 30), ("void", 0, 0, 0)]
    )
    mixed_rows = replicate(docs_df, rates_df).collect()
    assert {row[:3] for row in mixed_rows} == set(rows) - {
        rows[-2]
    } and preserves_conflicting_columns(mixed_rows)


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs_df = create_repeated_rows_df(spark, "the same again", 32_000)
    with settings(spark, MANY_PARTITIONS_CONF):
        partition_sizes = count_rows_per_partition(
            replicate(docs_df, compute_sampling_rates(docs_df, epochs=2))
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})

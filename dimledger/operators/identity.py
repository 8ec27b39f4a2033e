"""Entity resolution: identify keys that refer to the same dimension member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_of
from dimledger.functions.costly import with_pushdown_barrier
from dimledger.functions.text import normalize_text, is_informative
from dimledger.operators.graph import connected_components, resolve_roots
from dimledger.operators.joins import lookup_join
from dimledger.operators.sequence import last_per_key
from dimledger.operators.similarity import find_similar_pairs
from dimledger.scratch import materialize


def resolve_merges(
    requests: DataFrame, key: str, target: str, sequence_cols: Sequence[str]
) -> DataFrame:
    """Resolve each merged key to its final ``survivor_id`` using the latest request per key.

    ``hops`` is the number of merges in the chain. If the merges form a cycle, the smallest key in
    the cycle survives and ``via_ring`` is true.
    """
    valid_requests = requests.where(F.col(key) != F.col(target)).select(
        key, target, *sequence_cols
    )
    pointers = last_per_key(valid_requests, [key], sequence_cols).select(
        F.col(key).alias("node"), F.col(target).alias("target")
    )
    return resolve_roots(pointers).withColumnsRenamed(
        {"node": key, "root": "survivor_id"}
    )


def totals_by_survivor(
    facts: DataFrame, survivors: DataFrame, key: str, amount: str
) -> DataFrame:
    """Aggregate facts by ``survivor_id`` into ``n_keys`` (distinct keys), ``n_facts`` and ``total``.

    An unmerged key is its own survivor. Facts with a null key are excluded.

    :param survivors: output of :func:`resolve_merges`.
    """
    key_totals = (
        facts.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("n_facts"), F.zeroifnull(F.sum(amount)).alias("total"))
    )
    return (
        key_totals.join(survivors, key, "left")
        .groupBy(F.coalesce("survivor_id", key).alias("survivor_id"))
        .agg(
            F.count("*").alias("n_keys"),
            *(F.sum(n).alias(n) for n in ("n_facts", "total")),
        )
    )


def find_duplicate_groups(
    df: DataFrame, key: str, text_cols: Sequence[str]
) -> DataFrame:
    """Group keys with records that match on all normalized ``text_cols``, directly or transitively.

    Returns each grouped key with its ``group_id`` (the smallest key) and ``group_size``. Keys that
    share a record are linked only to the smallest of them, rather than pairwise.
    """
    records = materialize(_normalize_records(df, key, text_cols))
    duplicates = (
        records.groupBy(*text_cols)
        .agg(F.min(key).alias("a"), F.max(key).alias("_highest"))
        .where("a < _highest")
    )
    edges = lookup_join(records, duplicates, text_cols, "inner").select(
        "a", F.col(key).alias("b")
    )
    members = connected_components(edges).withColumnsRenamed(
        {"node": key, "component": "group_id"}
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(members, sizes, ["group_id"], "inner").select(
        key, "group_id", "group_size"
    )


def find_similar_records(
    df: DataFrame, key: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return all pairs of normalized records at edit distance 1 or 2, each with its smallest key."""
    records = (
        _normalize_records(df, key, text_cols)
        .groupBy(F.concat_ws(" ", *text_cols).alias("record"))
        .agg(F.min(key).alias("id"))
    )
    fields = (
        F.col(side)[n].alias(f"{n}_{side}") for n in records.columns for side in "ab"
    )
    return find_similar_pairs(records, "record").select(*fields, "distance")


def _normalize_records(df: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
    records = df.select(
        key,
        with_pushdown_barrier(
            *(normalize_text(name).alias(name) for name in text_cols)
        ),
    )
    return records.where(
        F.isnotnull(key) & all_of(is_informative(F.col(n)) for n in text_cols)
    )

"""Mix sources to target weights using Poisson sampling with replacement.

A source's sampling rate is its target size in the mix divided by its current size. Each document's
copy count is drawn from a Poisson distribution with that mean, seeded by a hash of the document,
so task retries are deterministic and a skewed source needs no sorting or row numbering.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.rows import pack_rows, unpack_rows, text_or_empty
from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize

_MANTISSA_BITS = 52


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    Null is treated as a regular source. A source with zero size or weight gets a rate of zero, and
    the remaining shares sum to one.

    :param weights: relative weights by source. Defaults to each source's size raised to the
        power ``1 / temperature``, which upsamples small sources.
    :param epochs: the expected size of the mix as a multiple of the size of ``docs``.
    :param size: the size of a document, by default its character count. Null counts as zero.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights not negative"
        )
    size = F.length(text_or_empty()) if size is None else F.greatest(size, F.lit(0))
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        cases = (
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    weighted = sizes.withColumn(
        "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(
        F.try_divide(share * epochs * (total_size or 0.0), F.col("size"))
    )
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return sampled copies in random order, with a zero-based ``copy_no`` and a ``shuffle_key``.

    Copies are repartitioned and sorted within partitions by that key in a single shuffle. A global
    sort on the key gives an order independent of the partition count. Rows with the same id, source
    and text get the same copy count and keys, so the partitioning is salted with the input
    partition id to avoid skew. Sources missing from ``rates`` are dropped.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "source", text_or_empty())
    join_key = F.struct(F.col("source").alias("source"))
    rows = pack_rows(docs, origin=join_key, identity=doc_hash)
    joined = lookup_join(
        rows, rates.select(join_key.alias("origin"), "rate"), ["origin"], "inner"
    )
    uniform = (
        F.shiftrightunsigned("identity", 64 - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS
    copy_flags = F.array_repeat(F.lit(True), poisson_quantile(uniform, F.col("rate")))
    copies = joined.select(
        "row", "identity", F.posexplode(copy_flags).alias("copy_no", "is_copy")
    )
    keyed = copies.select(
        "row", "copy_no", F.xxhash64("identity", "copy_no").alias("shuffle_key")
    )
    salted = keyed.withColumn("dealer", F.spark_partition_id()).repartition(
        "shuffle_key", "dealer"
    )
    shuffled = salted.sortWithinPartitions("shuffle_key")
    return unpack_rows(
        shuffled, copy_no=F.col("copy_no"), shuffle_key=F.col("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms are computed in log space because the first ones underflow for a large mean. The sum is
    truncated where the remaining tail probability is below double precision.
    """

    def make_state(log_term: Column, total: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), total.alias("total"), count.alias("n")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.log_term + F.log(mean / k)
        next_state = make_state(log_term, acc.total + F.exp(log_term), k)
        return F.when(acc.total < probability, next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(counts, make_state(-mean, F.exp(-mean), F.lit(0)), add_term)["n"]

"""Entity resolution for person records, using a model trained on past merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import is_distinct_from
from dimledger.functions.costly import with_pushdown_barrier
from dimledger.functions.text import extract_city, normalize_text, is_informative
from dimledger.learning.linear import fit_logistic_regression, log_bucket
from dimledger.operators.joins import lookup_join, many_to_many_join
from dimledger.operators.sequence import first_per_key, group_size, lag_value, scan
from dimledger.operators.similarity import MAX_EDIT_DISTANCE, find_similar_pairs
from dimledger.scratch import materialize

MATCH_FIELDS = ("name", "address")

# Blocks with more records than this are split by additional keys before pairwise comparison.
MAX_SMALL_BLOCK_SIZE = 12


def propose_merges(
    people: DataFrame, survivors: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return unmerged likely duplicates as pairs of an ``id`` and a smaller ``target_id``.

    :param people: every historical ``name`` and ``address`` of each ``id``.
    :param survivors: each ``id`` that was merged, with its ``survivor_id``.
    """
    scored = score_pairs(people, survivors)
    return scored.where(~F.col("is_merged") & (F.col("score") >= min_score)).drop(
        "is_merged"
    )


def score_pairs(people: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return all candidate pairs with their match ``score`` and an ``is_merged`` flag.

    Unmerged pairs are treated as unlabelled rather than negative. Following Elkan and Noto,
    "Learning Classifiers from Only Positive and Unlabeled Data" (2008), the model predicts the
    probability of a merge, and the score divides it by the estimated merge rate of true duplicates.
    """
    pairs = materialize(
        _build_pair_features(_find_candidate_pairs(_prepare_records(people, survivors)))
    )
    features = [
        F.col(name) for name in pairs.drop("id", "target_id", "is_merged").columns
    ]
    probability = fit_logistic_regression(pairs, features, F.col("is_merged"))
    # Aggregate as decimal so the result doesn't depend on task completion order.
    merge_rate = (
        pairs.where("is_merged")
        .agg(F.avg(probability.cast("decimal(18,12)")))
        .first()[0]
    )
    score = (
        F.least(probability / float(merge_rate), F.lit(1.0))
        if merge_rate
        else F.lit(0.0)
    )
    return pairs.select("id", "target_id", score.alias("score"), "is_merged")


def _prepare_records(people: DataFrame, survivors: DataFrame) -> DataFrame:
    """Normalize and deduplicate records, setting ``person`` to the survivor id or their own id."""
    normalized = with_pushdown_barrier(
        *(normalize_text(field).alias(field) for field in MATCH_FIELDS)
    )
    informative = (
        F.when(is_informative(F.col(field)), F.col(field)).alias(field)
        for field in MATCH_FIELDS
    )
    return materialize(
        lookup_join(
            people.where(F.isnotnull("id")),
            survivors.select("id", "survivor_id"),
            ["id"],
        )
        .select("id", normalized, F.coalesce("survivor_id", "id").alias("person"))
        .select("id", *informative, "person")
        .distinct()
    )


def _find_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair records ``a`` and ``b`` with different ids that share a field or are a fuzzy match."""
    pairs = _pair_by_shared_field(records).unionByName(
        _find_fuzzy_pairs(records), allowMissingColumns=True
    )
    return pairs.where("a.id != b.id")


def _pair_by_shared_field(records: DataFrame) -> DataFrame:
    """Pair records by blocking on name or address, with the block size in ``sharers``.

    All pairs within a block are compared. Large blocks are first split into sub-blocks by each
    word of the other field; sub-blocks have no size limit. Records that match on both fields enter
    the sub-blocks only once and are chained to each other instead. Pairs may be duplicated.
    """
    blocking_structs = [
        F.struct(
            F.lit(block_field).alias("part"),
            F.col(block_field).alias("shared"),
            F.col(other_field).alias("rest"),
        )
        for block_field, other_field in (MATCH_FIELDS, MATCH_FIELDS[::-1])
    ]
    members = records.select(
        F.struct("*").alias("a"), F.inline(F.array(*blocking_structs))
    )
    members = members.where(F.isnotnull("shared")).select(
        F.xxhash64("part", "shared").alias("block"), "rest", "a"
    )
    measures = {
        "b": lag_value("a"),
        "rest_before": lag_value("rest"),
        "sharers": group_size(),
    }
    members = scan(members, ["block"], ["rest", "a"], measures).where("sharers > 1")
    is_large = F.col("sharers") > MAX_SMALL_BLOCK_SIZE
    previous_record = F.when(is_large, F.col("b")).alias("b")
    sub_block_text = F.when(
        is_large & is_distinct_from("rest", "rest_before"), F.col("rest")
    ).alias("rest")
    members = materialize(
        members.select("block", "a", "sharers", previous_record, sub_block_text)
    )
    small_blocks = members.where(~is_large)
    large_blocks = members.where(is_large)

    sub_blocks = _block_by_word(large_blocks)
    entries = small_blocks.select(*sub_blocks.columns).union(sub_blocks)
    pairs = many_to_many_join(
        entries, entries.select("block", F.col("a").alias("b")), ["block"]
    )
    adjacent_pairs = large_blocks.select("a", "b", "sharers")
    return (
        pairs.where("a.id > b.id").select(*adjacent_pairs.columns).union(adjacent_pairs)
    )


def _block_by_word(members: DataFrame) -> DataFrame:
    """Assign each record to one sub-block per distinct word of its non-blocking field."""
    words = F.array_distinct(F.array_remove(F.split("rest", "[ ,]+"), ""))
    exploded = members.withColumn("word", F.explode(words))
    return exploded.select(F.xxhash64("block", "word").alias("block"), "a", "sharers")


def _find_fuzzy_pairs(records: DataFrame) -> DataFrame:
    """Fuzzy-match complete records, even if neither field matches exactly."""
    texts = records.dropna().withColumn("text", F.concat_ws(" ", *MATCH_FIELDS))
    pairs = find_similar_pairs(first_per_key(texts, ["text"], ["id"]), "text")
    return pairs.select(*(F.col(side).dropFields("text").alias(side) for side in "ab"))


def _build_pair_features(pairs: DataFrame) -> DataFrame:
    """Aggregate match features per id pair, including how common their rarest shared value is."""
    a, b = F.col("a"), F.col("b")

    def is_fuzzy_match(field: str) -> Column:
        is_match = (a[field] == b[field]) | (
            F.levenshtein(a[field], b[field], MAX_EDIT_DISTANCE) >= 0
        )
        return is_match.alias(f"_near_{field}")

    def has_same_name_word(position: int) -> Column:
        return F.substring_index(a["name"], " ", position) == F.substring_index(
            b["name"], " ", position
        )

    similar_name = F.col("_near_name")
    similar_address = F.col("_near_address")
    same_city = (extract_city(a["address"]) == extract_city(b["address"])) & a[
        "address"
    ].isNotNull()
    match_features = {
        "same_name": a["name"] == b["name"],
        "near_name": similar_name,
        "same_first_word": has_same_name_word(1),
        "same_last_word": has_same_name_word(-1),
        "near_address": similar_address,
        "near_street_address": similar_address & a["address"].contains(","),
        "same_city": same_city,
        "near_name_and_address": similar_name & similar_address,
    }
    pair_keys = F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias(
        "target_id"
    )
    compared = pairs.select("*", *map(is_fuzzy_match, MATCH_FIELDS))
    return compared.groupBy(*pair_keys).agg(
        *(
            F.bool_or(feature.eqNullSafe(True)).alias(name)
            for name, feature in match_features.items()
        ),
        log_bucket(F.min(F.coalesce("sharers", F.lit(2))), 1).alias("commonness"),
        F.bool_or(a["person"] == b["person"]).alias("is_merged"),
    )

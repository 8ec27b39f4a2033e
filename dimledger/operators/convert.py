"""Moving a dimension from one history policy to another."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null, as_positional_struct, nulls_last
from dimledger.functions.periods import version_order
from dimledger.model import Dimension
from dimledger.operators.hot_keys import HotKeys
from dimledger.operators.joins import lookup_join
from dimledger.operators.point_in_time import get_current_versions
from dimledger.operators.schema import has_column
from dimledger.operators.sequence import (
    first_per_key,
    lead_value,
    group_max,
    group_min,
    row_index,
    lag_value,
    scan,
)
from dimledger.scratch import materialize

# The low bits of a surrogate key tell apart the versions whose hashes agree in the other bits.
_COLLISION_BITS = 8
# The highest bits stay clear: one is the sign, and one leaves room for the keys of later loads.
_SPARE_BITS = 2


def type2_to_type3(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Each key's present version, with the last different value of every shifted attribute."""
    keys = dimension.keys
    order = as_positional_struct(*version_order(dimension))
    dated = versions.where(all_not_null([*keys, dimension.start]))
    present = get_current_versions(dated, dimension).select(
        *keys, F.struct(*dimension.attributes).alias("_now"), order.alias("_place")
    )
    columns = []
    for name in dimension.attributes:
        now, before = dimension.shifted.get(name, (name, None))
        value = F.col("_now")[name]
        columns.append(F.any_value(value).alias(now))
        if before:
            was_other = (order < F.col("_place")) & ~F.equal_null(name, value)
            columns.append(F.max_by(name, F.when(was_other, order)).alias(before))
    return lookup_join(dated, present, keys, "inner").groupBy(*keys).agg(*columns)


@dataclass(frozen=True)
class Type4Tables:
    """A type 4 pair, and the type 2 rows that have a place in neither table."""

    current: DataFrame
    history: DataFrame
    left_over: DataFrame


def type2_to_type4(versions: DataFrame, dimension: Dimension) -> Type4Tables:
    """Each key's present version, and every closed version as replaced on its end date."""
    has_key = all_not_null(dimension.keys)
    flag = F.col(dimension.current)
    is_open = has_key & flag.eqNullSafe(True)
    is_closed = has_key & flag.eqNullSafe(False) & F.isnotnull(dimension.end)
    measures = {"_outranked": lead_value(F.lit(True))}
    flagged = scan(
        versions.where(is_open), dimension.keys, version_order(dimension), measures
    )
    flagged = materialize(flagged)
    present = flagged.where(F.isnull("_outranked"))
    outranked = flagged.where("_outranked").select(*versions.columns)
    return Type4Tables(
        current=present.select(*dimension.record_columns),
        history=versions.where(is_closed).select(
            *dimension.record_columns, F.col(dimension.end).alias(dimension.replaced_on)
        ),
        left_over=versions.where(~is_open & ~is_closed).unionByName(outranked),
    )


def type4_to_type2(
    current: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """A version per record, from the replacement before it to its own.

    Type 4 doesn't say when a key was first loaded, so its first version has no start.
    """
    keys, end = dimension.keys, dimension.end
    replaced = history.where(all_not_null(keys)).select(
        *dimension.record_columns, F.col(dimension.replaced_on).alias(end)
    )
    present = current.where(all_not_null(keys)).select(*dimension.record_columns)
    present = first_per_key(present, keys, nulls_last(*dimension.attributes))
    versions = scan(
        replaced.distinct().unionByName(present, allowMissingColumns=True),
        keys,
        nulls_last(end, *dimension.attributes),
        {dimension.start: lag_value(end)},
        HotKeys(replaced, keys),
    )
    return versions.withColumn(dimension.current, F.isnull(end)).select(
        *dimension.version_columns
    )


def type2_to_type6(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """The distinct versions with each shifted attribute's original, previous and current value."""
    keys = dimension.keys
    order = _total_version_order(dimension)
    dated = versions.where(all_not_null([*keys, dimension.start])).select(
        *dimension.version_columns
    )
    placed = F.struct(as_positional_struct(*order).alias("_place"), *dimension.shifted)
    measures = {
        "_original": group_min(placed),
        "_previous": lag_value(F.struct(*dimension.shifted)),
        "_present": group_max(F.when(F.col(dimension.current), placed)),
    }
    columns = []
    for name, (now, before) in dimension.shifted.items():
        names = f"original_{name}", before, now
        columns += [
            F.col(measure)[name].alias(alias) for measure, alias in zip(measures, names)
        ]
    rows = scan(dated.distinct(), keys, order, measures, HotKeys(dated, keys))
    return rows.select(*dimension.version_columns, *columns)


def with_surrogate_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """The distinct versions, numbered per key as ``version_no``, with a unique ``version_key``.

    A table that has keys keeps them and is only numbered anew. Otherwise the key is a hash of the
    business key and the number, so the same table always gets the same keys. The few versions
    whose hashes collide are told apart by their rank. Later loads issue keys above all of these.
    """
    keys = dimension.keys
    key = dimension.surrogate
    number = dimension.number
    own_key = [key] if has_column(versions, key) else []
    keyed = versions.where(all_not_null(keys)).select(
        *own_key, *dimension.version_columns
    )
    order = [*_total_version_order(dimension), *own_key]
    hot = HotKeys(keyed, keys)
    rows = scan(keyed.distinct(), keys, order, {"_before": row_index()}, hot)
    if not own_key:
        hashed = F.shiftrightunsigned(
            F.xxhash64(*keys, "_before"), _COLLISION_BITS + _SPARE_BITS
        )
        colliding = Window.partitionBy("_hash").orderBy(
            dimension.start, *keys, "_before"
        )
        unique = (
            F.shiftleft("_hash", _COLLISION_BITS) + F.row_number().over(colliding) - 1
        )
        rows = rows.withColumn("_hash", hashed).withColumn(key, unique)
    return rows.select(
        key, (F.col("_before") + 1).alias(number), *dimension.version_columns
    )


def _total_version_order(dimension: Dimension) -> list[Column]:
    return [*version_order(dimension), *nulls_last(dimension.current)]

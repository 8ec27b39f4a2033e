"""Pseudonymize personal data by replacing it with realistic surrogates.

Each entity's surrogate is derived from an HMAC of its value, so it is consistent across all
mentions and documents and cannot be computed without the key. Corpus-wide collision checks ensure
that distinct entities get distinct surrogates and that no real value is reused as a surrogate;
an entity whose candidate collides is retried. Documents without mentions are never shuffled.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.costly import with_pushdown_barrier
from dimledger.llm.pii_entities import PiiEntities
from dimledger.llm.rows import with_row_id, pack_rows, unpack_rows, text_or_empty
from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize

# Each round evaluates a range of attempts in a single pass over the unassigned entities.
_ATTEMPT_ROUNDS = [
    range(0, 1),
    *(range(start, start + 8) for start in range(1, 200, 8)),
]
_SHA256_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def replace_personal_data(
    docs: DataFrame, key: bytes, entities: PiiEntities = PiiEntities()
) -> DataFrame:
    """Replace PII in each document's ``text`` with surrogates and add a ``replacements`` array.

    Each replacement holds the ``kind`` and the formatted ``surrogate``, never the original value.
    Texts without mentions, including nulls, are unchanged. Ids are ignored, and identical texts
    give identical output. The padded key appears in the query plan, so treat event logs as secret.
    """
    text = F.col("text")
    rows = pack_rows(docs, text=text_or_empty())
    has_mentions = text.rlike(entities.pattern)
    matches = F.regexp_extract_all(text, F.lit(entities.pattern), 0).alias("mentions")
    doc_pattern = entities.pattern_with(F.col("family_names"))
    extended_matches = F.when(
        F.size("family_names") > 0, F.regexp_extract_all("row.text", doc_pattern, 0)
    )
    pii_rows = with_row_id(
        rows.where(has_mentions)
        .select("row", with_pushdown_barrier(matches))
        .withColumn("family_names", entities.family_names(F.col("mentions")))
        .withColumn("mentions", extended_matches.otherwise(F.col("mentions")))
    )
    mention = F.col("mention")
    kind = F.col("entity.kind")
    exploded = pii_rows.select(
        "row_id", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = materialize(exploded.withColumn("entity", entities.entity(mention)))
    assignments = assign_surrogates(mentions.select("entity").distinct(), key, entities)

    formatted = entities.written_like(mention, kind, F.col("surrogate.value"))
    replacement = F.struct("place", kind.alias("kind"), formatted.alias("surrogate"))
    replacements_by_row = (
        lookup_join(mentions, assignments, ["entity"], "inner")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(replacement)).alias("made"))
    )
    gaps = F.split("row.text", doc_pattern)
    parts = F.zip_with(
        gaps, "made.surrogate", lambda gap, value: F.concat_ws("", gap, value)
    )
    rewritten = unpack_rows(
        pii_rows.join(replacements_by_row, "row_id"),
        text=F.array_join(parts, ""),
        replacements=F.transform("made", lambda x: x.dropFields("place")),
    )
    unchanged = unpack_rows(
        rows.where(~has_mentions), text=F.col("row.text"), replacements=F.array()
    )
    return unchanged.union(rewritten)


def assign_surrogates(
    originals: DataFrame, key: bytes, entities: PiiEntities = PiiEntities()
) -> DataFrame:
    """Assign each distinct ``entity`` a unique ``surrogate`` that matches no real entity.

    Collisions are resolved by earliest attempt, then smallest entity, so the result is independent
    of partitioning. Raises ``ValueError`` if a format's value space is exhausted.
    """
    if not key:
        raise ValueError("the key must not be empty")
    entity = F.col("entity")
    value = entities.surrogate(entity, partial(_hmac, key), F.col("attempt"))
    surrogate = F.struct(entity["kind"].alias("kind"), value.alias("value")).alias(
        "surrogate"
    )

    pending = materialize(originals.select("entity"))
    reserved = pending.select(entity.alias("surrogate"))
    assignments = None
    for attempts in _ATTEMPT_ROUNDS:
        attempt_rows = pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
        candidates = attempt_rows.select(
            "entity", "attempt", with_pushdown_barrier(surrogate)
        )
        accepted = materialize(
            candidates.join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", "entity")).alias("winner"))
            .groupBy("winner.entity")
            .agg(F.min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        assignments = accepted if assignments is None else assignments.union(accepted)
        if accepted.count() == pending.count():
            return assignments
        reserved = reserved.union(accepted.select("surrogate"))
        pending = materialize(pending.join(accepted, "entity", "left_anti"))
    raise ValueError(f"no distinct surrogate is left for {pending.count()} entities")


def _hmac(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of ``message`` (RFC 2104)."""
    block = hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key

    def hash_with_key(pad: int, data: Column) -> Column:
        padded_key = bytes(
            byte ^ pad for byte in block.ljust(_SHA256_BLOCK_BYTES, b"\0")
        )
        return F.sha2(F.concat(F.lit(padded_key), data), 256)

    return hash_with_key(
        _OUTER_PAD, F.unhex(hash_with_key(_INNER_PAD, message.cast("binary")))
    )

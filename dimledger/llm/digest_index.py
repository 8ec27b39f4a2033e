"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to its distinct
digests, which a sort-merge anti-join checks against the index without shuffling the index; new
digests are appended. Texts are compared after collapsing each run of whitespace to a single space.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm.rows import (
    document_key,
    filter_by_verdicts,
    with_row_id,
    text_or_empty,
)
from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize
from dimledger.sources import files

# Skip single spaces: they make up most whitespace and need no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_LAYOUT_FILE = "layout.json"


def text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and SHA-256 ``digest``, materialized so texts are read once."""
    normalised = F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ")
    digest = F.unhex(F.sha2(normalised, 256))
    return with_row_id(
        docs.select("doc_id", document_key().alias("key"), digest.alias("digest"))
    )


class DigestIndex:
    """Maps the digest of every text ingested so far to the ID of the retained document.

    The smallest ``doc_id`` in the first batch containing a text is retained, with nulls ordered
    last. Adding a batch is idempotent, so a failed job can safely be retried.
    The index assumes a single writer at a time, and that each new batch has new IDs.

    Spark reads bucketing metadata only from its catalog, so opening an index registers a table.
    Use the index as a context manager to drop the catalog entry on exit; the files are kept.

    :param buckets: bucket count for a new index, which sets the number of lookup tasks. An
        existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, index_dir: str, buckets: int = 1024):
        self.spark = spark
        index_dir = files.qualify_path(spark, index_dir)
        if _LAYOUT_FILE not in files.list_names(spark, index_dir):
            files.write_text_atomically(
                spark, f"{index_dir}/{_LAYOUT_FILE}", json.dumps({"buckets": buckets})
            )
        self.buckets = json.loads(
            files.read_text(spark, f"{index_dir}/{_LAYOUT_FILE}")
        )["buckets"]
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, index_dir).hex}_{self.buckets}"
        filesystem, path = files.get_fs_and_path(spark, f"{index_dir}/digests")
        filesystem.mkdirs(path)
        location = path.toString().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the entries that a batch would add to the index.

        The distinct digests are materialized first. Otherwise, while the index is small, Spark
        would push the join below the aggregation and send all duplicates of a text to one task.
        """
        distinct = digests.groupBy("digest").agg(
            F.min("doc_id").cast("bigint").alias("keep_id")
        )
        return materialize(distinct).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the new digests, as one sorted file per bucket.

        They are materialized first, so a retried task never reads a partially appended index.
        """
        new_entries = materialize(self.unseen(digests))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self.table)

    def absorb(self, other: DigestIndex) -> None:
        """Merge another index into this one, to compact its files or increase its bucket count."""
        self.add(other.entries().withColumnRenamed("keep_id", "doc_id"))

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Annotate already indexed digest rows with ``keep_id``, ``group_size`` and ``kept``.

        ``group_size`` counts only the input rows. If several rows share the retained ID, one is kept.
        """
        first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_id"))
        groups = digests.groupBy("digest").agg(
            F.count("*").alias("group_size"), first["row_id"].alias("first_row")
        )
        groups = groups.join(self.entries().hint("merge"), "digest")
        is_kept = F.equal_null("doc_id", "keep_id") & (
            F.col("row_id") == F.col("first_row")
        )
        return lookup_join(digests, materialize(groups), ["digest"]).withColumn(
            "kept", is_kept
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its deduplicated rows. Null and empty texts compare equal."""
        digests = text_digests(docs)
        self.add(digests)
        return filter_by_verdicts(docs, self.verdicts(digests))

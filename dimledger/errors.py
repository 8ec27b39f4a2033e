"""Public exceptions raised by the library."""

from __future__ import annotations

from pyspark.sql import DataFrame


class MissingColumns(ValueError):
    """A batch or table is missing a required column."""


class BatchRefused(ValueError):
    """A batch violates the load rules. Nothing was written; ``findings`` lists the violations."""

    def __init__(self, findings: DataFrame):
        super().__init__("the batch was refused; its problems are listed in .findings")
        self.findings = findings


class CommitFailed(RuntimeError):
    """The changes could not be committed. The stored tables are unchanged."""

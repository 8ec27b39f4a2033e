"""Text normalization for names and addresses."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from dimledger.functions.compare import all_of

# Normalized values that carry no identifying information.
PLACEHOLDERS = ("", "unknown")


def extract_city(address: Column | str) -> Column:
    """Return the lowercased text after the last comma, or an empty string for a null address."""
    return F.coalesce(F.lower(F.trim(F.substring_index(address, ",", -1))), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace into a single space."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: few values need the regex, which is much slower than these substring checks.
    is_collapsed = all_of(
        ~text.contains(whitespace) for whitespace in ("  ", "\t", "\r", "\n")
    )
    collapsed = F.when(is_collapsed, text).otherwise(
        F.regexp_replace(text, r"[ \t\r\n]+", " ")
    )
    return F.trim(F.lower(collapsed))


def is_informative(normalized_text: Column) -> Column:
    return normalized_text.isNotNull() & ~normalized_text.isin(*PLACEHOLDERS)


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, since Spark has no built-in for it.

    Code points below U+0300 never change, so only values with higher ones are sent to Python.
    """

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return F.coalesce(to_nfc(F.when(text.rlike(r"[^\x00-\x{2FF}]"), text)), text)


def without_cosmetics(text: Column) -> Column:
    """Normalize case, whitespace and Unicode form for comparison, treating null as empty."""
    return normalize_text(F.coalesce(normalize_nfc(text), F.lit("")))

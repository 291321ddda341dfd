"""Order status normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import null_if_token

# Spellings that map to a canonical status after lower-casing; other values pass through.
STATUS_SYNONYMS = {
    "done": "completed",
    "complete": "completed",
    "canceled": "cancelled",
    "refund": "refunded",
}


def normalize_status(c) -> Column:
    """Missing-value tokens become null; otherwise lower-case (no trimming) and map synonyms."""
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(null_if_token(c))
    expr = F
    for raw, canonical in STATUS_SYNONYMS.items():
        expr = expr.when(low == F.lit(raw), F.lit(canonical))
    return expr.otherwise(low)

"""Text matching that ignores letter case and accents.

Hand-keyed names ('Électra', 'electra', 'ELECTRA') must compare equal.  Spark's
``UNICODE_CI_AI`` collation does exactly that; white space stays significant.
Groups formed this way are labelled with their smallest stored spelling in
code-point order (Spark's binary string order), so output is a plain string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLD = "UNICODE_CI_AI"


def folded(c: Column | str) -> Column:
    """The column under the case- and accent-insensitive collation."""
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, FOLD)


def text_equals(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and accents (NULL never matches)."""
    return folded(c) == F.collate(F.lit(value), FOLD)


def fold_groups(
    df: DataFrame,
    text_keys: list[str],
    other_keys: list[str],
    aggs: dict[str, Column],
) -> DataFrame:
    """Merge groups whose text keys differ only in case or accents.

    ``df`` is already aggregated by the raw spellings (a hash aggregate on the
    large input).  This second, small aggregation folds the spellings: each
    text key becomes the smallest stored spelling of its group, and ``aggs``
    (re-aggregations such as ``F.sum('x')``) combine the partial results.
    NULL keys stay a group of their own.
    """
    fold_cols = [folded(k).alias(f"__fold_{k}") for k in text_keys]
    labels = [F.min(k).alias(k) for k in text_keys]
    out = df.groupBy(*fold_cols, *[F.col(k) for k in other_keys]).agg(
        *labels, *[a.alias(n) for n, a in aggs.items()]
    )
    return out.select(*text_keys, *other_keys, *aggs.keys())

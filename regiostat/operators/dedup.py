"""De-duplication where text compares ignoring case and trailing spaces.

Rows are grouped on folded text keys (plus the other columns as they are) and
each text column keeps its smallest spelling in binary order, so the result
is the same whatever order the rows arrive in.  It is a hash aggregation with
a map-side partial step: repeated rows collapse before the shuffle, so a
group of copies holding a large share of the input costs no more than one row
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import fold_key


def distinct_folded(df: DataFrame, text_cols: list[str] | tuple[str, ...],
                    key=fold_key) -> DataFrame:
    """Distinct rows, comparing ``text_cols`` by ``key`` and the rest exactly."""
    text_cols = list(text_cols)
    others = [c for c in df.columns if c not in text_cols]
    keys = [key(c).alias(f"__k_{c}") for c in text_cols] + [F.col(c) for c in others]
    out = df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in text_cols])
    return out.select(*df.columns)

"""Removing boilerplate lines, judged by how common they are on their own site.

For each host, the pages that contain a line are divided by the host's pages;
lines above the allowed ratio are dropped from all its pages.  A page counts a
line once.  At ratio ``r`` a host with ``m`` lines on an average page has at most
``m / r`` such lines, so they fit one row per host however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.session import materialize

#: What is not text in a page: scripts, styles, comments and the document's head.
_HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
#: Tags that end a line.
_BREAKS = (r"(?i)<(/?(p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|body"
           r"|blockquote|pre)\b[^>]*|br\b[^>]*|hr\b[^>]*)>")


def html_lines(html: Column) -> Column:
    """Visible text of a page, one block per line."""
    text = F.regexp_replace(html, _HIDDEN, " ")
    text = F.regexp_replace(text, _BREAKS, "\n")
    text = F.regexp_replace(text, "<[^>]*>", "")
    return F.regexp_replace(text, r"[ \t\r\f]*\n\s*", "\n")


def drop_boilerplate(pages: DataFrame, host: Column, text: Column, id_col: str = "page_id",
                     max_ratio: float = 0.2, min_pages: int = 2) -> DataFrame:
    """Drop lines found on more than ``max_ratio`` of their host's pages.

    Lines compare without surrounding spaces; blank ones are always dropped.
    A line must be on at least ``min_pages`` pages of the host to be dropped,
    so a site of few pages keeps the lines that it doesn't repeat.  Returns per page: its id, ``host``,
    ``text`` (lines left), ``n_lines`` and ``n_dropped`` (non-blank lines in
    and dropped).  A null text counts as empty; pages with a null host form a
    host of their own.  Repeated rows count as pages each.
    """
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                                 lambda x: F.trim(x)),
                     lambda x: x != "")
    split = materialize(pages.select(F.col(id_col).alias("id"), host.alias("host"),
                                     lines.alias("lines")), "page-lines")
    totals = split.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    common = (split.select("host", F.explode(hashes).alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_pages)
              .join(totals.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
              .where(F.col("n") > max_ratio * F.col("pages"))
              .groupBy("h").agg(F.collect_list("line").alias("common")))
    common = materialize(common, "boilerplate")
    left = F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x)))
    return (split.join(common, F.col("host").eqNullSafe(F.col("h")), "left")
            .withColumn("left", F.when(F.col("common").isNull(), F.col("lines")).otherwise(left))
            .select(F.col("id").alias(id_col), "host", F.array_join("left", "\n").alias("text"),
                    F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("left")).alias("n_dropped")))

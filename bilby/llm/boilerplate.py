"""Removal of boilerplate lines by their frequency within a site.

For every site, the pages that contain a line are divided by the site's pages; lines above a
ratio are boilerplate and go, on every page. Copies of one page share lines too, and those are its
content. So lines that reach the ratio are counted again on pages that mostly have other text:
menus and notices are on such pages, the text of copies is not.

All steps are built-in SQL functions, and counts are summed before each shuffle, so a site or line
with a third of all rows is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bilby.llm.expressions import let
from bilby.session import materialize

# A line on more than this share of a site's pages is boilerplate.
MAX_RATIO = 0.02
# Fewer pages than this are no evidence.
MIN_PAGES = 5
# A page with more than this share of its characters in frequent lines may be a copy of other
# pages, and does not count as evidence that those lines are boilerplate.
MAX_SHARED = 0.7


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site: ``site`` and ``lines``, the hashes of its boilerplate lines.

    Exact copies of a page within a site count once. As ratios add up to the mean number of
    lines on a page, a site has at most that mean divided by ``max_ratio`` such lines.
    """
    pages = docs.filter(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.xxhash64(text).alias("page"),
                                                        F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "").alias("lines"))
    hashes = F.array_distinct(F.transform("lines", _line_hash))
    # Line 0 stands for the page itself, so that one pass counts both.
    counts = (pages.select("site", "page", F.explode(F.concat(F.array(F.lit(0).cast("long")), hashes)).alias("line"))
              .distinct().groupBy("site", "line").count())
    counts = materialize(counts.filter((F.col("line") == 0) | (F.col("count") >= min_pages)), "line-counts")
    totals = counts.filter("line = 0").select(F.col("site").alias("of"), F.col("count").alias("pages"))
    frequent = materialize(counts.filter("line != 0").join(totals, F.col("site").eqNullSafe(F.col("of")))
                           .filter(F.col("count") > max_ratio * F.col("pages"))
                           .groupBy("of", "pages").agg(F.collect_set("line").alias("frequent")), "frequent-lines")

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + F.length(x))

    shared = F.filter("lines", lambda x: F.array_contains("frequent", _line_hash(x)))
    seen = (pages.join(frequent, F.col("site").eqNullSafe(F.col("of")))
            .select("site", "page", "pages", let(shared, lambda own: F.when(
                chars(own) <= MAX_SHARED * chars(F.col("lines")), F.array_distinct(F.transform(own, _line_hash)))).alias("own"))
            .select("site", "page", "pages", F.explode("own").alias("line")).distinct())
    return (seen.groupBy("site", "pages", "line").count().filter((F.col("count") >= min_pages) & (F.col("count") > max_ratio * F.col("pages")))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and ``n_dropped_lines``, which replaces a
    column of that name.

    No row goes: a null text stays null, a page of nothing but boilerplate becomes empty, and rows
    without a site form a site of their own.
    """
    found = materialize(boilerplate_lines(docs, site, text, max_ratio, min_pages)
                        .select(F.col("site").alias("__boilerplate_site"), F.col("lines").alias("__boilerplate_lines")), "boilerplate")

    def clean(lines: Column) -> Column:
        kept = F.filter(lines, lambda x: ~F.array_contains(F.col("__boilerplate_lines"), _line_hash(x)))
        return let(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).cast("long").alias("n")))

    joined = docs.join(found, F.col(site).eqNullSafe(F.col("__boilerplate_site")), "left").withColumn(
        "__boilerplate_clean", F.when(F.col("__boilerplate_lines").isNotNull() & F.col(text).isNotNull(), let(F.split(text, "\n"), clean)))
    return (joined.withColumn(text, F.coalesce("__boilerplate_clean.text", text))
            .withColumn("n_dropped_lines", F.coalesce("__boilerplate_clean.n", F.lit(0).cast("long")))
            .drop("__boilerplate_site", "__boilerplate_lines", "__boilerplate_clean"))

"""Drop lines that a large share of a site's pages repeat.

For each host, the pages that contain a line are divided by all its pages.  A
line is boilerplate if that share exceeds `ratio`, so one host has at most its
mean number of lines a page divided by `ratio` such lines, however many pages it
has.  Pages are counted by partial sums, so a host with a third of all pages
costs no single task.

A text does not become boilerplate by being copied.  Pages with the same lines count
once.  So do near copies: pages that consist almost only of repeated lines and agree in
the rarest of these.  Null texts stay null, rows without a host are left as they are, and
blank lines are never counted or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import Stages

_LINE = "xxhash64(trim(x))"
#: Share of a page's characters in repeated lines from which it counts as a near copy.
COPIED = 0.8


def _repeated(pages: DataFrame, ratio: float, least_pages: int, stages: Stages, name: str) -> DataFrame:
    """(host, common): the lines on more than `ratio` of a host's pages and on more than `least_pages`, with their counts."""
    # each page also counts for the line null, which so gets the number of pages
    counts = (pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines.line")).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")))
    counts = stages.write(counts.filter((F.col("n") > least_pages) | F.col("line").isNull()), f"{name}_counts")
    totals = counts.filter("line is null").select("host", F.col("n").alias("pages"))
    common = (counts.filter("line is not null").join(totals, "host").filter(F.col("n") > ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_list(F.struct("n", "line")).alias("common")))
    # stored first, so that its true size decides how later joins are done
    return stages.write(common, name)


def _copies_once(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """The pages with one of each group of near copies."""
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])
    shared = F.filter("lines", lambda x: F.array_contains("common.line", x["line"]))
    rarest = F.array_min(F.filter("common", lambda x: F.array_contains("lines.line", x["line"])))
    marked = pages.join(repeated, "host", "left").select(
        "host", "lines", F.when(size(shared) >= COPIED * size(F.col("lines")), rarest["line"]).alias("copy"))
    one = marked.filter("copy is not null").groupBy("host", "copy").agg(F.min("lines").alias("lines"))
    return marked.filter("copy is null").select("host", "lines").union(one.select("host", "lines"))


def drop_boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = 0.1,
                           least_pages: int = 2) -> DataFrame:
    """`docs` without boilerplate lines, and with the columns n_lines and n_lines_removed.

    least_pages: on so few pages or less, a repeated line is no boilerplate.  Columns of
    those names are replaced.  Repeated rows are treated alike, and an empty table stays empty.
    """
    lines = F.split(F.col(text_col), "\n")
    sized = F.expr(f"array_distinct(transform(filter(_lines, x -> trim(x) != ''), x -> struct({_LINE} as line, length(trim(x)) as size)))")
    stages = Stages(docs.sparkSession, "boilerplate_lines")
    pages = stages.write(docs.select(F.col(host_col).alias("host"), lines.alias("_lines")).filter("host is not null and _lines is not null")
                         .select("host", sized.alias("lines")).distinct(), "pages")
    first = _repeated(pages, ratio, least_pages, stages, "first")
    common = (_repeated(_copies_once(pages, first), ratio, least_pages, stages, "common")
              .select(F.col("host").alias("_host"), F.col("common.line").alias("_common")))
    stages.drop("pages")
    kept = F.when(F.col("_common").isNull(), F.col("_lines")).otherwise(
        F.expr(f"filter(_lines, x -> trim(x) = '' or not array_contains(_common, {_LINE}))"))
    found = (docs.withColumn("_lines", lines).join(common, F.col(host_col) == F.col("_host"), "left")
             .withColumn("_kept", kept))
    count = lambda name: F.coalesce(F.size(name), F.lit(0)).cast("long")
    whole = F.col("_common").isNull()
    made = {text_col: F.when(whole, F.col(text_col)).otherwise(F.array_join("_kept", "\n")),
            "n_lines": F.when(F.col("_lines").isNull(), 0).otherwise(count("_lines")).cast("long"),
            "n_lines_removed": F.when(whole | F.col("_lines").isNull(), 0).otherwise(count("_lines") - count("_kept")).cast("long")}
    return found.select(*[made.pop(c, F.col(c)).alias(c) for c in docs.columns], *[v.alias(k) for k, v in made.items()])

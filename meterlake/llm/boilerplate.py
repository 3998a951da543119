"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from meterlake.session import stored

MAX_PAGE_SHARE = 0.01
MIN_PAGES = 3

_PADDING = " \t\r\f\v"


def host_of(url: Column | str) -> Column:
    """The host of a URL in lower case; null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_page_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop each line that is on more than ``max_page_share`` of its host's pages.

    Returns for every row ``page``, a struct of all its columns with the shortened ``text``, and
    ``n_lines`` and ``n_removed``. A line must also be on ``min_pages`` pages, or a small site
    would lose everything. Lines end at ``\\n`` and are compared without the white space around
    them, by a 64-bit hash within their host. Blank lines stay.

    Every row is a page, a repeated one too, and counts once for a line however often it has it.
    A null text has no lines and stays null. Rows without a host share no site and are unchanged.
    """
    host = col(host) if isinstance(host, str) else host
    pages = docs.select(
        struct("*").alias("page"),
        host.alias("host"),
        # Tells apart even rows without a unique id, and spreads the copies of one text.
        struct(xxhash64("doc_id"), xxhash64(host, "text")).alias("page_key"),
    )
    lines = coalesce(split("page.text", "\n"), array())
    hosted = pages.filter("host IS NOT NULL").select(
        "page_key", "host", transform(lines, _hash_line).alias("line_hashes")
    )
    frequent = stored(_find_frequent_lines(hosted, max_page_share, min_pages))
    dropped = (
        hosted.select(
            "page_key", "host", posexplode_outer("line_hashes").alias("at", "line")
        )
        .join(frequent, ["host", "line"], "left_semi")
        .groupBy("page_key")
        .agg(collect_set("at").alias("dropped"))
    )
    positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    shortened = array_join(transform(positions, lambda at: col("lines")[at]), "\n")
    text = when(col("dropped").isNull(), col("page.text")).otherwise(shortened)
    marked = pages.join(dropped, "page_key", "left").withColumn("lines", lines)
    return marked.select(
        col("page").withField("text", text).alias("page"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_removed"),
    )


def without_boilerplate(
    docs: DataFrame, host: Column | str = "source", **limits
) -> DataFrame:
    """The documents after :func:`remove_boilerplate_lines`, in their own columns.

    ``n_chars``, if there is one, follows the new text. A document that held nothing but
    boilerplate goes; one that was blank or null to begin with stays.
    """
    page = col("page")
    untouched = col("n_removed") == 0
    cleaned = remove_boilerplate_lines(docs, host, **limits)
    if "n_chars" in docs.columns:
        length = when(untouched, page["n_chars"]).otherwise(
            F.length(page["text"]).cast(docs.schema["n_chars"].dataType)
        )
        cleaned = cleaned.withColumn("page", page.withField("n_chars", length))
    return cleaned.filter(untouched | page["text"].rlike(r"\S")).select("page.*")


def _hash_line(line: Column) -> Column:
    content = btrim(line, lit(_PADDING))
    return when(content != "", xxhash64(content))


def _find_frequent_lines(
    hosted: DataFrame, max_page_share: float, min_pages: int
) -> DataFrame:
    """Both counts are summed within each task first, so a hot host or line arrives as few rows."""
    totals = stored(hosted.groupBy("host").agg(count("*").alias("host_pages")))
    return (
        hosted.select(
            "host", explode_outer(array_distinct("line_hashes")).alias("line")
        )
        .filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .join(totals, "host")
        .filter(col("pages") / col("host_pages") > max_page_share)
        .select("host", "line")
    )

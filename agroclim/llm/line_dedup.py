"""Removing boilerplate lines, and repeats of long passages.

A navigation bar or a licence notice is a line that a large part of one site's
pages share, however rare it is elsewhere.  For each site, the pages that carry
a line are divided by the site's pages; lines above a ratio are dropped.

Near copies of a page share nearly all their lines, too, but these are content.
A page that would lose most of its text is therefore such a copy and stays whole;
to remove it is the task of near-duplicate removal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.tables import stored
from agroclim.llm.text import let, words
from agroclim.sources.tables import read_table

# A line is boilerplate if more than this share of its site's pages carry it.
MAX_PAGE_RATIO = 0.05
# Every site counts as having so many more pages without the line, as shares of a few pages tell little.
PRIOR_PAGES = 100
# A page that would keep less than this share of its text stays whole.
MIN_TEXT_LEFT = 0.2
# A line of more words than this is a passage.
PASSAGE_WORDS = 50


def line_key(line: Column) -> Column:
    """64-bit key of a line without the white space around it."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r\x0b\x0c")))


def line_keys(text: Column, wanted: Callable[[Column], Column]) -> Column:
    """Distinct keys of the lines of ``text`` that are ``wanted``."""
    return F.array_distinct(F.transform(F.filter(F.split(text, "\n"), wanted), line_key))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text_column: str = "text", max_ratio: float = MAX_PAGE_RATIO, prior_pages: int = PRIOR_PAGES
) -> DataFrame:
    """site and ``lines``, the keys of its boilerplate lines; sites without any are left out.

    Pages of a site with equal texts count once.  A site has at most (lines per
    page / ratio) such lines, so its row stays short.
    """
    keys = line_keys(F.col(text_column), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    texts = docs.where(F.col(text_column).isNotNull()).groupBy(F.col(site).alias("site"), F.xxhash64(text_column)).agg(F.any_value(keys).alias("lines"))
    pages = stored(texts.select("site", "lines"), "page-lines")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    carried = pages.select("site", F.explode("lines").alias("key")).groupBy("site", "key").agg(F.count("*").alias("carriers"))
    common = carried.where(F.col("carriers") > max_ratio * prior_pages).alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
    common = common.where(F.col("carriers") > max_ratio * (F.col("pages") + prior_pages))
    return common.groupBy("c.site").agg(F.collect_set("key").alias("lines"))


def cleaned(rows: DataFrame, text_column: str, min_left: float = 0) -> DataFrame:
    """``row`` and ``clean``: the text without the lines whose keys are in ``lines``, and how many were dropped.

    A text that would keep less than the share ``min_left`` stays whole.
    """

    def other_lines(lines: Column) -> Column:
        kept = F.filter(lines, lambda x: ~F.array_contains("lines", line_key(x)))
        return let(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("dropped")))

    text = F.col("row")[text_column]
    unchanged = F.struct(text.alias("text"), F.lit(0).alias("dropped"))

    def checked(clean: Column) -> Column:
        return F.when(F.length(clean["text"]) >= min_left * F.length(text), clean).otherwise(unchanged)

    result = F.when(text.isNull() | F.col("lines").isNull(), unchanged).otherwise(let(let(F.split(text, "\n"), other_lines), checked))
    # A generator is never merged into what reads it, so each text is cleaned once.
    return rows.select("row", F.explode(F.array(result)).alias("clean"))


def columns_of(docs: DataFrame, text_column: str) -> list[Column]:
    """The columns of ``row``, with the clean text."""
    return [F.col("clean.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]


def drop_boilerplate(docs: DataFrame, site: str = "source", text_column: str = "text", **limits) -> DataFrame:
    """``docs`` without their sites' boilerplate lines, and ``dropped_lines``, their number.

    Other lines, blank ones included, stay as they are and in order.  A NULL
    text stays NULL; a text of hardly anything but such lines stays whole.  Rows
    without a site form a site of their own.  A column ``dropped_lines`` that
    ``docs`` already has is replaced.
    """
    common = stored(boilerplate_lines(docs, site, text_column, **limits), "boilerplate")
    rows = docs.select(F.struct("*").alias("row"), F.col(site).alias("from"))
    known = rows.join(common, F.col("from").eqNullSafe(F.col("site")), "left")
    kept = columns_of(docs.drop("dropped_lines"), text_column)
    return cleaned(known, text_column, MIN_TEXT_LEFT).select(*kept, F.col("clean.dropped").alias("dropped_lines"))


def keep_passages_once(docs: DataFrame, text_column: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with every line of more than ``passage_words`` words on one page only.

    Of the texts that hold a passage, the one with the smallest hash keeps it;
    rows with equal texts all keep the same.  Remove near copies first: a copy
    that goes later would take the passages it kept with it.
    """

    def is_passage(line: Column) -> Column:
        # So many words take at least twice as many characters, which is quicker to tell.
        return (F.length(line) > 2 * passage_words) & (F.size(words(line)) > passage_words)

    page = F.xxhash64(text_column).alias("page")
    carried = docs.select(page, F.explode(line_keys(F.col(text_column), is_passage)).alias("key")).distinct()
    carried = stored(carried, "passages")
    shared = carried.groupBy("key").agg(F.min("page").alias("keeper"), F.max("page").alias("last")).where("keeper <> last")
    repeats = carried.join(shared, "key").where("page <> keeper").groupBy("page").agg(F.collect_set("key").alias("lines"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_column).alias("of"))
    known = rows.join(stored(repeats, "repeated-passages"), F.col("of") == F.col("page"), "left")
    return cleaned(known, text_column).select(*columns_of(docs, text_column))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its source's boilerplate lines: doc_id, source, text, dropped_lines."""
    return drop_boilerplate(read_table(spark, folder, "documents").select("doc_id", "source", "text"))

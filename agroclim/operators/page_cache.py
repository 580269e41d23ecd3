"""Preparing every observation page that a request log asks for, in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim.functions.calendar import day_key_of_request, year_key_of_request, year_of
from agroclim.operators.paging import PAGE_SIZE, undated_station
from agroclim.operators.requests import OBSERVATION_ENDPOINT
from agroclim.operators.sizing import broadcast_if_small
from agroclim.session import checkpoint_root

FILTER = ["by_station", "by_date"]
_SHOWN = ["station_code", "date", "max_temp", "min_temp", "precipitation"]


def with_meant_filter(requests: DataFrame) -> DataFrame:
    """``requests`` with the filter that their station and date arguments mean.

    ``by_station`` and ``by_date`` are texts that :func:`with_filters` gives to
    the rows that pass; '' stands for no filter, and a date that names no year
    or day passes nothing.
    """
    meant = F.when(F.length("date") == 4, year_key_of_request("date").cast("string")).when(
        F.length("date") == 10, day_key_of_request("date").cast("string")
    )
    by_date = F.when(F.length("date").isin(4, 10), F.coalesce(meant, F.lit("nothing"))).otherwise(F.lit(""))
    return requests.withColumns({"by_station": F.coalesce("station", F.lit("")), "by_date": by_date})


def asked_pages(requests: DataFrame) -> DataFrame:
    """Distinct station, date and page asked for, with the filter they mean."""
    date = F.when(F.length("date").isin(4, 10), F.col("date"))
    pages = requests.where(F.col("endpoint") == OBSERVATION_ENDPOINT).select(
        F.nullif("station", F.lit("")).alias("station"), date.alias("date"), F.coalesce("page", F.lit(1)).alias("page")
    )
    return with_meant_filter(pages.where("page >= 1").distinct())


def with_dates(rows: DataFrame) -> DataFrame:
    """Each row once for every ``by_date`` that it passes: none, its year and its day."""
    dates = F.when(F.col("date").isNull(), F.array(F.lit(""))).otherwise(
        F.array(F.lit(""), year_of("date").cast("string"), F.col("date").cast("string"))
    )
    return rows.select("*", F.explode(dates).alias("by_date"))


def with_filters(rows: DataFrame, filters: DataFrame) -> DataFrame:
    """Each row (station_code, date, ...) once for every filter of ``filters`` that it passes: at most six."""
    stations = F.array_distinct(F.array(F.lit(""), F.coalesce("station_code", F.lit(""))))
    return with_dates(rows.select("*", F.explode(stations).alias("by_station"))).join(filters, FILTER, "left_semi")


def cached_pages(requests: DataFrame, obs: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """One row per distinct page asked for: station, date, page, total, pages and the page's rows in order.

    Order is newest day first, then station and id.  Rows are counted per
    filter and day first, and those without a date per station.  Only days that
    an asked page reaches into are put in order row by row, one day at a time,
    so no task sorts all rows of a filter.
    A page past the end is left out, except page 1, which is then empty.
    """
    checkpoint_root(obs.sparkSession)
    asked, named = asked_pages(requests).checkpoint(), F.col("by_station") != ""
    # Filters without a station stay few, at most one for each year and day, so rows need no shuffle to meet them.
    everywhere = _answered(asked.where(~named), obs.withColumn("by_station", F.lit("")), size)
    return everywhere.unionByName(_answered(asked.where(named), obs.withColumn("by_station", F.col("station_code")).where(named), size))


def _answered(asked: DataFrame, obs: DataFrame, size: int) -> DataFrame:
    """The pages of ``asked``, where each row of ``obs`` belongs to one ``by_station``."""
    undated = F.coalesce(F.concat(F.lit("undated "), "station_code"), F.lit("undated"))
    parts = obs.select("id", *_SHOWN, "by_station").withColumns(
        {"undated": undated_station(), "part": F.coalesce(F.col("date").cast("string"), undated)}
    )
    rows = with_dates(parts).join(broadcast_if_small(asked.select(*FILTER).distinct()), FILTER, "left_semi")
    by_filter = Window.partitionBy(*FILTER)
    newer = by_filter.orderBy(F.desc_nulls_last("date"), F.asc_nulls_first("undated")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*FILTER, "date", "undated", "part").agg(F.count(F.lit(1)).alias("n")).select(
        *FILTER, "part", "n", F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("before")
    ).checkpoint()
    totals = days.groupBy(*FILTER).agg(F.sum("n").alias("total"))

    wanted = asked.select(*FILTER, F.col("page").cast("long").alias("page")).distinct()
    d, w = days.alias("d"), wanted.alias("w")
    same_filter = (F.col("d.by_station") == F.col("w.by_station")) & (F.col("d.by_date") == F.col("w.by_date"))
    reached = (F.col("before") < F.col("w.page") * size) & (F.col("before") + F.col("n") > (F.col("w.page") - 1) * size)
    touched = broadcast_if_small(d.join(w, same_filter & reached, "left_semi").select(*FILTER, "part", "before"))

    # A day's rows take up to three filters from this join, whose shuffle also serves the order within the day.
    in_day = Window.partitionBy(*FILTER, "part").orderBy(F.asc_nulls_first("station_code"), "id")
    found = parts.drop("undated").join(touched, ["by_station", "part"])
    placed = found.withColumn("position", F.col("before") + F.row_number().over(in_day))
    page = F.floor((F.col("position") - 1) / size) + 1
    filled = (
        placed.withColumn("page", page)
        .join(wanted, [*FILTER, "page"], "left_semi")
        .groupBy(*FILTER, "page")  # at most one page of rows
        .agg(F.array_sort(F.collect_list(F.struct("position", F.struct(*_SHOWN).alias("row")))).alias("found"))
        .select(*FILTER, "page", F.transform("found", lambda x: x["row"]).alias("results"))
    )
    answered = asked.join(totals, FILTER, "left").join(filled, [*FILTER, "page"], "left")
    total = F.coalesce("total", F.lit(0))
    return answered.where((F.col("page") == 1) | F.col("results").isNotNull()).select(
        "station", "date", F.col("page").cast("int").alias("page"), total.alias("total"),
        F.ceil(total / size).cast("long").alias("pages"), F.coalesce("results", F.array()).alias("results"),
    )

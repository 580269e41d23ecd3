"""Yield series: current figures, changes, shares, revisions and a weather regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["country", "crop"]
FIGURE_KEY = ["country", "crop", "year"]


def current_yields(stored: DataFrame) -> DataFrame:
    """The latest stored figure (greatest id, even if NULL) per country, crop and year.

    ``max_by`` is an aggregate with map-side combining, so many copies of one
    figure never meet in one task.  figures = distinct non-NULL figures,
    n_rows = stored rows of the group.
    """
    return stored.groupBy(*FIGURE_KEY).agg(
        F.max_by("k_metric_tons", "id").alias("k_metric_tons"),
        F.count_distinct("k_metric_tons").alias("figures"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(*FIGURE_KEY, "k_metric_tons", "figures", "n_rows")


def _complete(current: DataFrame) -> DataFrame:
    return current.where(F.col("year").isNotNull() & F.col("k_metric_tons").isNotNull())


def yield_change_by_series(current: DataFrame) -> DataFrame:
    """Per series (country, crop), each year's change from the previous year that has a figure."""
    order = Window.partitionBy(*SERIES).orderBy("year")
    rows = _complete(current).select(
        *FIGURE_KEY,
        "k_metric_tons",
        F.lag("year").over(order).alias("prev_year"),
        F.lag("k_metric_tons").over(order).alias("prev_k_metric_tons"),
    )
    change = F.col("k_metric_tons").cast("long") - F.col("prev_k_metric_tons").cast("long")
    return rows.select(
        *FIGURE_KEY,
        "k_metric_tons",
        "prev_year",
        "prev_k_metric_tons",
        change.alias("change"),
        F.when(F.col("prev_k_metric_tons") != 0, 100.0 * change / F.col("prev_k_metric_tons")).alias("change_pct"),
    )


def yield_share_by_crop_year(current: DataFrame) -> DataFrame:
    """Per year and crop: total current yield, its share of the year's total, and contributing countries."""
    totals = _complete(current).groupBy("year", "crop").agg(
        F.sum("k_metric_tons").alias("total"), F.count_distinct("country").alias("countries")
    )
    year_total = F.sum("total").over(Window.partitionBy("year"))
    return totals.select(
        "year",
        "crop",
        "total",
        F.when(year_total != 0, F.col("total") / year_total).alias("share"),
        "countries",
    )


def yield_revisions(parsed: DataFrame) -> DataFrame:
    """Country, crop and year combinations for which the delivered files give two or more figures.

    ``parsed`` holds parsed yield rows with their file_path.  The set of
    figures per combination is the output itself; files are counted distinct.
    """
    used = parsed.where(F.col("year").isNotNull() & F.col("k_metric_tons").isNotNull())
    return (
        used.groupBy(*FIGURE_KEY)
        .agg(
            F.array_sort(F.collect_set("k_metric_tons")).alias("figures"),
            F.count_distinct("file_path").alias("files"),
        )
        .where(F.size("figures") >= 2)
    )


def dedupe_stored_yields(stored: DataFrame) -> DataFrame:
    """Stored yields with exact repeats removed, keeping the smallest id of each set of repeats."""
    return stored.groupBy("year", "crop", "k_metric_tons", "country").agg(F.min("id").alias("id")).select(
        "id", "year", "crop", "k_metric_tons", "country"
    )


def weather_vs_yield(current: DataFrame, yearly_weather: DataFrame) -> DataFrame:
    """Each current yield beside its year's weather summary; NULL years never match.

    The weather side has one row per calendar year, a size bounded by the
    calendar rather than by the data, so it is broadcast.
    """
    weather = yearly_weather.where(F.col("year").isNotNull())
    return current.join(F.broadcast(weather), "year").select(
        "country", "crop", "year", "k_metric_tons", "avg_max_temp", "avg_min_temp", "total_precipitation"
    )


def yield_weather_regression(training: DataFrame, singular_tolerance: float = 1e-12) -> DataFrame:
    """Per crop, least squares of yield on mean maximum temperature and total precipitation.

    Solved from centred sums of squares and cross products, which are plain
    aggregates: one pass for the means, one for the centred moments, then the
    2x2 normal equations in closed form.  A crop with fewer than 3 rows or
    collinear regressors (determinant below ``singular_tolerance`` of its
    scale) gets NULL coefficients.
    """
    rows = training.where(
        F.col("crop").isNotNull()
        & F.col("k_metric_tons").isNotNull()
        & F.col("avg_max_temp").isNotNull()
        & F.col("total_precipitation").isNotNull()
    ).select(
        "crop",
        F.col("k_metric_tons").cast("double").alias("y"),
        F.col("avg_max_temp").alias("x1"),
        F.col("total_precipitation").alias("x2"),
    )
    means = rows.groupBy("crop").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2")
    )
    c = rows.join(means, "crop").select(
        "crop", "n", "my", "m1", "m2",
        (F.col("y") - F.col("my")).alias("dy"),
        (F.col("x1") - F.col("m1")).alias("d1"),
        (F.col("x2") - F.col("m2")).alias("d2"),
    )
    moments = c.groupBy("crop", "n", "my", "m1", "m2").agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"),
        F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"),
        F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    solvable = (F.col("n") >= 3) & (det > F.lit(singular_tolerance) * F.col("s11") * F.col("s22"))
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    fitted = moments.select(
        "crop", "n", "my", "m1", "m2", "s1y", "s2y", "syy",
        F.when(solvable, b1).alias("coef_max_temp"),
        F.when(solvable, b2).alias("coef_precipitation"),
    )
    sse = F.col("syy") - F.col("coef_max_temp") * F.col("s1y") - F.col("coef_precipitation") * F.col("s2y")
    return fitted.select(
        "crop",
        F.col("n").cast("long").alias("n"),
        (F.col("my") - F.col("coef_max_temp") * F.col("m1") - F.col("coef_precipitation") * F.col("m2")).alias("intercept"),
        "coef_max_temp",
        "coef_precipitation",
        F.when(F.col("coef_max_temp").isNotNull() & (F.col("syy") != 0), 1 - sse / F.col("syy")).alias("r2"),
    )


def forecast_yields(current: DataFrame, min_figures: int = 5) -> DataFrame:
    """Per series of at least ``min_figures`` yearly figures, its trend's value one year after the last.

    The trend is a least-squares line.  ``trend_error`` is the mean absolute
    error of such forecasts for past years, each made from earlier figures
    only; ``naive_error`` is that of repeating the figure before.
    """
    series = Window.partitionBy(*SERIES)
    earlier = series.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # Counting years from the series' first one keeps the sums small and exact.
    rows = _complete(current).select(
        *SERIES, "year", (F.col("year") - F.min("year").over(series)).cast("double").alias("x"), F.col("k_metric_tons").cast("double").alias("y")
    )
    tested = rows.select(
        "*",
        F.count("y").over(earlier).alias("known"),
        (F.regr_intercept("y", "x").over(earlier) + F.regr_slope("y", "x").over(earlier) * F.col("x")).alias("predicted"),
        F.lag("y").over(series.orderBy("year")).alias("before"),
    )
    is_test = F.col("known") >= min_figures
    return (
        tested.groupBy(*SERIES)
        .agg(
            F.count("y").alias("figures"),
            (F.max("year") + 1).alias("forecast_year"),
            (F.regr_intercept("y", "x") + F.regr_slope("y", "x") * (F.max("x") + 1)).alias("forecast"),
            F.count_if(is_test).alias("tests"),
            F.avg(F.when(is_test, F.abs(F.col("predicted") - F.col("y")))).alias("trend_error"),
            F.avg(F.when(is_test, F.abs(F.col("before") - F.col("y")))).alias("naive_error"),
        )
        .where(F.col("figures") >= min_figures)
    )


def _clean_name(name: str):
    """A country or crop without one trailing '.txt' and outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(name, r"(?i)\.txt\z", "")), F.lit(""))


def unify_yield_series(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest figure per cleaned country, cleaned lower-case crop and year.

    ``parsed`` holds parsed yield rows with arrived_at, file_path and line_no.
    Delivered figures are later than stored ones; among themselves they go by
    arrival, file path and line, stored ones by id.  ``spellings`` lists the
    crop's texts before cleaning.
    """
    delivery = ["arrived_at", "file_path", "line_no"]
    figures = parsed.select(*FIGURE_KEY, "k_metric_tons", F.lit(True).alias("delivered"), *delivery).unionByName(
        stored.select(*FIGURE_KEY, "k_metric_tons", F.lit(False).alias("delivered"), "id"), allowMissingColumns=True
    )
    return (
        _complete(figures)
        .groupBy(_clean_name("country").alias("country"), F.lower(_clean_name("crop")).alias("crop"), "year")
        .agg(
            F.max_by("k_metric_tons", F.struct("delivered", *delivery, "id")).alias("k_metric_tons"),
            F.count_distinct("k_metric_tons").alias("figures"),
            F.array_sort(F.collect_set(figures["crop"])).alias("spellings"),
        )
    )

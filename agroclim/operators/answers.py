"""What requests were answered from, and how much of it has been corrected since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.functions.calendar import utc_day
from agroclim.operators.page_cache import FILTER, with_filters, with_meant_filter
from agroclim.operators.requests import OBSERVATION_ENDPOINT
from agroclim.operators.sizing import broadcast_if_small


def outdated_answers(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per observation request: station-days it covered then (matches), those corrected since, and those added since.

    ``versions`` are the reading versions of each station-day with the time they
    held.  Requests aren't paired with versions.  Each version instead changes
    two counts when it begins and ends to hold: the station-days known under a
    filter, and those whose reading differs from today's.  A request takes its
    filter's counts as they stood at its time.  Running counts are taken within
    a day, from a total of the days before, so a popular filter is spread over
    as many tasks as it has days.
    """
    asked = with_meant_filter(requests.where(F.col("endpoint") == OBSERVATION_ENDPOINT)).select(
        "request_id", F.col("requested_at").alias("at"), *FILTER
    )
    reading = F.struct(*schemas.MEASURES)
    today = F.max_by(reading, "version").over(Window.partitionBy("station_code", "date"))
    outdated = (~reading.eqNullSafe(today)).cast("long")
    none, since_ever = F.lit(0).cast("long"), F.timestamp_seconds(F.lit(-(10**11)))
    begins = F.struct(F.coalesce("valid_from", since_ever).alias("at"), (F.col("version") == 1).cast("long").alias("known"), F.col("outdated"))
    ends = F.when(F.col("valid_to").isNotNull(), F.struct(F.col("valid_to").alias("at"), none.alias("known"), (-F.col("outdated")).alias("outdated")))
    events = versions.withColumn("outdated", outdated).select("station_code", "date", F.inline(F.array_compact(F.array(begins, ends))))
    passing = with_filters(events, broadcast_if_small(asked.select(*FILTER).distinct()))
    counted = passing.groupBy(*FILTER, "at").agg(F.sum("known").alias("known"), F.sum("outdated").alias("outdated"))

    # Requests without a time are left out here, not only by the join below: both uses of the line then share one computation.
    line = asked.unionByName(counted, allowMissingColumns=True).na.fill(0, ["known", "outdated"]).withColumn("day", utc_day("at")).where(
        "day IS NOT NULL"
    )
    in_filter = Window.partitionBy(*FILTER)
    earlier = in_filter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = line.groupBy(*FILTER, "day").agg(
        F.sum("known").alias("known"), F.sum("outdated").alias("outdated"), F.count("request_id").alias("requests")
    )
    days = per_day.select(
        *FILTER,
        "day",
        "requests",
        F.coalesce(F.sum("known").over(earlier), none).alias("known_before"),
        F.coalesce(F.sum("outdated").over(earlier), none).alias("outdated_before"),
        F.sum("known").over(in_filter).alias("known_today"),
    ).where("requests > 0")
    # At the same moment, a delivery counts before a request.
    so_far = Window.partitionBy(*FILTER, "day").orderBy("at", F.col("request_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    counts = line.select("*", F.sum("known").over(so_far).alias("known_then"), F.sum("outdated").over(so_far).alias("outdated_then"))
    matches = F.col("known_before") + F.col("known_then")
    return counts.where("request_id IS NOT NULL").join(days.drop("requests"), [*FILTER, "day"]).select(
        "request_id",
        matches.alias("matches"),
        (F.col("outdated_before") + F.col("outdated_then")).alias("outdated"),
        (F.col("known_today") - matches).alias("added_since"),
    )

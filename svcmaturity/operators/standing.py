"""Where services stand now: by organisational unit, across feeds, and against the delivery before.

Input is a feed's KPI rows with ``service1_id``.  A service's standing is the mean of its
adoption totals, over all geographies, in its newest month that has any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import TOTAL, FeedSpec
from ..functions.periods import month_start
from ..functions.scoring import certification_level
from ..functions.text import normalize_key
from .portfolio import LEVEL_COLUMNS, exact_mean


def service_standings(scored: DataFrame, service_id: Column) -> DataFrame:
    """``service_id, month, avg`` of every service with an adoption total.

    Months are averaged before the newest is chosen, so a catch-all service ships one row for each task and month."""
    rows = scored.where(F.col(TOTAL).isNotNull())
    monthly = rows.groupBy(service_id.alias("service_id"), month_start(F.col("fecha")).alias("month")).agg(exact_mean(F.col(TOTAL)).alias("avg"))
    newest = monthly.groupBy("service_id").agg(F.max(F.struct("month", "avg")).alias("_n"))
    return newest.select("service_id", "_n.month", "_n.avg")


def org_unit_standing(scored: DataFrame, services: DataFrame, spec: FeedSpec) -> DataFrame:
    """Services at each level per second-level unit, per first-level unit and for the whole feed.

    ``grain`` tells a subtotal, whose finer units are NULL, from the services without a unit, whose unit is NULL too."""
    units = services.select(F.col("servicio_n1_id").alias("service_id"), F.col("nombre_uol1").alias("uol1"), F.col("nombre_uol2").alias("uol2"))
    standings = service_standings(scored, F.col("service1_id")).join(units, "service_id")
    placed = standings.withColumn("level", certification_level(F.col("avg")))
    grouped = placed.groupingSets([["uol1", "uol2"], ["uol1"], []], "uol1", "uol2").agg(
        F.grouping("uol1").alias("_all"),
        F.grouping("uol2").alias("_unit"),
        *[F.count_if(F.col("level") == level).alias(name) for name, level in LEVEL_COLUMNS],
        F.count(F.lit(1)).alias("n_services"),
        F.avg("avg").alias("avg_total"),
    )
    grain = F.when(F.col("_all") == 1, "feed").when(F.col("_unit") == 1, "uol1").otherwise("uol2")
    # A feed without standings has no rows; the total over everything would give one.
    return grouped.where("n_services > 0").select(
        F.lit(spec.name).alias("feed"), grain.alias("grain"), "uol1", "uol2", *[name for name, _ in LEVEL_COLUMNS], "n_services", "avg_total"
    )


def shared_service_id(service_id: Column) -> Column:
    """A service id as both feeds can write it: text, and without leading zeros when it is a number."""
    text = service_id.cast("string")
    return F.when(text.rlike("^[0-9]+$"), F.regexp_replace(text, "^0+(?=[0-9])", "")).otherwise(text)


def cross_feed_standing(practitioner: tuple[DataFrame, DataFrame], integration: tuple[DataFrame, DataFrame]) -> DataFrame:
    """One row per service with a standing in either feed; each argument is a feed's KPI rows and its service dimension."""
    sides = []
    names = None
    for prefix, (scored, services) in (("prac", practitioner), ("ci", integration)):
        found = service_standings(scored, shared_service_id(F.col("service1_id")))
        level = certification_level(F.col("avg")).alias(f"{prefix}_level")
        sides.append(found.select("service_id", F.col("month").alias(f"{prefix}_month"), F.col("avg").alias(f"{prefix}_avg"), level))
        named = services.select(shared_service_id(F.col("servicio_n1_id")).alias("service_id"), F.col("nombre_servicio").alias("service_name"))
        names = named if names is None else names.union(named)
    names = names.groupBy("service_id").agg(F.max("service_name").alias("service_name"))
    joined = sides[0].join(sides[1], "service_id", "full").join(names, "service_id", "left")
    return joined.select("service_id", "service_name", *sides[0].columns[1:], *sides[1].columns[1:])


def score_restatements(current: DataFrame, previous: DataFrame | None, spec: FeedSpec) -> DataFrame:
    """Per geography, service and month: mean adoption total and level in both deliveries' KPI rows, and which of them has rows.

    Both deliveries are aggregated together, so no join is needed."""
    rows = current.withColumn("_new", F.lit(True))
    if previous is not None:
        rows = rows.union(previous.withColumn("_new", F.lit(False)))
    keys = [
        normalize_key(F.col("geografia")).alias("geografia"),
        F.col("service1_id").cast("string").alias("service1_id"),
        month_start(F.col("fecha")).alias("month"),
    ]
    total = {side: F.when(F.col("_new") == new, F.col(TOTAL)) for side, new in (("previous", False), ("current", True))}
    both = rows.groupBy(*keys).agg(
        F.max("_new").alias("_in_current"), F.min("_new").alias("_only_current"), *[exact_mean(c).alias(f"{side}_total") for side, c in total.items()]
    )
    status = F.when(F.col("_only_current"), "added").when(~F.col("_in_current"), "removed").otherwise("kept")
    return both.select(
        F.lit(spec.name).alias("feed"),
        "geografia",
        "service1_id",
        "month",
        status.alias("status"),
        "previous_total",
        "current_total",
        certification_level(F.col("previous_total")).alias("previous_level"),
        certification_level(F.col("current_total")).alias("current_level"),
    )

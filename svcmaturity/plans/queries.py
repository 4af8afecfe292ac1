"""Named jobs over a folder of landing tables.

Each function takes a session and the folder that holds ``deliveries``,
``prac_raw`` and ``ci_raw`` and returns a DataFrame.  Jobs that report on
scores read the feed's published tables; when nothing is published yet for
the folder's current delivery, the feed's full refresh runs first, exactly as
a report reads the KPI view the last load published.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import CONTINUOUS_INTEGRATION, FEEDS, PRACTITIONER, TOTAL, FeedSpec
from ..operators import audit as audit_ops
from ..operators import cleaning, monitoring, portfolio, standing
from ..session import new_run_id, store_root
from ..sources.store import TableStore
from ..sources.tables import read_deliveries, read_feed_rows, table_path
from ..streaming.arrival import read_deliveries_stream, refresh_on_arrival
from . import feed_job as fj

COMPARISON_MONTH = dt.date(2025, 6, 1)
FILTER_GEOGRAPHY = "ANDES NORTE"
FILTER_SERVICE = "todos"
FILTER_DATE = dt.date(2025, 6, 1)


# ---------------------------------------------------------------- plumbing


# Publications made or found by this process, by (store, folder, feed).
_PUBLISHED: dict[tuple[str, str, str], fj.Publication] = {}


def _at_once(spark: SparkSession, calls: Sequence[Callable]) -> list:
    """The results of independent calls, which run at the same time: cores that one feed's last tasks leave idle work for the other."""
    store_root(spark)  # set once, before the calls ask for it
    with ThreadPoolExecutor(max(len(calls), 1)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]
        return [call.result() for call in started]


def _current_deliveries(spark: SparkSession, tables_dir: str) -> dict[str, tuple]:
    """Each feed's current delivery ``(delivery_id, arrived_at)``, in one small job over the listing."""
    rows = audit_ops.current_deliveries(read_deliveries(spark, tables_dir)).collect()
    return {r["feed"]: (r["delivery_id"], r["arrived_at"]) for r in rows}


def _state(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> str:
    """Tells apart what the feed's raw files were at different times, from their names, sizes and times alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(tables_dir, spec.raw_table))
    return str(files.agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()[0])


def publication(spark: SparkSession, tables_dir: str, spec: FeedSpec, current: dict | None = None) -> fj.Publication | None:
    """The feed's published load of this folder's current delivery, running the
    full refresh when none is published yet or when the raw files have changed;
    None when no delivery is accepted."""
    current = _current_deliveries(spark, tables_dir) if current is None else current
    delivery = current.get(spec.name)
    if delivery is None:
        return None
    state = _state(spark, tables_dir, spec)
    fits = lambda pub: pub is not None and (pub.version.delivery_id, pub.version.state) == (delivery[0], state)
    key = (store_root(spark), tables_dir, spec.name)
    pub = _PUBLISHED.get(key)
    if not fits(pub):
        pub = fj.current_publication(spark, spec, source=tables_dir)
    if not fits(pub):
        pub = _refreshed(spark, tables_dir, spec, delivery, state)
    else:
        pub.kpis.createOrReplaceTempView(spec.kpi_view)
    _PUBLISHED[key] = pub
    return pub


def _refreshed(spark: SparkSession, tables_dir: str, spec: FeedSpec, delivery: tuple | None = None, state: str | None = None) -> fj.Publication:
    """Run the feed's whole job over the folder's current delivery and publish it."""
    deliveries, rows = read_deliveries(spark, tables_dir), read_feed_rows(spark, tables_dir, spec)
    state = state or _state(spark, tables_dir, spec)
    return fj.full_refresh(spark, spec, deliveries, rows, source=tables_dir, delivery=delivery, state=state)


def _unpublished(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> fj.FeedJob:
    """Stands for a feed without an accepted delivery: every table is empty and has its usual columns."""
    rows = read_feed_rows(spark, tables_dir, spec).where("false")
    return fj.FeedJob(spark, spec, read_deliveries(spark, tables_dir), rows, delivery=(-1, None))


def _new_load(spark: SparkSession, tables_dir: str, spec: FeedSpec, delivery: tuple | None, **options) -> fj.FeedJob:
    """A load of the current delivery that is written stage by stage, as far as it is asked for, and not published."""
    if delivery is None:
        return _unpublished(spark, tables_dir, spec)
    version = TableStore(store_root(spark)).version_path(spec.name, new_run_id())
    return fj.FeedJob(spark, spec, read_deliveries(spark, tables_dir), read_feed_rows(spark, tables_dir, spec), delivery, version, **options)


def _required(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> fj.Publication | fj.FeedJob:
    return publication(spark, tables_dir, spec) or _unpublished(spark, tables_dir, spec)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _kpi_schema(spec: FeedSpec) -> str:
    cols = ["fecha date", "geografia string", "service1_name string"]
    for k in spec.kpis:
        cols.append(f"{k.name} {'double' if k.kind == 'ratio' else 'int'}")
    cols.append(f"{TOTAL} double")
    return ", ".join(cols)


def feed_kpis(spark: SparkSession, tables_dir: str, spec: FeedSpec, current: dict | None = None) -> DataFrame:
    """The feed's published KPI rows (empty when no delivery is accepted)."""
    pub = publication(spark, tables_dir, spec, current)
    if pub is None:
        return _empty(spark, _kpi_schema(spec))
    return pub.kpis


def _all_kpis(spark: SparkSession, tables_dir: str) -> list[tuple[FeedSpec, DataFrame]]:
    """Every feed with its published KPI rows, resolving the current deliveries once."""
    current = _current_deliveries(spark, tables_dir)
    found = _at_once(spark, [partial(feed_kpis, spark, tables_dir, spec, current) for spec in FEEDS])
    return list(zip(FEEDS, found, strict=True))


def _per_feed(spark: SparkSession, tables_dir: str, build, load=publication) -> DataFrame:
    """Union of ``build(spec, load)`` over the feeds that have an accepted delivery; no rows when none has."""
    current = _current_deliveries(spark, tables_dir)
    frames = [build(spec, load(spark, tables_dir, spec, current)) for spec in FEEDS if spec.name in current]
    return _union(frames or [build(FEEDS[0], _unpublished(spark, tables_dir, FEEDS[0])).where("false")])


def _per_new_load(spark: SparkSession, tables_dir: str, build) -> DataFrame:
    """As :func:`_per_feed`, over new loads that run only the stages ``build`` asks for."""
    return _per_feed(spark, tables_dir, build, lambda s, folder, spec, current: _new_load(s, folder, spec, current[spec.name]))


# ------------------------------------------------------- landing and cleaning


def header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every delivered file against its feed's header contract and suffix rule."""
    return audit_ops.header_audit(read_deliveries(spark, tables_dir))


def delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with its audit result, row count and whether it is current."""
    rows = [(spec, read_feed_rows(spark, tables_dir, spec)) for spec in FEEDS]
    return audit_ops.delivery_history(read_deliveries(spark, tables_dir), rows)


def current_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's current delivery, landed as its bronze snapshot, with its row count."""

    def build(spec, load):
        delivery_id, arrived_at = load.delivery
        return load.bronze.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(spec.name).alias("feed"),
            F.lit(delivery_id).cast("bigint").alias("delivery_id"),
            F.lit(arrived_at).cast("timestamp").alias("arrived_at"),
            "n_rows",
        )

    return _per_new_load(spark, tables_dir, build)


def _clean(spark, tables_dir, spec) -> DataFrame:
    return _table(spark, tables_dir, spec, fj.SILVER).select(*spec.clean_columns)


def prac_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver rows of the current practitioner delivery."""
    return _clean(spark, tables_dir, PRACTITIONER)


def ci_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver rows of the current continuous-integration delivery."""
    return _clean(spark, tables_dir, CONTINUOUS_INTEGRATION)


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw month label of both feeds (all deliveries) with its label and date."""
    return _union([cleaning.period_labels(read_feed_rows(spark, tables_dir, s), s) for s in FEEDS])


def measure_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable raw measure values of each feed's current delivery."""
    return _per_feed(spark, tables_dir, lambda spec, pub: cleaning.measure_parse_failures(pub.table(fj.BRONZE), spec))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows set aside from the star, per feed and first failing reason."""

    def build(spec, load):
        counted = load.quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
        return counted.select(F.lit(spec.name).alias("feed"), "reason", "n_rows")

    return _per_new_load(spark, tables_dir, build)


# ------------------------------------------------------------ full refresh


def _full_refresh(spark, tables_dir, spec) -> DataFrame:
    return _refreshed(spark, tables_dir, spec).kpis


def prac_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole practitioner job and return the published KPI rows."""
    return _full_refresh(spark, tables_dir, PRACTITIONER)


def ci_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole continuous-integration job and return the published KPI rows."""
    return _full_refresh(spark, tables_dir, CONTINUOUS_INTEGRATION)


# ------------------------------------------------------------- star schema


def _table(spark, tables_dir, spec, name) -> DataFrame:
    """One table of a new load, which runs the stages up to this one on every call and publishes nothing."""
    return _new_load(spark, tables_dir, spec, _current_deliveries(spark, tables_dir).get(spec.name)).table(name)


def prac_time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, PRACTITIONER, fj.DIM_TIME)


def prac_geography_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, PRACTITIONER, fj.DIM_GEO)


def prac_service_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, PRACTITIONER, fj.DIM_SERVICE)


def prac_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, PRACTITIONER, fj.FACT)


def ci_time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, CONTINUOUS_INTEGRATION, fj.DIM_TIME)


def ci_geography_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, CONTINUOUS_INTEGRATION, fj.DIM_GEO)


def ci_service_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, CONTINUOUS_INTEGRATION, fj.DIM_SERVICE)


def ci_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, CONTINUOUS_INTEGRATION, fj.FACT)


def star_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint and length violations of both feeds' stars, as audited before publication."""
    return _per_new_load(spark, tables_dir, lambda spec, load: load.star_audit)


def prac_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _required(spark, tables_dir, PRACTITIONER).star_rows()


def ci_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _required(spark, tables_dir, CONTINUOUS_INTEGRATION).star_rows()


# -------------------------------------------------------------------- KPIs


def prac_security_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practitioner security score of every star row with its density inputs."""
    scores = _required(spark, tables_dir, PRACTITIONER).security_scores()
    return scores.select(
        "fecha", "geografia", "service1_id", "service1_name", "density", "previous_density", "change", "seguridad_pct"
    )


def _published_kpis(spark, tables_dir, spec) -> DataFrame:
    """Score the current delivery anew and publish it."""
    delivery = _current_deliveries(spark, tables_dir).get(spec.name)
    if delivery is None:
        return _unpublished(spark, tables_dir, spec).kpis
    return _refreshed(spark, tables_dir, spec, delivery).kpis


def prac_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published_kpis(spark, tables_dir, PRACTITIONER)


def ci_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published_kpis(spark, tables_dir, CONTINUOUS_INTEGRATION)


def kpi_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows of both feeds with their certification level: what every report reads."""
    return portfolio.kpi_levels(_all_kpis(spark, tables_dir))


# --------------------------------------------------------------- portfolio


def certification_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.certification_summary(kpi_levels(spark, tables_dir))


def certification_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.certification_by_geography(kpi_levels(spark, tables_dir))


def portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.portfolio_summary(kpi_levels(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.filter_options(kpi_levels(spark, tables_dir))


def geography_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.geography_list(kpi_levels(spark, tables_dir))


def service_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.service_list(kpi_levels(spark, tables_dir))


def certification_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.certification_shares(certification_summary(spark, tables_dir))


def geography_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.geography_shares(certification_by_geography(spark, tables_dir))


def kpi_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows of one geography on one date, every service."""
    return portfolio.kpi_filter(kpi_levels(spark, tables_dir), FILTER_GEOGRAPHY, FILTER_SERVICE, FILTER_DATE)


def kpi_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page (10 rows) of each feed's KPI listing with its total row count."""
    return _union([portfolio.kpi_page(k, spec) for spec, k in _all_kpis(spark, tables_dir)])


# --------------------------------------------------------------- drill-down


# --------------------------------------------------------------- monitoring


def geography_monthly_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.geography_monthly_levels(kpi_levels(spark, tables_dir))


def portfolio_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.portfolio_monthly_trend(kpi_levels(spark, tables_dir))


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.level_transitions(kpi_levels(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.series_gaps(kpi_levels(spark, tables_dir))


def kpi_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([monitoring.kpi_null_profile(k, s) for s, k in _all_kpis(spark, tables_dir)])


def security_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.security_score_distribution(feed_kpis(spark, tables_dir, PRACTITIONER))


def kpi_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each KPI row's adoption total split into the points of its components."""
    return _union([monitoring.kpi_contributions(k, s) for s, k in _all_kpis(spark, tables_dir)])


def adoption_quantiles_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.adoption_quantiles(kpi_levels(spark, tables_dir))


def distinct_services_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct services per feed and month, estimated from the fact rows and their dates."""

    def build(spec, pub):
        dates = pub.table(fj.DIM_TIME).select("tiempo_id", "fecha")
        return pub.table(fj.FACT).join(dates, "tiempo_id").select(
            F.lit(spec.name).alias("feed"), "fecha", F.col("servicio_n1_id").cast("string").alias("service1_id")
        )

    return monitoring.distinct_services(_per_feed(spark, tables_dir, build))


# ------------------------------------------------------------ data quality


def score_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feed's current delivery does to the scores of its previous accepted one; nothing is published."""
    deliveries = read_deliveries(spark, tables_dir)
    current = _current_deliveries(spark, tables_dir)
    scored = lambda spec, delivery: _new_load(spark, tables_dir, spec, delivery, written=fj.SHARED_BY_SCORING).scored
    previous = {spec: audit_ops.previous_delivery_of(deliveries, spec) for spec in FEEDS if spec.name in current}
    loads = [(spec, delivery) for spec in previous for delivery in (current[spec.name], previous[spec]) if delivery is not None]
    rows = dict(zip(loads, _at_once(spark, [partial(scored, *load) for load in loads]), strict=True))
    compared = [standing.score_restatements(rows[spec, current[spec.name]], rows.get((spec, older)), spec) for spec, older in previous.items()]
    return _union(compared or [standing.score_restatements(_unpublished(spark, tables_dir, FEEDS[0]).scored, None, FEEDS[0]).where("false")])


# ---------------------------------------------------------------- standings


def _standings(spark: SparkSession, tables_dir: str) -> dict[FeedSpec, tuple[DataFrame, DataFrame]]:
    """Each feed's KPI rows with service ids, and its service dimension."""
    loads = {spec: _required(spark, tables_dir, spec) for spec in FEEDS}
    return {spec: (load.scored, load.table(fj.DIM_SERVICE)) for spec, load in loads.items()}


def org_unit_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services at each certification level per organisational unit, with subtotals up to the feed."""
    return _union([standing.org_unit_standing(rows, services, spec) for spec, (rows, services) in _standings(spark, tables_dir).items()])


def cross_feed_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's latest standing in both feeds, side by side."""
    found = _standings(spark, tables_dir)
    return standing.cross_feed_standing(found[PRACTITIONER], found[CONTINUOUS_INTEGRATION])


# ---------------------------------------------------------------- streaming


def _refresh_on_arrival(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    store = TableStore(store_root(spark))
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    checkpoint = f"{store.feed_root(spec.name)}/_stream_checkpoints/{key}"
    # A stream reads each file once, but the listing may be replaced by a longer one under the same name.
    # So the deliveries not seen before are added, as a new file, to a folder that the stream watches.
    inbox = f"{store.feed_root(spec.name)}/_inbox/{key}"
    listed = read_deliveries(spark, tables_dir)
    listed.limit(0).write.mode("append").parquet(inbox)
    listed.join(spark.read.parquet(inbox).select("delivery_id"), "delivery_id", "left_anti").write.mode("append").parquet(inbox)
    stream = read_deliveries_stream(spark, inbox)
    state = _state(spark, tables_dir, spec)
    rows = lambda: read_feed_rows(spark, tables_dir, spec)
    refresh_on_arrival(spark, stream, rows, spec, tables_dir, checkpoint, store, state=state).awaitTermination()
    pub = fj.current_publication(spark, spec, source=tables_dir, store=store)
    if pub is None:
        return _empty(spark, _kpi_schema(spec))
    # No delivery is new, but the rows of those that have been processed were replaced.
    return pub.kpis if pub.version.state == state else _refreshed(spark, tables_dir, spec, state=state).kpis


def prac_refresh_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries listing and refresh the practitioner scores on each newer accepted file."""
    return _refresh_on_arrival(spark, tables_dir, PRACTITIONER)


def ci_refresh_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries listing and refresh the continuous-integration scores on each newer accepted file."""
    return _refresh_on_arrival(spark, tables_dir, CONTINUOUS_INTEGRATION)

"""One feed's job from the landing tables to the published KPI view.

    header audit -> current delivery -> bronze snapshot -> silver rows
    -> quarantine of rows that cannot enter the star -> dimensions -> fact
    -> star audit -> KPI table -> KPI view

:class:`FeedJob` has one property for each stage.  Asking for a stage runs the
stages before it that it needs, and no others.  A job with a version folder writes
every stage that it runs there; :func:`full_refresh` runs all of them and
publishes the result last.

Only the current delivery's rows are read: its id is resolved from the small
deliveries listing first, so the filter reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FeedSpec
from ..operators import audit as audit_ops
from ..operators import cleaning, kpis, star
from ..session import KEEP_CONF, KEEP_SECONDS_CONF, checkpoint_dir, new_run_id, store_root
from ..sources.store import TableStore, Version

# Table names inside a version folder.
AUDIT = "header_audit"
BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
DIM_TIME = "dim_tiempo"
DIM_GEO = "dim_geografia"
DIM_SERVICE = "dim_servicio_n1"
FACT = "fact"
STAR_AUDIT = "star_audit"
KPIS = "kpis"

# The tables that scoring reads more than once.
SHARED_BY_SCORING = (SILVER, DIM_TIME, DIM_GEO, DIM_SERVICE)

# Star audit rules that stop a load; the others are reported as warnings
# (long names are stored whole, repeated grain is scored row by row).
BLOCKING_RULES = ("not_null", "primary_key", "foreign_key")

PUBLISHED = "published"


class NoAcceptedDelivery(RuntimeError):
    """The feed has no delivery that passed the header audit."""


class StarAuditFailed(RuntimeError):
    """The new star breaks a key or NOT NULL rule; nothing was published."""


# The property of FeedJob that computes each table.
_STAGES = {
    AUDIT: "audit",
    BRONZE: "bronze",
    SILVER: "clean",
    QUARANTINE: "quarantine",
    DIM_TIME: "dim_time",
    DIM_GEO: "dim_geo",
    DIM_SERVICE: "dim_service",
    FACT: "fact",
    STAR_AUDIT: "star_audit",
    KPIS: "scored",
}


@dataclass
class FeedJob:
    """Stages of one feed over a deliveries listing and the feed's rows.

    With a ``version_path`` each stage named in ``written`` is written there once,
    when it is first needed, and read back; the others stay lazy.  Without one all
    stages stay lazy, and only the dimensions, which several later stages join, are
    checkpointed.
    """

    spark: SparkSession
    spec: FeedSpec
    deliveries: DataFrame
    rows: DataFrame
    delivery: tuple | None = None
    version_path: str | None = None
    written: tuple[str, ...] = tuple(_STAGES)

    def __post_init__(self):
        if self.delivery is None:
            self.delivery = audit_ops.current_delivery_of(self.deliveries, self.spec)

    @property
    def delivery_id(self):
        return None if self.delivery is None else self.delivery[0]

    def table(self, name: str) -> DataFrame:
        """The table of one stage."""
        return getattr(self, _STAGES[name])

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        if self.version_path is None or name not in self.written:
            return df
        path = f"{self.version_path}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _dimension(self, df: DataFrame, name: str) -> DataFrame:
        if self.version_path is None:
            checkpoint_dir(self.spark)
            return df.checkpoint(eager=True)
        return self._kept(df, name)

    @cached_property
    def audit(self) -> DataFrame:
        return self._kept(audit_ops.header_audit(self.deliveries.where(F.col("feed") == self.spec.name), [self.spec]), AUDIT)

    @cached_property
    def bronze(self) -> DataFrame:
        """The chosen delivery's rows, repeated lines included, spread over the
        cores when the scan yields fewer partitions (see :func:`spread`)."""
        if self.delivery is None:
            raise NoAcceptedDelivery(f"no accepted {self.spec.name} delivery")
        return self._kept(spread(self.spark, self.rows.where(F.col("delivery_id") == F.lit(self.delivery_id))), BRONZE)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean rows with their date and quarantine reason, which every later stage needs, so months are parsed once."""
        return self._kept(cleaning.flag_rows(cleaning.clean_rows(self.bronze, self.spec)), SILVER)

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_rows(self.clean)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._kept(cleaning.quarantined_rows(self.clean), QUARANTINE)

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._dimension(star.time_dimension(self.valid), DIM_TIME)

    @cached_property
    def dim_geo(self) -> DataFrame:
        return self._dimension(star.geography_dimension(self.valid), DIM_GEO)

    @cached_property
    def dim_service(self) -> DataFrame:
        return self._dimension(star.service_dimension(self.valid, self.spec), DIM_SERVICE)

    @cached_property
    def fact(self) -> DataFrame:
        return self._kept(star.fact_table(self.valid, self.dim_time, self.dim_geo, self.spec), FACT)

    @cached_property
    def star_audit(self) -> DataFrame:
        return self._kept(star.star_audit(self.dim_time, self.dim_geo, self.dim_service, self.fact, self.spec), STAR_AUDIT)

    def star_rows(self) -> DataFrame:
        return star.star_join(self.fact, self.dim_time, self.dim_geo, self.dim_service, self.spec)

    @cached_property
    def scored(self) -> DataFrame:
        """The KPI rows with their service's id."""
        return self._kept(kpis.score_rows(self.star_rows(), self.spec), KPIS)

    @property
    def kpis(self) -> DataFrame:
        return self.scored.drop("service1_id")

    def security_scores(self) -> DataFrame:
        return kpis.security_scores(self.star_rows(), self.spec)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    A delivery may arrive as one unsplittable file; landing it as evenly sized
    files lets every later stage use all cores.  Large deliveries already scan
    in many partitions and are written as they are, without a shuffle."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class Publication:
    """The tables of one published load, read back from its version folder."""

    spark: SparkSession
    spec: FeedSpec
    version: Version

    def table(self, name: str) -> DataFrame:
        return self.version.read(self.spark, name)

    @property
    def scored(self) -> DataFrame:
        """The KPI rows with their service's id."""
        return self.table(KPIS)

    @property
    def kpis(self) -> DataFrame:
        return self.scored.drop("service1_id")

    @property
    def valid(self) -> DataFrame:
        silver = self.table(SILVER)
        # Loads published by earlier versions of this package have no dates in their silver rows.
        return cleaning.valid_rows(silver if "reason" in silver.columns else cleaning.flag_rows(silver))

    def star_rows(self) -> DataFrame:
        return star.star_join(
            self.table(FACT),
            self.table(DIM_TIME),
            self.table(DIM_GEO),
            self.table(DIM_SERVICE),
            self.spec,
        )

    def security_scores(self) -> DataFrame:
        return kpis.security_scores(self.star_rows(), self.spec)


def full_refresh(
    spark: SparkSession,
    spec: FeedSpec,
    deliveries: DataFrame,
    rows: DataFrame,
    source: str,
    store: TableStore | None = None,
    run_id: str | None = None,
    delivery: tuple | None = None,
    state: str | None = None,
) -> Publication:
    """Run the feed's whole job and publish it; returns the new publication.

    ``source`` names where the rows come from; ``state`` may tell apart what was
    there at different times (see :func:`current_publication`).

    Every table is written into a new version folder; the star is audited
    before anything is published, and the manifest row that makes the load
    current is written last, so a failure at any step leaves the previously
    published star, KPI table and view as they were.
    """
    store = store or TableStore(store_root(spark))
    run_id = run_id or new_run_id()
    job = FeedJob(spark, spec, deliveries, rows, delivery=delivery, version_path=store.version_path(spec.name, run_id))
    for name in (AUDIT, BRONZE, SILVER, QUARANTINE):
        job.table(name)
    failed = job.star_audit.where(F.col("rule").isin(*BLOCKING_RULES) & (F.col("violations") > 0)).collect()
    if failed:
        raise StarAuditFailed(", ".join(f"{r['table']}.{r['rule']}={r['violations']}" for r in failed))
    job.table(KPIS)
    version = store.publish(spark, PUBLISHED, spec.name, run_id, source, job.delivery_id, job.delivery[1], state)
    publication = Publication(spark, spec, version)
    publication.kpis.createOrReplaceTempView(spec.kpi_view)
    keep = spark.conf.get(KEEP_CONF, None)
    if keep is not None:
        store.expire(spark, spec.name, int(keep), float(spark.conf.get(KEEP_SECONDS_CONF, "3600")))
    return publication


def current_publication(
    spark: SparkSession, spec: FeedSpec, source: str | None = None, store: TableStore | None = None
) -> Publication | None:
    """The feed's currently published load (optionally of one source), or None.

    Its ``version.state`` says which state of the source it was made from.
    """
    store = store or TableStore(store_root(spark))
    version = store.current(spark, PUBLISHED, spec.name, source)
    return None if version is None else Publication(spark, spec, version)

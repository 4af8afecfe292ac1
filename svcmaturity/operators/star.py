"""Star schema: time, geography and service dimensions and the fact table.

Dimensions are built by aggregations with map-side partial results, so a
catch-all service that reports a large share of all rows collapses to one row
per task before any shuffle.  The fact needs only the two small dimensions
(date and geography); the service key is the row's own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import FeedSpec
from ..functions.numbers import to_float32
from ..functions.text import char_length, normalize_key

NAME_MAX_LENGTH = 200


def time_dimension(valid: DataFrame) -> DataFrame:
    """One row per distinct date of the valid rows, numbered from 1 in date order.

    The numbering window runs over the distinct dates only (bounded by the
    calendar), never over the rows."""
    dates = valid.select("fecha").distinct()
    return dates.select(
        F.row_number().over(Window.orderBy("fecha")).cast("int").alias("tiempo_id"),
        "fecha",
        F.dayofmonth("fecha").cast("int").alias("dia"),
        F.month("fecha").cast("int").alias("mes"),
        F.year("fecha").cast("int").alias("anio"),
    )


def geography_dimension(valid: DataFrame) -> DataFrame:
    """One row per upper-cased geography, labelled with its smallest spelling in
    binary order and numbered from 1 by that label.  'Peru' and 'PERU' share a
    row; 'PERÚ' and 'PERU' do not."""
    # Spark would sort all rows for a smallest text; it collects the few spellings of a name by hashing.
    spellings = F.collect_set("geografia")
    names = valid.groupBy(normalize_key(F.col("geografia")).alias("_key")).agg(F.array_min(spellings).alias("nombre_geografia"))
    return names.select(
        F.row_number().over(Window.orderBy("nombre_geografia")).cast("int").alias("geografia_id"),
        "nombre_geografia",
    )


def service_dimension(valid: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per service id with the name and org units of its newest row.

    Newest is the greatest ``(fecha, service1_name, uol1_name, uol2_name)``,
    NULL lowest and text in binary order, so a renamed service carries its
    newest name for its whole history."""
    labels = ["service1_name", "uol1_name", "uol2_name"]
    # The newest date of each set of labels comes from hashing; only these few rows are sorted for the greatest struct.
    dated = valid.groupBy("service1_id", *labels).agg(F.max("fecha").alias("fecha"))
    return (
        dated.groupBy("service1_id")
        .agg(F.max(F.struct("fecha", *labels)).alias("_n"))
        .select(
            F.col("service1_id").alias("servicio_n1_id"),
            F.col("_n.service1_name").alias("nombre_servicio"),
            F.col("_n.uol1_name").alias("nombre_uol1"),
            F.col("_n.uol2_name").alias("nombre_uol2"),
        )
    )


def fact_table(valid: DataFrame, dim_time: DataFrame, dim_geo: DataFrame, spec: FeedSpec, with_id: bool = True) -> DataFrame:
    """Every valid row with its three dimension ids and the feed's measures.

    Repeated rows and repeated (date, geography, service) keys stay separate.
    The geography joins on the upper-cased name; the dimension has one row per
    key, so spelling variants never double a row.  Spark broadcasts a dimension that
    its size limit allows and splits skewed keys of larger ones."""
    geo_keys = dim_geo.select(normalize_key(F.col("nombre_geografia")).alias("_geo_key"), "geografia_id")
    rows = valid.withColumn("_geo_key", normalize_key(F.col("geografia")))
    joined = rows.join(dim_time.select("fecha", "tiempo_id"), "fecha").join(geo_keys, "_geo_key")
    measures = [
        (to_float32(F.col(m)) if m in spec.float_measures else F.col(m)).alias(m) for m in spec.measures
    ]
    cols = [
        F.col("tiempo_id"),
        F.col("geografia_id"),
        F.col("service1_id").alias("servicio_n1_id"),
        *measures,
    ]
    if with_id:
        cols.insert(0, F.monotonically_increasing_id().alias("fact_id"))
    return joined.select(*cols)


def star_join(fact: DataFrame, dim_time: DataFrame, dim_geo: DataFrame, dim_service: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each fact row with its date parts, geography label, service id and name,
    and measures.  Dimensions that passed the broadcast size check arrive
    marked for broadcast; a service dimension beyond the bound is joined by a
    shuffle, where adaptive execution splits the partition of a hot service id."""
    t = dim_time.select("tiempo_id", "fecha", "mes", "anio")
    g = dim_geo.select("geografia_id", F.col("nombre_geografia").alias("geografia"))
    s = dim_service.select("servicio_n1_id", F.col("nombre_servicio").alias("service1_name"))
    joined = fact.join(t, "tiempo_id").join(g, "geografia_id").join(s, "servicio_n1_id")
    return joined.select(
        "fecha",
        "mes",
        "anio",
        "geografia",
        F.col("servicio_n1_id").alias("service1_id"),
        "service1_name",
        *spec.measures,
    )


def star_audit(dim_time: DataFrame, dim_geo: DataFrame, dim_service: DataFrame, fact: DataFrame, spec: FeedSpec) -> DataFrame:
    """Constraint and length violations of one feed's star:
    ``feed, table, rule, violations``, zero counts included.

    Single-pass counts for NULL and length rules and one aggregation on the key for
    primary keys.  The fact is read once: its rows are counted by key, and the counted
    keys are joined to the dimensions for foreign keys."""

    def dup_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
        )

    def counts(df: DataFrame, table: str, rules: list[tuple[str, object]], rows=F.lit(1)) -> DataFrame:
        agg = df.agg(*[F.coalesce(F.sum(F.when(cond, rows)), F.lit(0)).alias(rule) for rule, cond in rules])
        entries = ", ".join(f"'{rule}', `{rule}`" for rule, _ in rules)
        return agg.selectExpr(f"'{table}' AS table", f"stack({len(rules)}, {entries}) AS (rule, violations)")

    def too_long(*cols: str):
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.coalesce(char_length(F.col(c)) > NAME_MAX_LENGTH, F.lit(False))
        return cond

    parts = [
        counts(dim_time, "dim_tiempo", [("not_null", F.col("tiempo_id").isNull() | F.col("fecha").isNull())]),
        dup_rows(dim_time, ["tiempo_id"]).selectExpr("'dim_tiempo' AS table", "'primary_key' AS rule", "v AS violations"),
        counts(
            dim_geo,
            "dim_geografia",
            [
                ("not_null", F.col("geografia_id").isNull() | F.col("nombre_geografia").isNull()),
                ("name_length", too_long("nombre_geografia")),
            ],
        ),
        dup_rows(dim_geo, ["geografia_id"]).selectExpr("'dim_geografia' AS table", "'primary_key' AS rule", "v AS violations"),
    ]
    service_rules = [
        ("not_null", F.col("servicio_n1_id").isNull()),
        ("name_length", too_long("nombre_servicio", "nombre_uol1", "nombre_uol2")),
    ]
    if spec.id_max_length is not None:
        service_rules.append(
            ("id_length", F.coalesce(char_length(F.col("servicio_n1_id")) > spec.id_max_length, F.lit(False)))
        )
    parts.append(counts(dim_service, "dim_servicio_n1", service_rules))
    parts.append(
        dup_rows(dim_service, ["servicio_n1_id"]).selectExpr("'dim_servicio_n1' AS table", "'primary_key' AS rule", "v AS violations")
    )

    keys = ["tiempo_id", "geografia_id", "servicio_n1_id"]
    t = dim_time.select("tiempo_id", F.lit(True).alias("_t")).distinct()
    g = dim_geo.select("geografia_id", F.lit(True).alias("_g")).distinct()
    s = dim_service.select("servicio_n1_id", F.lit(True).alias("_s")).distinct()
    grains = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    checked = grains.join(t, "tiempo_id", "left").join(g, "geografia_id", "left").join(s, "servicio_n1_id", "left")
    missing = (
        (F.col("tiempo_id").isNotNull() & F.col("_t").isNull())
        | (F.col("geografia_id").isNotNull() & F.col("_g").isNull())
        | (F.col("servicio_n1_id").isNotNull() & F.col("_s").isNull())
    )
    any_null = F.col("tiempo_id").isNull() | F.col("geografia_id").isNull() | F.col("servicio_n1_id").isNull()
    parts.append(counts(checked, "fact", [("not_null", any_null), ("foreign_key", missing), ("repeated_grain", F.col("_n") > 1)], F.col("_n")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(spec.name).alias("feed"), "table", "rule", F.col("violations").cast("bigint").alias("violations"))

"""The jobs of :mod:`svcmaturity.plans.queries` restated as DuckDB SQL.

Each ``*_SQL`` constant computes, over the landing tables registered as views
(``deliveries``, ``prac_raw``, ``ci_raw``), the rows the job of the same name
returns.  They are written from the rules, independently of the Spark code,
and the tests compare the two.  Rounding goes through the value's shortest
decimal text, which is how Spark rounds doubles (1.005 gives 1.01), and means
of two-decimal KPIs are summed as exact hundredths.
"""

from __future__ import annotations

from ..feeds import BAND, CONTINUOUS_INTEGRATION, COUNT, DECIMAL, ID_INT, PERIOD, PRACTITIONER, RATIO, TEXT, ID_TEXT, FeedSpec

_WS = r"'^[ \t\r\n]+|[ \t\r\n]+$'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_WS}, '', 'g')"


def _text(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


def _month(x: str) -> str:
    # Month numbers by the first three letters: English abbreviations plus ene, abr, ago, dic.
    return (
        f"(CASE substr({x}, 1, 3) WHEN 'jan' THEN '01' WHEN 'ene' THEN '01' WHEN 'feb' THEN '02' "
        "WHEN 'mar' THEN '03' WHEN 'apr' THEN '04' WHEN 'abr' THEN '04' WHEN 'may' THEN '05' "
        "WHEN 'jun' THEN '06' WHEN 'jul' THEN '07' WHEN 'aug' THEN '08' WHEN 'ago' THEN '08' "
        "WHEN 'sep' THEN '09' WHEN 'oct' THEN '10' WHEN 'nov' THEN '11' WHEN 'dec' THEN '12' "
        "WHEN 'dic' THEN '12' ELSE '01' END)"
    )


def _period(x: str, long_names: bool) -> str:
    s = f"lower({_strip(x)})"
    num = "'^[0-9]{1,2}-([a-z]{3})'" if long_names else "'^[0-9]{1,2}-([a-zñ]{3})'"
    name = "'^([a-zñ]+)-([0-9]{2})'" if long_names else "'^([a-zñ]{3})-([0-9]{2})'"
    return (
        f"(CASE WHEN regexp_matches({s}, {num}) THEN {_month(f'regexp_extract({s}, {num}, 1)')} || '/25/2025' "
        f"WHEN regexp_matches({s}, {name}) THEN {_month(f'regexp_extract({s}, {name}, 1)')} || '/25/20' || regexp_extract({s}, {name}, 2) "
        f"ELSE nullif({s}, '') END)"
    )


def _count(x: str) -> str:
    s = _strip(f"replace({x}, '.', '')")
    return f"(CASE WHEN regexp_matches({s}, '^-?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END)"


def _decimal(x: str) -> str:
    s = _strip(x)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') AND isfinite({d}) THEN {d} END)"


def _int_id(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]+(\\.0*)?$') THEN TRY_CAST(regexp_extract({s}, '^([0-9]+)', 1) AS INTEGER) END)"


def _date(label: str) -> str:
    return f"CAST(coalesce(try_strptime({label}, '%m/%d/%Y'), try_strptime({label}, '%Y-%m-%d')) AS DATE)"


def _round2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


def _value(kind: str, raw: str, long_names: bool) -> str:
    if kind == PERIOD:
        return _period(raw, long_names)
    if kind in (TEXT, ID_TEXT):
        return _text(raw)
    if kind == ID_INT:
        return _int_id(raw)
    if kind == COUNT:
        return _count(raw)
    if kind == DECIMAL:
        return _decimal(raw)
    raise ValueError(kind)


def _header_list(spec: FeedSpec) -> str:
    names = ", ".join("'" + h.replace("'", "''") + "'" for h in spec.header)
    return f"[{names}]"


HEADER_AUDIT_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN header_line IS NOT NULL THEN
    list_transform(string_split(header_line, ','), lambda x: regexp_replace(replace(x, chr(65279), ''), {_WS}, '', 'g')) END AS received
  FROM deliveries),
c AS (
  SELECT *, lower(file_path) LIKE '%.csv' AS suffix_ok,
    coalesce(received = CASE feed WHEN 'practitioner' THEN {_header_list(PRACTITIONER)}
                                  WHEN 'continuous_integration' THEN {_header_list(CONTINUOUS_INTEGRATION)} END, false) AS header_ok
  FROM r)
SELECT delivery_id, feed, file_path,
  suffix_ok AND header_line IS NOT NULL AND header_ok AS ok,
  CASE WHEN suffix_ok AND header_line IS NOT NULL AND header_ok THEN NULL
       WHEN NOT suffix_ok THEN 'suffix' WHEN header_line IS NULL THEN 'empty' ELSE 'header' END AS reason,
  received
FROM c
"""


def _chain(spec: FeedSpec, prefix: str | None = None, pick: int = 1) -> str:
    """CTEs ``<p>_cur`` .. ``<p>_kpis`` of one feed; ``pick`` 2 takes the accepted delivery before the newest."""
    p = prefix or spec.short
    clean_cols = ",\n    ".join(f"{_value(c.kind, c.raw, spec.long_month_names)} AS {c.clean}" for c in spec.kept)
    measures = ", ".join(spec.measures)
    fact_measures = ", ".join(f"CAST({m} AS FLOAT) AS {m}" if m in spec.float_measures else m for m in spec.measures)
    kpi_exprs = []
    for k in spec.kpis:
        if k.kind == RATIO:
            kpi_exprs.append(f"CASE WHEN {k.denominator} > 0 THEN {_round2(f'CAST({k.numerator} AS DOUBLE) / {k.denominator} * 100')} END AS {k.name}")
        elif k.kind == BAND:
            c1, c2, c3 = k.cuts
            x = k.measure
            kpi_exprs.append(f"CAST(CASE WHEN {x} < {c1} THEN 90 WHEN {x} < {c2} THEN 70 WHEN {x} < {c3} THEN 30 ELSE 0 END AS INTEGER) AS {k.name}")
        else:
            kpi_exprs.append(f"seguridad_pct AS {k.name}")
    num = " + ".join(f"coalesce({k.name} * {k.weight}, 0)" for k in spec.kpis)
    den = " + ".join(f"CASE WHEN {k.name} IS NOT NULL THEN {k.weight} ELSE 0 END" for k in spec.kpis)
    security = ""
    star_src = f"{p}_star"
    if spec is PRACTITIONER:
        order = ", ".join(f"{m} ASC NULLS FIRST" for m in spec.measures)
        security = f""",
{p}_lag AS (
  SELECT *, CAST(date_trunc('month', fecha) AS DATE) AS f1 FROM {p}_star),
{p}_prev AS (
  SELECT *,
    lag(total_vulnerabilidades_high) OVER w AS pv, lag(total_lineas_codigo) OVER w AS pl
  FROM {p}_lag
  WINDOW w AS (PARTITION BY geografia, service1_name ORDER BY f1 ASC NULLS FIRST, service1_id ASC NULLS FIRST, {order})),
{p}_d AS (
  SELECT *, CASE WHEN total_lineas_codigo > 0 THEN CAST(total_vulnerabilidades_high AS DOUBLE) / total_lineas_codigo * 1000 END AS density
  FROM {p}_prev),
{p}_n AS (
  SELECT *, CASE WHEN total_lineas_codigo <= 0 OR density < 0.04 OR density > 0.2 THEN false ELSE true END AS needs FROM {p}_d),
{p}_pd AS (
  SELECT *, CASE WHEN needs AND pl > 0 THEN CAST(pv AS DOUBLE) / pl * 1000 END AS previous_density FROM {p}_n),
{p}_ch AS (
  SELECT *, CASE WHEN previous_density <> 0 THEN (density - previous_density) / previous_density * 100 END AS change FROM {p}_pd),
{p}_sec AS (
  SELECT f1 AS fecha, geografia, service1_id, service1_name, {measures}, density, previous_density, change,
    CAST(CASE WHEN total_lineas_codigo IS NULL OR total_vulnerabilidades_high IS NULL OR total_lineas_codigo <= 0 THEN NULL
         WHEN density < 0.04 THEN 100 WHEN density > 0.2 THEN 0 WHEN change IS NULL THEN NULL
         WHEN change <= -10 THEN 100 WHEN change < 0 THEN 75 WHEN change = 0 THEN 50 WHEN change < 10 THEN 25 ELSE 0 END AS INTEGER) AS seguridad_pct
  FROM {p}_ch)"""
        star_src = f"{p}_sec"
    kpi_fecha = "fecha" if spec is PRACTITIONER else ("CAST(date_trunc('month', fecha) AS DATE)" if spec.kpi_day_one else "fecha")
    return f"""
{p}_audit AS ({HEADER_AUDIT_SQL}),
{p}_cur AS (
  SELECT d.feed, d.delivery_id, d.arrived_at FROM deliveries d JOIN {p}_audit a USING (delivery_id)
  WHERE a.ok AND d.feed = '{spec.name}'
  ORDER BY d.arrived_at DESC, d.delivery_id DESC LIMIT 1 OFFSET {pick - 1}),
{p}_bronze AS (SELECT * FROM {spec.raw_table} WHERE delivery_id IN (SELECT delivery_id FROM {p}_cur)),
{p}_clean AS (
  SELECT
    {clean_cols}
  FROM {p}_bronze),
{p}_flag AS (
  SELECT *, {_date('mes')} AS fecha FROM {p}_clean),
{p}_valid AS (SELECT * FROM {p}_flag WHERE fecha IS NOT NULL AND geografia IS NOT NULL AND service1_id IS NOT NULL),
{p}_dt AS (
  SELECT CAST(row_number() OVER (ORDER BY fecha) AS INTEGER) AS tiempo_id, fecha,
    CAST(day(fecha) AS INTEGER) AS dia, CAST(month(fecha) AS INTEGER) AS mes, CAST(year(fecha) AS INTEGER) AS anio
  FROM (SELECT DISTINCT fecha FROM {p}_valid)),
{p}_dg AS (
  SELECT CAST(row_number() OVER (ORDER BY nombre_geografia) AS INTEGER) AS geografia_id, nombre_geografia
  FROM (SELECT min(geografia) AS nombre_geografia FROM {p}_valid GROUP BY upper(geografia))),
{p}_ds AS (
  SELECT service1_id AS servicio_n1_id, service1_name AS nombre_servicio, uol1_name AS nombre_uol1, uol2_name AS nombre_uol2
  FROM (SELECT *, row_number() OVER (PARTITION BY service1_id ORDER BY fecha DESC NULLS LAST, service1_name DESC NULLS LAST,
                                     uol1_name DESC NULLS LAST, uol2_name DESC NULLS LAST) AS rn FROM {p}_valid)
  WHERE rn = 1),
{p}_fact AS (
  SELECT t.tiempo_id, g.geografia_id, v.service1_id AS servicio_n1_id, {fact_measures}
  FROM {p}_valid v JOIN {p}_dt t ON v.fecha = t.fecha JOIN {p}_dg g ON upper(v.geografia) = upper(g.nombre_geografia)),
{p}_star AS (
  SELECT t.fecha, t.mes, t.anio, g.nombre_geografia AS geografia, f.servicio_n1_id AS service1_id, s.nombre_servicio AS service1_name,
    {", ".join("f." + m for m in spec.measures)}
  FROM {p}_fact f JOIN {p}_dt t USING (tiempo_id) JOIN {p}_dg g USING (geografia_id) JOIN {p}_ds s USING (servicio_n1_id)){security},
{p}_k AS (
  SELECT {kpi_fecha} AS fecha, geografia, service1_name, {", ".join(kpi_exprs)}, service1_id FROM {star_src}),
{p}_scored AS (
  SELECT *, CASE WHEN ({den}) > 0 THEN {_round2(f"({num}) / ({den})")} END AS adopcion_total_pct FROM {p}_k),
{p}_kpis AS (SELECT * EXCLUDE (service1_id) FROM {p}_scored)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_LEVEL = (
    "CASE WHEN adopcion_total_pct >= 90 THEN 'LEVEL 3' WHEN adopcion_total_pct >= 80 THEN 'LEVEL 2' "
    "WHEN adopcion_total_pct >= 70 THEN 'LEVEL 1' WHEN adopcion_total_pct IS NOT NULL THEN 'no certificado' END"
)

_BOTH = _with(
    _chain(PRACTITIONER),
    _chain(CONTINUOUS_INTEGRATION),
    f"""
levels AS (
  SELECT 'practitioner' AS feed, fecha, geografia, service1_name, adopcion_total_pct, {_LEVEL} AS level FROM prac_kpis
  UNION ALL
  SELECT 'continuous_integration', fecha, geografia, service1_name, adopcion_total_pct, {_LEVEL} FROM ci_kpis)""",
)


def _feed_sql(spec: FeedSpec, select: str) -> str:
    return _with(_chain(spec)) + "\n" + select


def _exact_mean(x: str) -> str:
    return f"CAST(sum(CAST(round({x} * 100) AS BIGINT)) AS DOUBLE) / count({x}) / 100"


PRAC_CLEAN_SQL = _feed_sql(PRACTITIONER, "SELECT * FROM prac_clean")
CI_CLEAN_SQL = _feed_sql(CONTINUOUS_INTEGRATION, "SELECT * FROM ci_clean")
PRAC_TIME_DIMENSION_SQL = _feed_sql(PRACTITIONER, "SELECT * FROM prac_dt")
CI_TIME_DIMENSION_SQL = _feed_sql(CONTINUOUS_INTEGRATION, "SELECT * FROM ci_dt")
PRAC_GEOGRAPHY_DIMENSION_SQL = _feed_sql(PRACTITIONER, "SELECT * FROM prac_dg")
CI_GEOGRAPHY_DIMENSION_SQL = _feed_sql(CONTINUOUS_INTEGRATION, "SELECT * FROM ci_dg")
PRAC_SERVICE_DIMENSION_SQL = _feed_sql(PRACTITIONER, "SELECT * FROM prac_ds")
CI_SERVICE_DIMENSION_SQL = _feed_sql(CONTINUOUS_INTEGRATION, "SELECT * FROM ci_ds")
PRAC_STAR_JOIN_SQL = _feed_sql(PRACTITIONER, "SELECT * FROM prac_star")
CI_STAR_JOIN_SQL = _feed_sql(CONTINUOUS_INTEGRATION, "SELECT * FROM ci_star")
PRAC_SECURITY_SCORES_SQL = _feed_sql(
    PRACTITIONER,
    "SELECT fecha, geografia, service1_id, service1_name, density, previous_density, change, seguridad_pct FROM prac_sec",
)
PRAC_KPIS_SQL = _feed_sql(PRACTITIONER, "SELECT * FROM prac_kpis")
CI_KPIS_SQL = _feed_sql(CONTINUOUS_INTEGRATION, "SELECT * FROM ci_kpis")
PRAC_FULL_REFRESH_SQL = PRAC_KPIS_SQL
CI_FULL_REFRESH_SQL = CI_KPIS_SQL

CURRENT_DELIVERY_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + """
SELECT c.feed, c.delivery_id, c.arrived_at, (SELECT count(*) FROM prac_bronze) AS n_rows FROM prac_cur c
UNION ALL
SELECT c.feed, c.delivery_id, c.arrived_at, (SELECT count(*) FROM ci_bronze) FROM ci_cur c"""
)

QUARANTINE_SUMMARY_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + """,
bad AS (
  SELECT 'practitioner' AS feed, CASE WHEN fecha IS NULL THEN 'no_date' WHEN geografia IS NULL THEN 'no_geography'
         WHEN service1_id IS NULL THEN 'no_service_id' END AS reason FROM prac_flag
  UNION ALL
  SELECT 'continuous_integration', CASE WHEN fecha IS NULL THEN 'no_date' WHEN geografia IS NULL THEN 'no_geography'
         WHEN service1_id IS NULL THEN 'no_service_id' END FROM ci_flag)
SELECT feed, reason, count(*) AS n_rows FROM bad WHERE reason IS NOT NULL GROUP BY feed, reason"""
)

PERIOD_LABELS_SQL = f"""
WITH l AS (
  SELECT DISTINCT 'practitioner' AS feed, period_month AS raw_label, {_period('period_month', True)} AS label FROM prac_raw
  UNION ALL
  SELECT DISTINCT 'continuous_integration', period_month, {_period('period_month', False)} FROM ci_raw)
SELECT feed, raw_label, label,
  CASE WHEN feed = 'practitioner' THEN CAST(date_trunc('month', {_date('label')}) AS DATE) ELSE {_date('label')} END AS fecha
FROM l"""


def _parse_failures(spec: FeedSpec) -> str:
    parts = []
    for c in spec.kept:
        if c.kind not in (COUNT, DECIMAL):
            continue
        blank = f"({c.raw} IS NULL OR {_strip(c.raw)} = '')"
        parts.append(
            f"SELECT '{spec.name}' AS feed, '{c.clean}' AS column, count(*) AS n_rows, count(*) FILTER (WHERE {blank}) AS n_null, "
            f"count(*) FILTER (WHERE NOT {blank} AND {_value(c.kind, c.raw, spec.long_month_names)} IS NULL) AS n_invalid FROM {spec.short}_bronze"
        )
    return "\nUNION ALL\n".join(parts)


MEASURE_PARSE_FAILURES_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + "\n"
    + _parse_failures(PRACTITIONER)
    + "\nUNION ALL\n"
    + _parse_failures(CONTINUOUS_INTEGRATION)
)

KPI_LEVELS_SQL = _BOTH + "\nSELECT * FROM levels"

_COUNTS = (
    "count(*) FILTER (WHERE level = 'LEVEL 3') AS level_3, count(*) FILTER (WHERE level = 'LEVEL 2') AS level_2, "
    "count(*) FILTER (WHERE level = 'LEVEL 1') AS level_1, count(*) FILTER (WHERE level = 'no certificado') AS no_certificado"
)

CERTIFICATION_SUMMARY_SQL = (
    _BOTH
    + f""",
feeds AS (SELECT * FROM (VALUES ('practitioner'), ('continuous_integration')) AS t(feed))
SELECT f.feed, {_COUNTS.replace("count(*) FILTER (WHERE level", "count(l.level) FILTER (WHERE l.level")}
FROM feeds f LEFT JOIN levels l ON l.feed = f.feed GROUP BY f.feed"""
)

CERTIFICATION_BY_GEOGRAPHY_SQL = _BOTH + f"\nSELECT feed, geografia, {_COUNTS} FROM levels GROUP BY feed, geografia"

PORTFOLIO_SUMMARY_SQL = (
    _BOTH
    + f""",
feeds AS (SELECT * FROM (VALUES ('practitioner'), ('continuous_integration')) AS t(feed))
SELECT f.feed, count(l.feed) AS n_rows, coalesce({_exact_mean('l.adopcion_total_pct')}, 0) AS avg_total,
  count(DISTINCT l.geografia) AS n_geographies
FROM feeds f LEFT JOIN levels l ON l.feed = f.feed GROUP BY f.feed"""
)

FILTER_OPTIONS_SQL = (
    _BOTH
    + """,
v AS (
  SELECT DISTINCT feed, 'geografia' AS kind, geografia AS value FROM levels WHERE geografia IS NOT NULL
  UNION ALL SELECT DISTINCT feed, 'service1_name', service1_name FROM levels WHERE service1_name IS NOT NULL
  UNION ALL SELECT DISTINCT feed, 'fecha', strftime(fecha, '%Y-%m-%d') FROM levels WHERE fecha IS NOT NULL)
SELECT feed, kind, value,
  CAST(CASE WHEN kind = 'fecha' THEN row_number() OVER (PARTITION BY feed, kind ORDER BY value DESC)
            ELSE row_number() OVER (PARTITION BY feed, kind ORDER BY value ASC) END AS INTEGER) AS position
FROM v"""
)

GEOGRAPHY_LIST_SQL = (
    _BOTH
    + """
SELECT feed, geografia, CAST(row_number() OVER (PARTITION BY feed ORDER BY geografia) AS INTEGER) AS position
FROM (SELECT DISTINCT feed, geografia FROM levels WHERE geografia IS NOT NULL)"""
)

SERVICE_LIST_SQL = (
    _BOTH
    + """
SELECT feed, geografia, service1_name,
  CAST(row_number() OVER (PARTITION BY feed, geografia ORDER BY service1_name) AS INTEGER) AS position
FROM (SELECT DISTINCT feed, geografia, service1_name FROM levels WHERE geografia IS NOT NULL AND service1_name IS NOT NULL)"""
)

CERTIFICATION_SHARES_SQL = (
    _BOTH
    + f""",
s AS (SELECT feed, {_COUNTS} FROM levels GROUP BY feed),
t AS (SELECT *, level_3 + level_2 + level_1 + no_certificado AS total FROM s),
u AS (
  SELECT feed, 'LEVEL 3' AS level, level_3 AS n, total FROM t UNION ALL SELECT feed, 'LEVEL 2', level_2, total FROM t
  UNION ALL SELECT feed, 'LEVEL 1', level_1, total FROM t UNION ALL SELECT feed, 'no certificado', no_certificado, total FROM t)
SELECT feed, level, n, total, {_round2('CAST(n AS DOUBLE) / total * 100')} AS pct FROM u WHERE total > 0"""
)

GEOGRAPHY_SHARES_SQL = (
    _BOTH
    + f""",
s AS (SELECT feed, geografia, {_COUNTS} FROM levels GROUP BY feed, geografia),
t AS (SELECT *, level_3 + level_2 + level_1 + no_certificado AS total FROM s),
u AS (
  SELECT feed, geografia, 'LEVEL 3' AS level, level_3 AS n, total FROM t UNION ALL SELECT feed, geografia, 'LEVEL 2', level_2, total FROM t
  UNION ALL SELECT feed, geografia, 'LEVEL 1', level_1, total FROM t UNION ALL SELECT feed, geografia, 'no certificado', no_certificado, total FROM t)
SELECT feed, geografia, level, n, total, CAST(n AS DOUBLE) / total AS share FROM u WHERE n > 0"""
)

KPI_FILTER_SQL = _BOTH + "\nSELECT * FROM levels WHERE geografia = 'ANDES NORTE' AND fecha = DATE '2025-06-01'"

_MONTHLY = f"""
monthly AS (
  SELECT feed, geografia, service1_name, CAST(date_trunc('month', fecha) AS DATE) AS month,
    {_exact_mean('adopcion_total_pct')} AS avg_adoption
  FROM levels WHERE adopcion_total_pct IS NOT NULL AND geografia IS NOT NULL AND service1_name IS NOT NULL
  GROUP BY ALL),
trend AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feed, geografia, service1_name ORDER BY month) AS INTEGER) AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, geografia, service1_name ORDER BY month DESC) AS r FROM monthly)
  WHERE r <= 12)"""

MONTHLY_TREND_SQL = (
    _BOTH
    + ","
    + _MONTHLY
    + """
SELECT feed, geografia, service1_name, month, strftime(month, '%b %Y') AS month_label, avg_adoption, position FROM trend"""
)

RUNNING_TREND_MEAN_SQL = (
    _BOTH
    + ","
    + _MONTHLY
    + """
SELECT feed, geografia, service1_name, month, avg_adoption,
  avg(avg_adoption) OVER (PARTITION BY feed, geografia, service1_name ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM trend"""
)

_LEVEL_OF_AVG = _LEVEL.replace("adopcion_total_pct", "avg_adoption")

CURRENT_STANDING_SQL = (
    _BOTH
    + ","
    + _MONTHLY
    + f"""
SELECT feed, geografia, service1_name, month, avg_adoption, {_LEVEL_OF_AVG} AS level
FROM (SELECT *, row_number() OVER (PARTITION BY feed, geografia, service1_name ORDER BY month DESC) AS r FROM trend) WHERE r = 1"""
)

GEOGRAPHY_MONTHLY_LEVELS_SQL = (
    _BOTH
    + f"""
SELECT feed, geografia, CAST(date_trunc('month', fecha) AS DATE) AS month, {_COUNTS},
  count(*) FILTER (WHERE adopcion_total_pct IS NULL) AS no_total, count(*) AS n_rows
FROM levels GROUP BY ALL"""
)

PORTFOLIO_MONTHLY_TREND_SQL = (
    _BOTH
    + f"""
SELECT feed, CAST(date_trunc('month', fecha) AS DATE) AS month, {_exact_mean('adopcion_total_pct')} AS avg_total,
  count(*) AS n_rows, count(DISTINCT (geografia, service1_name)) AS n_series
FROM levels GROUP BY ALL"""
)

LEVEL_TRANSITIONS_SQL = (
    _BOTH
    + ","
    + _MONTHLY.split("),\ntrend AS")[0]
    + f"""),
lv AS (SELECT *, {_LEVEL_OF_AVG} AS from_level FROM monthly),
tr AS (SELECT feed, from_level, lead(from_level) OVER (PARTITION BY feed, geografia, service1_name ORDER BY month) AS to_level FROM lv)
SELECT feed, from_level, to_level, count(*) AS n FROM tr WHERE to_level IS NOT NULL GROUP BY ALL"""
)

SERIES_GAPS_SQL = (
    _BOTH
    + """,
s AS (
  SELECT feed, geografia, service1_name, min(CAST(date_trunc('month', fecha) AS DATE)) AS first_month,
    max(CAST(date_trunc('month', fecha) AS DATE)) AS last_month, count(DISTINCT date_trunc('month', fecha)) AS n_months
  FROM levels WHERE geografia IS NOT NULL AND service1_name IS NOT NULL GROUP BY ALL)
SELECT *, CAST(date_diff('month', first_month, last_month) + 1 - n_months AS BIGINT) AS n_missing FROM s"""
)

SECURITY_SCORE_DISTRIBUTION_SQL = _feed_sql(
    PRACTITIONER, "SELECT fecha AS month, seguridad_pct, count(*) AS n FROM prac_kpis GROUP BY ALL"
)


def _null_profile(spec: FeedSpec) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS feed, '{m}' AS metric, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {m} = 0) AS n_zero FROM {spec.short}_kpis"
        for m in spec.metrics
    )


KPI_NULL_PROFILE_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + "\n"
    + _null_profile(PRACTITIONER)
    + "\nUNION ALL\n"
    + _null_profile(CONTINUOUS_INTEGRATION)
)


def _month_kpis(spec: FeedSpec) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS feed, geografia, service1_name, CAST(date_trunc('month', fecha) AS DATE) AS month, "
        f"'{k}' AS metric, coalesce({_exact_mean(k)}, 0) AS value FROM {spec.short}_kpis "
        "WHERE geografia IS NOT NULL AND service1_name IS NOT NULL GROUP BY ALL"
        for k in spec.kpi_names
    )


_SPANISH = (
    "list_extract(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', "
    "'Noviembre', 'Diciembre'], month(month)) || ' ' || CAST(year(month) AS VARCHAR)"
)

_SERVICE_MONTH = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + ",\nsmk AS (\n"
    + _month_kpis(PRACTITIONER)
    + "\nUNION ALL\n"
    + _month_kpis(CONTINUOUS_INTEGRATION)
    + "),\n"
    + "latest AS (SELECT * FROM smk WHERE month = (SELECT max(month) FROM smk m WHERE m.feed = smk.feed AND m.geografia = smk.geografia AND m.service1_name = smk.service1_name))"
)

SERVICE_MONTH_KPIS_SQL = _SERVICE_MONTH + f"\nSELECT feed, geografia, service1_name, month, {_SPANISH} AS month_label, metric, value FROM smk"
LATEST_SERVICE_KPIS_SQL = _SERVICE_MONTH + f"\nSELECT feed, geografia, service1_name, month, {_SPANISH} AS month_label, metric, value FROM latest"
MONTH_COMPARISON_SQL = (
    _SERVICE_MONTH
    + """
SELECT l.feed, l.geografia, l.service1_name, l.metric, l.value AS current, c.value AS compared
FROM latest l LEFT JOIN smk c ON c.feed = l.feed AND c.geografia = l.geografia AND c.service1_name = l.service1_name
  AND c.metric = l.metric AND c.month = DATE '2025-06-01'"""
)

AVAILABLE_MONTHS_SQL = (
    _BOTH
    + """
SELECT feed, geografia, service1_name, strftime(m, '%Y-%m') AS month, strftime(m, '%b %Y') AS month_label,
  CAST(row_number() OVER (PARTITION BY feed, geografia, service1_name ORDER BY m DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT feed, geografia, service1_name, CAST(date_trunc('month', fecha) AS DATE) AS m FROM levels
      WHERE geografia IS NOT NULL AND service1_name IS NOT NULL)"""
)


def _metric_means(spec: FeedSpec) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS feed, geografia, service1_name, '{m}' AS metric, CAST(date_trunc('month', fecha) AS DATE) AS month, "
        f"{_exact_mean(m)} AS avg_value FROM {spec.short}_kpis WHERE {m} IS NOT NULL AND geografia IS NOT NULL "
        "AND service1_name IS NOT NULL GROUP BY ALL"
        for m in spec.metrics
    )


METRIC_TRENDS_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + ",\nmm AS (\n"
    + _metric_means(PRACTITIONER)
    + "\nUNION ALL\n"
    + _metric_means(CONTINUOUS_INTEGRATION)
    + """)
SELECT feed, geografia, service1_name, metric, month, avg_value,
  CAST(row_number() OVER (PARTITION BY feed, geografia, service1_name, metric ORDER BY month) AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY feed, geografia, service1_name, metric ORDER BY month DESC) AS r FROM mm) WHERE r <= 12"""
)


def _formatted(spec: FeedSpec) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS feed, strftime(fecha, '%Y-%m-%d') AS fecha, coalesce(geografia, '-') AS geografia, "
        f"coalesce(service1_name, '-') AS service1_name, '{m}' AS metric, "
        f"CASE WHEN {m} IS NULL THEN '-' ELSE printf('%.2f', CAST({m} AS DOUBLE)) || '%' END AS text FROM {spec.short}_kpis"
        for m in spec.metrics
    )


FORMATTED_KPI_EXPORT_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + "\n"
    + _formatted(PRACTITIONER)
    + "\nUNION ALL\n"
    + _formatted(CONTINUOUS_INTEGRATION)
)

SERVICE_SCORECARD_SQL = (
    _BOTH
    + ","
    + _MONTHLY
    + f""",
run AS (
  SELECT *, avg(avg_adoption) OVER (PARTITION BY feed, geografia, service1_name ORDER BY position
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg FROM trend),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, geografia, service1_name ORDER BY month DESC) AS r FROM run) WHERE r = 1),
gaps AS (
  SELECT feed, geografia, service1_name, count(DISTINCT date_trunc('month', fecha)) AS n_months,
    CAST(date_diff('month', min(CAST(date_trunc('month', fecha) AS DATE)), max(CAST(date_trunc('month', fecha) AS DATE))) + 1
         - count(DISTINCT date_trunc('month', fecha)) AS BIGINT) AS n_missing
  FROM levels WHERE geografia IS NOT NULL AND service1_name IS NOT NULL GROUP BY ALL)
SELECT g.feed, g.geografia, g.service1_name, l.month AS latest_month, l.avg_adoption AS latest_avg,
  {_LEVEL_OF_AVG.replace("avg_adoption", "l.avg_adoption")} AS level, l.running_avg AS trend_avg, g.n_months, g.n_missing
FROM gaps g LEFT JOIN last l USING (feed, geografia, service1_name)"""
)



def _spellings(spec: FeedSpec) -> str:
    p = spec.short
    return (
        f"SELECT '{spec.name}' AS feed, v.geografia AS spelling, g.nombre_geografia, count(*) AS n_rows "
        f"FROM {p}_valid v LEFT JOIN {p}_dg g ON upper(v.geografia) = upper(g.nombre_geografia) GROUP BY ALL"
    )


GEOGRAPHY_SPELLING_VARIANTS_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + "\n"
    + _spellings(PRACTITIONER)
    + "\nUNION ALL\n"
    + _spellings(CONTINUOUS_INTEGRATION)
)


def _names(spec: FeedSpec) -> str:
    p = spec.short
    return f"""
SELECT '{spec.name}' AS feed, CAST(v.service1_id AS VARCHAR) AS service1_id, n.n_names, d.nombre_servicio,
  CAST(date_trunc('month', min(v2.fecha)) AS DATE) AS first_month
FROM (SELECT service1_id, count(DISTINCT service1_name) AS n_names FROM {p}_valid GROUP BY 1 HAVING count(DISTINCT service1_name) > 1) n
JOIN (SELECT DISTINCT service1_id FROM {p}_valid) v USING (service1_id)
JOIN {p}_ds d ON d.servicio_n1_id = v.service1_id
LEFT JOIN {p}_valid v2 ON v2.service1_id = v.service1_id AND v2.service1_name = d.nombre_servicio
GROUP BY ALL"""


SERVICE_NAME_HISTORY_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION)) + _names(PRACTITIONER) + "\nUNION ALL\n" + _names(CONTINUOUS_INTEGRATION)
)


def _shared(spec: FeedSpec) -> str:
    return (
        f"SELECT '{spec.name}' AS feed, geografia, service1_name, count(DISTINCT service1_id) AS n_services, count(*) AS n_rows "
        f"FROM {spec.short}_star WHERE service1_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT service1_id) > 1"
    )


SHARED_SERVICE_NAMES_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION)) + "\n" + _shared(PRACTITIONER) + "\nUNION ALL\n" + _shared(CONTINUOUS_INTEGRATION)
)


def _repeated(spec: FeedSpec) -> str:
    tup = ", ".join(spec.measures)
    return (
        f"SELECT '{spec.name}' AS feed, CAST(date_trunc('month', fecha) AS DATE) AS month, geografia, CAST(service1_id AS VARCHAR) AS service1_id, "
        f"count(*) AS n_rows, count(DISTINCT ({tup})) AS n_distinct FROM {spec.short}_star GROUP BY ALL HAVING count(*) > 1"
    )


REPEATED_SERVICE_MONTHS_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION)) + "\n" + _repeated(PRACTITIONER) + "\nUNION ALL\n" + _repeated(CONTINUOUS_INTEGRATION)
)



def _page(spec: FeedSpec) -> str:
    order = ", ".join(f"{k} ASC NULLS LAST" for k in spec.kpi_names + ("adopcion_total_pct",))
    return (
        f"SELECT '{spec.name}' AS feed, CAST(position AS INTEGER) AS position, strftime(fecha, '%Y-%m-%d') AS fecha, geografia, "
        f"service1_name, adopcion_total_pct, total_rows FROM (SELECT *, row_number() OVER (ORDER BY fecha DESC NULLS FIRST, "
        f"geografia ASC NULLS LAST, service1_name ASC NULLS LAST, {order}) AS position, count(*) OVER () AS total_rows "
        f"FROM {spec.short}_kpis) WHERE position <= 10"
    )


KPI_PAGE_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION)) + "\n" + _page(PRACTITIONER) + "\nUNION ALL\n" + _page(CONTINUOUS_INTEGRATION)
)


def _audit(spec: FeedSpec) -> str:
    p = spec.short
    f = f"'{spec.name}'"
    dup = "(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k} HAVING count(*) > 1))"
    rows = [
        f"SELECT {f} AS feed, 'dim_tiempo' AS \"table\", 'not_null' AS rule, (SELECT count(*) FROM {p}_dt WHERE tiempo_id IS NULL OR fecha IS NULL) AS violations",
        f"SELECT {f}, 'dim_tiempo', 'primary_key', " + dup.format(t=f"{p}_dt", k="tiempo_id"),
        f"SELECT {f}, 'dim_geografia', 'not_null', (SELECT count(*) FROM {p}_dg WHERE geografia_id IS NULL OR nombre_geografia IS NULL)",
        f"SELECT {f}, 'dim_geografia', 'primary_key', " + dup.format(t=f"{p}_dg", k="geografia_id"),
        f"SELECT {f}, 'dim_geografia', 'name_length', (SELECT count(*) FROM {p}_dg WHERE length(nombre_geografia) > 200)",
        f"SELECT {f}, 'dim_servicio_n1', 'not_null', (SELECT count(*) FROM {p}_ds WHERE servicio_n1_id IS NULL)",
        f"SELECT {f}, 'dim_servicio_n1', 'primary_key', " + dup.format(t=f"{p}_ds", k="servicio_n1_id"),
        f"SELECT {f}, 'dim_servicio_n1', 'name_length', (SELECT count(*) FROM {p}_ds WHERE coalesce(length(nombre_servicio) > 200, false) "
        "OR coalesce(length(nombre_uol1) > 200, false) OR coalesce(length(nombre_uol2) > 200, false))",
        f"SELECT {f}, 'fact', 'not_null', (SELECT count(*) FROM {p}_fact WHERE tiempo_id IS NULL OR geografia_id IS NULL OR servicio_n1_id IS NULL)",
        f"SELECT {f}, 'fact', 'foreign_key', (SELECT count(*) FROM {p}_fact f WHERE (tiempo_id IS NOT NULL AND tiempo_id NOT IN (SELECT tiempo_id FROM {p}_dt)) "
        f"OR (geografia_id IS NOT NULL AND geografia_id NOT IN (SELECT geografia_id FROM {p}_dg)) "
        f"OR (servicio_n1_id IS NOT NULL AND servicio_n1_id NOT IN (SELECT servicio_n1_id FROM {p}_ds)))",
        f"SELECT {f}, 'fact', 'repeated_grain', " + dup.format(t=f"{p}_fact", k="tiempo_id, geografia_id, servicio_n1_id"),
    ]
    if spec.id_max_length is not None:
        rows.append(f"SELECT {f}, 'dim_servicio_n1', 'id_length', (SELECT count(*) FROM {p}_ds WHERE length(servicio_n1_id) > {spec.id_max_length})")
    return "\nUNION ALL\n".join(rows)


STAR_AUDIT_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION)) + "\n" + _audit(PRACTITIONER) + "\nUNION ALL\n" + _audit(CONTINUOUS_INTEGRATION)
)


def _snapshot(spec: FeedSpec) -> str:
    p = spec.short
    tup = "(" + ", ".join(spec.measures) + ")"
    key = "CAST(date_trunc('month', fecha) AS DATE) AS m, upper(geografia) AS g, service1_id AS i"
    return f"""
SELECT '{spec.name}' AS feed, status, count(*) AS n_keys FROM (
  SELECT CASE WHEN p.m IS NULL THEN 'added' WHEN c.m IS NULL THEN 'removed'
              WHEN c.tuples IS NOT DISTINCT FROM p.tuples THEN 'same' ELSE 'changed' END AS status
  FROM (SELECT {key}, list({tup} ORDER BY {tup}) AS tuples FROM {p}_valid GROUP BY ALL) c
  FULL OUTER JOIN (SELECT {key}, list({tup} ORDER BY {tup}) AS tuples FROM {p}prev_valid GROUP BY ALL) p
  ON c.m = p.m AND c.g = p.g AND c.i = p.i)
GROUP BY ALL"""


SNAPSHOT_CHANGES_SQL = (
    _with(
        _chain(PRACTITIONER),
        _chain(CONTINUOUS_INTEGRATION),
        _chain(PRACTITIONER, "pracprev", 2),
        _chain(CONTINUOUS_INTEGRATION, "ciprev", 2),
    )
    + _snapshot(PRACTITIONER)
    + "\nUNION ALL\n"
    + _snapshot(CONTINUOUS_INTEGRATION)
)

PRAC_REFRESH_ON_ARRIVAL_SQL = PRAC_KPIS_SQL
CI_REFRESH_ON_ARRIVAL_SQL = CI_KPIS_SQL

LEVEL_GAP_SQL = CURRENT_STANDING_SQL.replace(
    f"SELECT feed, geografia, service1_name, month, avg_adoption, {_LEVEL_OF_AVG} AS level",
    f"SELECT feed, geografia, service1_name, month, avg_adoption, {_LEVEL_OF_AVG} AS level, "
    "CASE WHEN avg_adoption < 70 THEN 'LEVEL 1' WHEN avg_adoption < 80 THEN 'LEVEL 2' WHEN avg_adoption < 90 THEN 'LEVEL 3' END AS next_level, "
    "ceil(round(100 * CASE WHEN avg_adoption < 70 THEN 70 - avg_adoption WHEN avg_adoption < 80 THEN 80 - avg_adoption "
    "WHEN avg_adoption < 90 THEN 90 - avg_adoption END, 6)) / 100 AS points_to_next",
)


def _contributions(spec: FeedSpec) -> str:
    present = " + ".join(f"CASE WHEN {k.name} IS NOT NULL THEN {k.weight} ELSE 0 END" for k in spec.kpis)
    return "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS feed, fecha, geografia, service1_name, '{k.name}' AS metric, CAST({k.name} AS DOUBLE) AS value, "
        f"{k.weight} AS weight, CASE WHEN ({present}) > 0 THEN CAST({k.name} AS DOUBLE) * {k.weight} / ({present}) END AS points "
        f"FROM {spec.short}_kpis"
        for k in spec.kpis
    )


KPI_CONTRIBUTIONS_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + "\n"
    + _contributions(PRACTITIONER)
    + "\nUNION ALL\n"
    + _contributions(CONTINUOUS_INTEGRATION)
)

DELIVERY_HISTORY_SQL = (
    _with(_chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION))
    + """,
counts AS (
  SELECT 'practitioner' AS feed, delivery_id, count(*) AS n FROM prac_raw GROUP BY delivery_id
  UNION ALL
  SELECT 'continuous_integration', delivery_id, count(*) FROM ci_raw GROUP BY delivery_id)
SELECT a.feed, a.delivery_id, d.file_path, d.arrived_at, a.ok, a.reason, coalesce(c.n, 0) AS n_rows,
  a.delivery_id IN (SELECT delivery_id FROM prac_cur UNION ALL SELECT delivery_id FROM ci_cur) AS is_current
FROM prac_audit a JOIN deliveries d USING (delivery_id) LEFT JOIN counts c ON c.feed = a.feed AND c.delivery_id = a.delivery_id"""
)


def _standings(spec: FeedSpec, service_id: str) -> str:
    """CTE ``<feed>_standing``: each service's newest month with a total, and that month's mean."""
    p = spec.short
    return f"""
{p}_standing AS (
  SELECT * FROM (
    SELECT {service_id} AS service_id, CAST(date_trunc('month', fecha) AS DATE) AS month, {_exact_mean('adopcion_total_pct')} AS avg_adoption
    FROM {p}_scored WHERE adopcion_total_pct IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY month DESC) = 1)"""


def _unit_counts(spec: FeedSpec, grain: str, uol1: str, uol2: str) -> str:
    p = spec.short
    return f"""
SELECT '{spec.name}' AS feed, '{grain}' AS grain, {uol1} AS uol1, {uol2} AS uol2, {_COUNTS}, count(*) AS n_services, avg(avg_adoption) AS avg_total
FROM (SELECT *, {_LEVEL_OF_AVG} AS level FROM {p}_standing) s JOIN {p}_ds d ON s.service_id = d.servicio_n1_id GROUP BY ALL"""


ORG_UNIT_STANDING_SQL = _with(
    _chain(PRACTITIONER), _chain(CONTINUOUS_INTEGRATION), _standings(PRACTITIONER, "service1_id"), _standings(CONTINUOUS_INTEGRATION, "service1_id")
) + "\nUNION ALL".join(
    _unit_counts(spec, *units)
    for spec in (PRACTITIONER, CONTINUOUS_INTEGRATION)
    for units in (("uol2", "nombre_uol1", "nombre_uol2"), ("uol1", "nombre_uol1", "NULL"), ("feed", "NULL", "NULL"))
)

_PLAIN_ID = "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN coalesce(nullif(ltrim({0}, '0'), ''), '0') ELSE {0} END"

CROSS_FEED_STANDING_SQL = (
    _with(
        _chain(PRACTITIONER),
        _chain(CONTINUOUS_INTEGRATION),
        _standings(PRACTITIONER, _PLAIN_ID.format("service1_id")),
        _standings(CONTINUOUS_INTEGRATION, "CAST(service1_id AS VARCHAR)"),
    )
    + f""",
names AS (
  SELECT service_id, max(name) AS service_name FROM (
    SELECT {_PLAIN_ID.format("servicio_n1_id")} AS service_id, nombre_servicio AS name FROM prac_ds
    UNION ALL SELECT CAST(servicio_n1_id AS VARCHAR), nombre_servicio FROM ci_ds) GROUP BY service_id),
p AS (SELECT *, {_LEVEL_OF_AVG} AS level FROM prac_standing),
c AS (SELECT *, {_LEVEL_OF_AVG} AS level FROM ci_standing)
SELECT service_id, service_name, p.month AS prac_month, p.avg_adoption AS prac_avg, p.level AS prac_level,
  c.month AS ci_month, c.avg_adoption AS ci_avg, c.level AS ci_level
FROM p FULL JOIN c USING (service_id) LEFT JOIN names USING (service_id)"""
)


def _restated(spec: FeedSpec) -> str:
    p = spec.short
    side = lambda source: f"""(
    SELECT upper(geografia) AS geografia, CAST(service1_id AS VARCHAR) AS service1_id, CAST(date_trunc('month', fecha) AS DATE) AS month,
      {_exact_mean('adopcion_total_pct')} AS avg_adoption, true AS found FROM {source}_scored GROUP BY ALL)"""
    level = lambda t: _LEVEL_OF_AVG.replace("avg_adoption", f"{t}.avg_adoption")
    return f"""
SELECT '{spec.name}' AS feed, geografia, service1_id, month,
  CASE WHEN o.found IS NULL THEN 'added' WHEN n.found IS NULL THEN 'removed' ELSE 'kept' END AS status,
  o.avg_adoption AS previous_total, n.avg_adoption AS current_total, {level("o")} AS previous_level, {level("n")} AS current_level
FROM {side(p + "prev")} o FULL JOIN {side(p)} n USING (geografia, service1_id, month)"""


SCORE_RESTATEMENTS_SQL = (
    _with(
        _chain(PRACTITIONER),
        _chain(CONTINUOUS_INTEGRATION),
        _chain(PRACTITIONER, "pracprev", 2),
        _chain(CONTINUOUS_INTEGRATION, "ciprev", 2),
    )
    + _restated(PRACTITIONER)
    + "\nUNION ALL"
    + _restated(CONTINUOUS_INTEGRATION)
)

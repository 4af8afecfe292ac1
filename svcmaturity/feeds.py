"""Declarative description of the two service-maturity feeds.

Every job in the package is generic over a :class:`FeedSpec`: the header
contract a delivery must carry, how each positional raw column is cleaned,
which star-schema tables the feed loads, and how its KPIs and weighted
adoption total are scored.  The practitioner and continuous-integration feeds
are two values of that spec, not two code paths.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column kinds used by the cleaning step.
PERIOD = "period"  # month label, normalised to MM/25/yyyy
TEXT = "text"  # trimmed, empty -> NULL, case and accents kept
ID_TEXT = "id_text"  # service id kept as trimmed text
ID_INT = "id_int"  # service id parsed as an int
COUNT = "count"  # '.' thousands separators removed, bigint
DECIMAL = "decimal"  # '.' decimal point, double
DROPPED = "dropped"  # precomputed upstream value, discarded

RATIO = "ratio"
BAND = "band"
SECURITY = "security"


@dataclass(frozen=True)
class RawColumn:
    """One positional column of a delivery: raw table name, header name, clean name, kind."""

    raw: str
    header: str
    clean: str | None
    kind: str


@dataclass(frozen=True)
class Kpi:
    """One scored KPI column.

    ``ratio``: ``numerator / denominator * 100`` rounded to 2 decimals when the
    denominator is positive.  ``band``: banded score of a mean against three
    cuts.  ``security``: the practitioner vulnerability ladder.
    """

    name: str
    kind: str
    weight: int
    numerator: str | None = None
    denominator: str | None = None
    measure: str | None = None
    cuts: tuple[float, float, float] | None = None


@dataclass(frozen=True)
class FeedSpec:
    name: str
    short: str
    raw_table: str
    columns: tuple[RawColumn, ...]
    # PRAC accepts long Spanish month names before the year ("marzo-25"); CI only three letters.
    long_month_names: bool
    # True: the published fecha is moved to day 1 of its month (practitioner).
    kpi_day_one: bool
    kpis: tuple[Kpi, ...]
    fact_table: str
    kpi_table: str
    kpi_view: str
    # Means stored as 32-bit floats in the fact table.
    float_measures: tuple[str, ...] = field(default=())
    # Maximum length of a text service id (checked by the star audit), or None.
    id_max_length: int | None = None

    @property
    def header(self) -> tuple[str, ...]:
        """The header contract: names in file order, compared name by name."""
        return tuple(c.header for c in self.columns)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(c.raw for c in self.columns)

    @property
    def kept(self) -> tuple[RawColumn, ...]:
        return tuple(c for c in self.columns if c.kind != DROPPED)

    @property
    def clean_columns(self) -> tuple[str, ...]:
        return tuple(c.clean for c in self.kept)

    @property
    def measures(self) -> tuple[str, ...]:
        """Clean measure columns, in header order."""
        return tuple(c.clean for c in self.kept if c.kind in (COUNT, DECIMAL))

    @property
    def id_kind(self) -> str:
        return next(c.kind for c in self.columns if c.kind in (ID_TEXT, ID_INT))

    @property
    def kpi_names(self) -> tuple[str, ...]:
        return tuple(k.name for k in self.kpis)

    @property
    def metrics(self) -> tuple[str, ...]:
        """Metrics a drill-down may chart: the component KPIs plus the total."""
        return self.kpi_names + (TOTAL,)

    @property
    def kpi_columns(self) -> tuple[str, ...]:
        """Published KPI table columns."""
        return ("fecha", "geografia", "service1_name") + self.kpi_names + (TOTAL,)


TOTAL = "adopcion_total_pct"

# Practitioner delivery layout: raw table column, header name in the file, clean name, kind.
# Header names are the exact contract, including the typo "códgio".
PRACTITIONER = FeedSpec(
    name="practitioner",
    short="prac",
    raw_table="prac_raw",
    columns=(
        RawColumn("period_month", "period_month", "mes", PERIOD),
        RawColumn("ug_name", "ug_name", "geografia", TEXT),
        RawColumn("uol1_name", "uol1_name", "uol1_name", TEXT),
        RawColumn("uol2_name", "uol2_name", "uol2_name", TEXT),
        RawColumn("servicel1_id", "servicel1_id", "service1_id", ID_TEXT),
        RawColumn("servicel1_name", "servicel1_name", "service1_name", TEXT),
        RawColumn("n_fichas_rfo", "Nº fichas RFO", "nro_fichas_rfo", COUNT),
        RawColumn("n_sn2_ficha_rfo_status_ok", "Nº SN2 con ficha RFO con status OK", "nro_fichas_rfo_ok", COUNT),
        RawColumn("n_sn2_dependencias_consumer", "Nº SN2 con dependencias Consumer", "nro_sn2_sn1_dependencias", COUNT),
        RawColumn("n_sn2_tipo_aplicacion_no_hijo", "Nº SN2 del tipo Aplicación no Hijo", "nro_sn2_sn1", COUNT),
        RawColumn("n_features_deployed_validas", "Número de features deployed válidas", "nro_features_desplegadas_calidad", COUNT),
        RawColumn("n_features_deployed", "Número de features deployed", "nro_features_desplegadas", COUNT),
        RawColumn("valor_cumplimiento_op_model", "Valor de cumplimiento de objetivos en Op Model", "puntaje_total_adopcion_sn2", DECIMAL),
        RawColumn("servicios_n2_medidos_op_model", "Servicios N2 con medición en el modelo objetivo del Op Model", "sn2_sn1_medidos", COUNT),
        RawColumn("vulnerab_alto_riesgo_por_mil_lineas", "Vulnerab. de alto riesgo por cada mil líneas de códgio", None, DROPPED),
        RawColumn("vulnerab_alto_riesgo_por_mil_lineas_mes_anterior", "Vulnerab. de alto riesgo por cada mil líneas de códgio mes anterior", None, DROPPED),
        RawColumn("variacion_evolucion_vulnerabilidades", "Variación de la evolución de vulnerabilidades", None, DROPPED),
        RawColumn("n_vulnerabilidades_high", "Nº de vulnerabilidades high", "total_vulnerabilidades_high", COUNT),
        RawColumn("n_lineas_codigo", "Nº de Lineas de código", "total_lineas_codigo", COUNT),
        RawColumn("n_vulnerabilidades_high_mes_anterior", "Nº de vulnerabilidades high en el mes anterior", None, DROPPED),
        RawColumn("lineas_codigo_mes_anterior", "Líneas de código en el mes anterior", None, DROPPED),
    ),
    long_month_names=True,
    kpi_day_one=True,
    # Practitioner KPIs and their weights (they sum to 100).
    kpis=(
        Kpi("rfo_ok_pct", RATIO, 13, "nro_fichas_rfo_ok", "nro_fichas_rfo"),
        Kpi("dep_pct", RATIO, 13, "nro_sn2_sn1_dependencias", "nro_sn2_sn1"),
        Kpi("adopcion_sn2_pct", RATIO, 27, "puntaje_total_adopcion_sn2", "sn2_sn1_medidos"),
        Kpi("calidad_features_pct", RATIO, 20, "nro_features_desplegadas_calidad", "nro_features_desplegadas"),
        Kpi("seguridad_pct", SECURITY, 27),
    ),
    fact_table="fact_mediciones_practitioner",
    kpi_table="table_practitioner_kpis",
    kpi_view="vw_practitioner_kpis",
    id_max_length=50,
)

# Continuous-integration delivery layout; the raw table columns carry the header names.
CONTINUOUS_INTEGRATION = FeedSpec(
    name="continuous_integration",
    short="ci",
    raw_table="ci_raw",
    columns=(
        RawColumn("period_month", "period_month", "mes", PERIOD),
        RawColumn("ug_name", "ug_name", "geografia", TEXT),
        RawColumn("uol1_name", "uol1_name", "uol1_name", TEXT),
        RawColumn("uol2_name", "uol2_name", "uol2_name", TEXT),
        RawColumn("servicel1_id", "servicel1_id", "service1_id", ID_INT),
        RawColumn("servicel1_name", "servicel1_name", "service1_name", TEXT),
        RawColumn("issues_review_menor_7_dias", "issues_review_menor_7_dias", "issues_analysis_in_review_menor_7_dias", COUNT),
        RawColumn("issues_en_revision_total", "issues_en_revision_total", "issues_analysis_in_review", COUNT),
        RawColumn("historias_fix_version_deploy", "historias_fix_version_deploy", "historias_deployed_fix_version", COUNT),
        RawColumn("cantidad_historias_deploy", "cantidad_historias_deploy", "nro_historias_deployed", COUNT),
        RawColumn("repos_activos_con_nomenclatura_estandar", "repos_activos_con_nomenclatura_estandar", "repositorios_activos_nomenclatura_estandar", COUNT),
        RawColumn("total_repositorios_en_uso", "total_repositorios_en_uso", "total_repositorios_activos", COUNT),
        RawColumn("promedio_tiempo_aprobacion_pr", "promedio_tiempo_aprobacion_pr", "tiempo_medio_aprobacion_pr", DECIMAL),
        RawColumn("promedio_tamano_pr", "promedio_tamano_pr", "tamano_medio_pr", DECIMAL),
        RawColumn("repos_gobernados_chimera_activos", "repos_gobernados_chimera_activos", "repositorios_activos_gobernados_chimera", COUNT),
        RawColumn("promedio_tiempo_integracion", "promedio_tiempo_integracion", "tiempo_medio_integracion", DECIMAL),
        RawColumn("promedio_tiempo_builds", "promedio_tiempo_builds", "tiempo_medio_construcciones", DECIMAL),
        RawColumn("pipelines_ejecuciones_exitosas", "pipelines_ejecuciones_exitosas", "ejecuciones_exitosas_pipelines", COUNT),
        RawColumn("pipelines_ejecuciones_totales", "pipelines_ejecuciones_totales", "ejecuciones_totales_pipelines", COUNT),
        RawColumn("promedio_tiempo_reparacion_builds", "promedio_tiempo_reparacion_builds", "tiempo_medio_reparacion_builds", DECIMAL),
        RawColumn("repos_sonarqube_ok_activos", "repos_sonarqube_ok_activos", "repositorios_activos_sonarqube_ok", COUNT),
        RawColumn("repos_conectados_sonarqube", "repos_conectados_sonarqube", "repositorios_conectados_sonarqube", COUNT),
        RawColumn("items_pruebas_desplegados_xray", "items_pruebas_desplegados_xray", "items_pruebas_desplegados_xray", COUNT),
        RawColumn("items_desplegados_totales", "items_desplegados_totales", "items_desplegados_totales", COUNT),
    ),
    long_month_names=False,
    kpi_day_one=False,
    # Continuous-integration KPIs, band cuts and weights (they sum to 100).
    kpis=(
        Kpi("analisis_review_7dias_pct", RATIO, 5, "issues_analysis_in_review_menor_7_dias", "issues_analysis_in_review"),
        Kpi("historias_fix_version_pct", RATIO, 6, "historias_deployed_fix_version", "nro_historias_deployed"),
        Kpi("repos_nomenclatura_pct", RATIO, 6, "repositorios_activos_nomenclatura_estandar", "total_repositorios_activos"),
        Kpi("aprobacion_pr_pct", BAND, 10, measure="tiempo_medio_aprobacion_pr", cuts=(1, 1.5, 3)),
        Kpi("tamano_pr_pct", BAND, 5, measure="tamano_medio_pr", cuts=(300, 400, 600)),
        Kpi("repos_chimera_pct", RATIO, 7, "repositorios_activos_gobernados_chimera", "total_repositorios_activos"),
        Kpi("tiempo_integracion_pct", BAND, 16, measure="tiempo_medio_integracion", cuts=(3, 4, 6)),
        Kpi("tiempo_construcciones_pct", BAND, 9, measure="tiempo_medio_construcciones", cuts=(20, 35, 45)),
        Kpi("construcciones_correctas_pct", RATIO, 13, "ejecuciones_exitosas_pipelines", "ejecuciones_totales_pipelines"),
        Kpi("tiempo_arreglar_construcciones_pct", BAND, 8, measure="tiempo_medio_reparacion_builds", cuts=(60, 120, 180)),
        Kpi("calidad_codigo_pct", RATIO, 10, "repositorios_activos_sonarqube_ok", "repositorios_conectados_sonarqube"),
        Kpi("items_pruebas_xray_pct", RATIO, 5, "items_pruebas_desplegados_xray", "items_desplegados_totales"),
    ),
    fact_table="fact_mediciones_ci",
    kpi_table="table_ci_kpis",
    kpi_view="vw_ci_kpis",
    float_measures=(
        "tiempo_medio_aprobacion_pr",
        "tamano_medio_pr",
        "tiempo_medio_integracion",
        "tiempo_medio_construcciones",
        "tiempo_medio_reparacion_builds",
    ),
)

FEEDS: tuple[FeedSpec, ...] = (PRACTITIONER, CONTINUOUS_INTEGRATION)


def feed_by_name(name: str) -> FeedSpec:
    for spec in FEEDS:
        if name in (spec.name, spec.short):
            return spec
    raise ValueError(f"unknown feed {name!r}; expected one of {[f.name for f in FEEDS]}")

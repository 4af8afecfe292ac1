"""What each KPI contributes to the adoption total, and where the bands of means change, with the figures written out."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from svcmaturity.feeds import CONTINUOUS_INTEGRATION, PRACTITIONER
from svcmaturity.operators.kpis import score_rows

WEIGHTS = {
    PRACTITIONER.name: {"rfo_ok_pct": 13, "dep_pct": 13, "adopcion_sn2_pct": 27, "calidad_features_pct": 20, "seguridad_pct": 27},
    CONTINUOUS_INTEGRATION.name: {
        "analisis_review_7dias_pct": 5,
        "historias_fix_version_pct": 6,
        "repos_nomenclatura_pct": 6,
        "aprobacion_pr_pct": 10,
        "tamano_pr_pct": 5,
        "repos_chimera_pct": 7,
        "tiempo_integracion_pct": 16,
        "tiempo_construcciones_pct": 9,
        "construcciones_correctas_pct": 13,
        "tiempo_arreglar_construcciones_pct": 8,
        "calidad_codigo_pct": 10,
        "items_pruebas_xray_pct": 5,
    },
}
# A mean below the first figure scores 90, below the second 70, below the third 30, and 0 from there on.
CUTS = {
    "tiempo_medio_aprobacion_pr": ("aprobacion_pr_pct", 1, 1.5, 3),
    "tamano_medio_pr": ("tamano_pr_pct", 300, 400, 600),
    "tiempo_medio_integracion": ("tiempo_integracion_pct", 3, 4, 6),
    "tiempo_medio_construcciones": ("tiempo_construcciones_pct", 20, 35, 45),
    "tiempo_medio_reparacion_builds": ("tiempo_arreglar_construcciones_pct", 60, 120, 180),
}
# For each ratio KPI, the measure that raises it, then the one it is a share of.
RATIOS = {
    "rfo_ok_pct": ("nro_fichas_rfo_ok", "nro_fichas_rfo"),
    "dep_pct": ("nro_sn2_sn1_dependencias", "nro_sn2_sn1"),
    "adopcion_sn2_pct": ("puntaje_total_adopcion_sn2", "sn2_sn1_medidos"),
    "calidad_features_pct": ("nro_features_desplegadas_calidad", "nro_features_desplegadas"),
    "analisis_review_7dias_pct": ("issues_analysis_in_review_menor_7_dias", "issues_analysis_in_review"),
    "historias_fix_version_pct": ("historias_deployed_fix_version", "nro_historias_deployed"),
    "repos_nomenclatura_pct": ("repositorios_activos_nomenclatura_estandar", "total_repositorios_activos"),
    "repos_chimera_pct": ("repositorios_activos_gobernados_chimera", "total_repositorios_activos"),
    "construcciones_correctas_pct": ("ejecuciones_exitosas_pipelines", "ejecuciones_totales_pipelines"),
    "calidad_codigo_pct": ("repositorios_activos_sonarqube_ok", "repositorios_conectados_sonarqube"),
    "items_pruebas_xray_pct": ("items_pruebas_desplegados_xray", "items_desplegados_totales"),
}


def scores(spark, spec, cases):
    """Score one star row for each case, which says what differs from a row whose KPIs are all 0."""
    base = {m: 1e9 if m in CUTS else 0.0 for m in spec.measures} | {whole: 4.0 for _, whole in RATIOS.values() if whole in spec.measures}
    if spec is PRACTITIONER:
        base |= {"total_vulnerabilidades_high": 4.0, "total_lineas_codigo": 1000.0}
    fields = [("fecha", T.DateType()), ("geografia", T.StringType()), ("service1_name", T.StringType()), ("service1_id", T.StringType())]
    schema = T.StructType([T.StructField(*f) for f in [*fields, *((m, T.DoubleType()) for m in spec.measures)]])
    rows = [(dt.date(2025, 1, 1), "X", f"s{i:03}", str(i), *(base | case).values()) for i, case in enumerate(cases)]
    return score_rows(spark.createDataFrame(rows, schema), spec).orderBy("service1_name").collect()


@pytest.mark.parametrize("spec", [PRACTITIONER, CONTINUOUS_INTEGRATION], ids=lambda s: s.short)
def test_weight_of_every_kpi(spark, spec):
    weights = WEIGHTS[spec.name]
    assert list(spec.kpi_names) == list(weights)
    best = {name: {RATIOS[name][0]: 4.0} for name in weights if name in RATIOS}
    best |= {name: {measure: 0.0} for measure, (name, *_) in CUTS.items() if name in weights}
    best |= {"seguridad_pct": {"total_vulnerabilidades_high": 0.0}} if spec is PRACTITIONER else {}
    found = scores(spark, spec, [{}, *best.values()])
    assert found[0]["adopcion_total_pct"] == 0
    for name, row in zip(best, found[1:], strict=True):
        full = 100 if name in RATIOS or name == "seguridad_pct" else 90
        assert {k: row[k] for k in weights if row[k]} == {name: full}
        assert row["adopcion_total_pct"] == round(full * weights[name] / 100, 2)


def test_cuts_of_every_band(spark):
    cases = [(name, measure, at, above, below) for measure, (name, *cuts) in CUTS.items() for at, below, above in zip(cuts, (90, 70, 30), (70, 30, 0), strict=True)]
    found = scores(spark, CONTINUOUS_INTEGRATION, [{measure: float(at) - shift} for _, measure, at, _, _ in cases for shift in (0, 0.01)])
    for k, (name, _, _, above, below) in enumerate(cases):
        assert (found[2 * k][name], found[2 * k + 1][name]) == (above, below)

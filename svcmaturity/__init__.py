"""Service-maturity scoring on Spark.

Two monthly feeds about software services are audited, cleaned, loaded into a
star schema and scored into KPIs, a weighted adoption total and a
certification level; reports answer portfolio and per-service questions.
See :mod:`svcmaturity.plans.queries` for the named jobs.
"""

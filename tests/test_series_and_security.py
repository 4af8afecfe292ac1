"""The split previous-row operator against a plain lag window, and the security ladder."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from svcmaturity.feeds import PRACTITIONER
from svcmaturity.operators.kpis import security_scores
from svcmaturity.operators.series import dealt_in_order, keep_last_n, previous_in_series

SCHEMA = "g string, n string, d date, i string, a bigint, b bigint, v bigint"


def random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append(
            (
                rnd.choice(["X", "Y"]),
                rnd.choice(["hot", "s1", "s2", None]),  # 'hot' stands for a catch-all series with most rows
                dt.date(2024, rnd.randint(1, 4), 1),
                rnd.choice(["1", "2", "10"]),
                rnd.choice([None, 0, 1, 2]),
                rnd.choice([None, 5, 7]),
                rnd.choice([None, 3, 4, 9]),
            )
        )
    rows += rows[: n // 10]  # exact repeats
    return rows


def brute_force(df):
    w = Window.partitionBy("g", "n").orderBy(*[F.col(c).asc_nulls_first() for c in ["d", "i", "a", "b", "v"]])
    return df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("b").over(w).alias("prev_b"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_in_series_matches_lag(spark, seed):
    df = spark.createDataFrame(random_rows(seed, 300), SCHEMA)
    got = previous_in_series(df.repartition(3), ["g", "n"], ["d", "i", "a", "b", "v"], ["v", "b"])
    cols = ["g", "n", "d", "i", "a", "b", "v", "prev_v", "prev_b"]
    expected = sorted(brute_force(df).select(*cols).collect(), key=repr)
    assert sorted(got.select(*cols).collect(), key=repr) == expected
    assert got.count() == df.count()


@pytest.fixture()
def small_ranges(spark):
    """Keep small sorts in as many ranges as large ones would have."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", [4, 5])
def test_previous_in_series_across_ranges(spark, small_ranges, seed):
    # A third of all rows are equal in every column; another third are of one series, month and service.
    hot = [("X", "hot", dt.date(2024, 2, 1), "1", 1, 5, 3)] * 400
    rnd = random.Random(seed)
    warm = [("X", "hot", dt.date(2024, 2, 1), "1", rnd.randint(0, 99), rnd.randint(0, 9), rnd.randint(0, 9)) for _ in range(400)]
    df = spark.createDataFrame(hot + warm + random_rows(seed, 360), SCHEMA)
    order = ["d", "i", "a", "b", "v"]
    parts = dealt_in_order(df, ["g", "n", *order])
    shares = [r["count"] for r in parts.groupBy("_part").count().collect()]
    assert len(shares) > 2 and max(shares) < df.count() / 2
    assert parts.where("n = 'hot' and a = 1 and b = 5").select("_part").distinct().count() > 1
    cols = ["g", "n", *order, "prev_v", "prev_b"]
    got = previous_in_series(df, ["g", "n"], order, ["v", "b"]).select(*cols).collect()
    assert sorted(got, key=repr) == sorted(brute_force(df).select(*cols).collect(), key=repr)


@pytest.mark.parametrize("one_task", [0, 50, 400])
def test_previous_in_series_with_long_and_short_series(spark, small_ranges, one_task):
    df = spark.createDataFrame(random_rows(7, 600), SCHEMA)
    order = ["d", "i", "a", "b", "v"]
    cols = ["g", "n", *order, "prev_v", "prev_b"]
    got = previous_in_series(df, ["g", "n"], order, ["v", "b"], one_task=one_task).select(*cols).collect()
    assert sorted(got, key=repr) == sorted(brute_force(df).select(*cols).collect(), key=repr)


def test_previous_in_series_sorts_short_series_once(spark):
    df = spark.createDataFrame(random_rows(8, 300), SCHEMA)
    plan = previous_in_series(df, ["g", "n"], ["d", "i"], ["v"])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window") == 1 and "Union" not in plan


def test_previous_in_series_computes_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame(random_rows(6, 200), SCHEMA).mapInArrow(counted, SCHEMA)
    previous_in_series(df, ["g"], ["d", "i"], ["v"]).collect()
    assert seen.value == 220


def test_previous_in_series_of_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert previous_in_series(df, ["g"], ["d"], ["v"]).collect() == []


def test_keep_last_n(spark):
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=31 * k), float(k + 1)) for k in range(14)]
    df = spark.createDataFrame(rows, "k string, m date, x double")
    got = keep_last_n(df, ["k"], "m", 12).orderBy("position").collect()
    assert [r["x"] for r in got] == [float(v) for v in range(3, 15)]
    assert [r["position"] for r in got] == list(range(1, 13))


def star_rows(spark, seq):
    """One series of star rows; ``seq`` holds (vulnerabilities, lines) per month."""
    cols = PRACTITIONER.measures
    rows = []
    for k, (v, lines) in enumerate(seq):
        m = {c: (1.0 if c == "puntaje_total_adopcion_sn2" else 1) for c in cols}
        m["total_vulnerabilidades_high"] = v
        m["total_lineas_codigo"] = lines
        rows.append((dt.date(2025, k + 1, 25), 1, 2025, "G", "0010001", "Svc", *[m[c] for c in cols]))
    schema = "fecha date, mes int, anio int, geografia string, service1_id string, service1_name string, " + ", ".join(
        f"{c} {'double' if c == 'puntaje_total_adopcion_sn2' else 'bigint'}" for c in cols
    )
    return spark.createDataFrame(rows, schema)


LADDER = [
    # previous (v, lines) or None, current (v, lines), expected score
    (None, (3, 100000), 100),
    (None, (21, 100000), 0),
    (None, (4, 100000), None),
    (None, (20, 100000), None),
    ((20, 100000), (10, 100000), 100),
    ((20, 100000), (19, 100000), 75),
    ((10, 100000), (10, 100000), 50),
    ((19, 100000), (20, 100000), 25),
    ((10, 100000), (15, 100000), 0),
    ((10, 100000), (9, 100000), 75),  # -9.999999999999995 in doubles
    ((10, 100000), (11, 100000), 25),
    ((10, 100000), (0, 100000), 100),
    ((0, 100000), (10, 100000), None),
    ((10, 0), (10, 100000), None),
    ((10, 100000), (10, 0), None),
    ((10, 100000), (10, None), None),
    ((10, 100000), (None, 100000), None),
]


@pytest.mark.parametrize("previous, current, expected", LADDER)
def test_security_ladder(spark, previous, current, expected):
    seq = ([previous] if previous else []) + [current]
    out = security_scores(star_rows(spark, seq), PRACTITIONER).orderBy("fecha").collect()
    assert out[-1]["seguridad_pct"] == expected
    assert out[-1]["fecha"].day == 1


def test_previous_row_ignores_gaps(spark):
    df = star_rows(spark, [(10, 100000), (10, 100000)]).withColumn(
        "fecha", F.when(F.col("fecha") > F.lit("2025-01-31"), F.lit(dt.date(2025, 9, 25))).otherwise(F.col("fecha"))
    )
    out = security_scores(df, PRACTITIONER).orderBy("fecha").collect()
    assert out[-1]["seguridad_pct"] == 50


def test_grouped_positions_match_row_number(spark):
    from svcmaturity.operators.ordering import grouped_positions, sorted_with_positions

    rnd = random.Random(7)
    # One hot group holds most rows, so it spans many sorted partitions.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randint(0, 500)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(9)
    got = grouped_positions(df, ["g"], [F.col("v").asc()])
    w = Window.partitionBy("g").orderBy("v")
    expected = df.select("g", "v", F.row_number().over(w).alias("position"))
    # Equal values may swap positions, so compare the value at each position.
    assert sorted(got.select("g", "position", "v").collect(), key=repr) == sorted(
        expected.select("g", "position", "v").collect(), key=repr
    )
    _, numbered = sorted_with_positions(df, [F.col("v").asc(), F.col("g").asc_nulls_first()])
    positions = [r["position"] for r in numbered.collect()]
    assert sorted(positions) == list(range(1, 3001))

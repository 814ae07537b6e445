import random

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import sketches
from tests.conftest import tables_dir


def test_heavy_hitters_against_exact_counts(spark):
    rng = random.Random(3)
    # A skewed item mix made up for the test: one item holds a third of the rows.
    items = ["hot"] * 3000 + [f"w{rng.randrange(40)}" for _ in range(4000)] + [f"r{i}" for i in range(2000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    phi, eps = 0.01, 0.002
    got = {r.item: r.count_est for r in sketches.heavy_hitters(df, phi, eps).collect()}
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    n = len(items)
    assert {k for k, v in exact.items() if v > phi * n} <= set(got)
    assert not {k for k, v in exact.items() if v < (phi - eps) * n} & set(got)
    assert all(exact[k] - eps * n <= v <= exact[k] for k, v in got.items())


def test_sample_is_partition_independent(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    keep = sketches.bernoulli_keep(5, 0.1, [F.col("id")])
    a = sorted(r.id for r in df.where(keep).collect())
    b = sorted(r.id for r in df.repartition(9).where(keep).collect())
    assert a == b and 1700 < len(a) < 2300


def test_quantile_is_a_value_near_the_rank(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = sketches.approx_quantiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}).collect()[0]
    assert r.p50 in values and abs(r.p50 - 500) <= 10 and abs(r.p90 - 900) <= 10


def _exact_sql(name):
    from kpiforge.queries.sql_parts import PARSED_CTE, WS

    return {
        "players": "SELECT GameID, count(DISTINCT PlayerID) FROM player_sessions WHERE GameID IS NOT NULL GROUP BY 1",
        "items": f"""WITH {PARSED_CTE} SELECT ltrim(store, {WS}), count(DISTINCT ltrim(item, {WS})) FROM parsed
                     WHERE ltrim(store, {WS}) <> '' AND ltrim(item, {WS}) <> '' GROUP BY 1""",
        "costs": f"""WITH {PARSED_CTE} SELECT ltrim(store, {WS}), cost_value FROM valid
                     WHERE ltrim(store, {WS}) <> '' AND isfinite(cost_value)""",
        "lines": f"""WITH {PARSED_CTE} SELECT ltrim(item, {WS}), count(*) FROM parsed
                     WHERE ltrim(store, {WS}) <> '' AND ltrim(item, {WS}) <> '' GROUP BY 1""",
    }[name]





@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_queries_meet_their_error_bounds(spark, scale):
    import bisect
    from collections import defaultdict

    from kpiforge.queries import sketches as q
    from tests.conftest import tables_dir
    from tests.frames import duck_rows

    folder = tables_dir(scale)
    for fn, sql in [(q.approx_distinct_players_by_game, "players"), (q.approx_distinct_items_by_store, "items")]:
        got = {r[0]: r[1] for r in fn(spark, folder).collect()}
        exact = dict(duck_rows(folder, _exact_sql(sql))[1])
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    values = defaultdict(list)
    for store, v in duck_rows(folder, _exact_sql("costs"))[1]:
        values[store].append(v)
    for r in q.approx_median_sale_by_store(spark, folder).collect():
        xs = sorted(values[r.store])
        n = len(xs)
        lo, hi = bisect.bisect_left(xs, r.median_est), bisect.bisect_right(xs, r.median_est)
        assert r.median_est in xs and lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1
    counts = dict(duck_rows(folder, _exact_sql("lines"))[1])
    n = sum(counts.values())
    hh = {r.item: r.count_est for r in q.approx_heavy_hitter_items(spark, folder).collect()}
    assert {k for k, v in counts.items() if v > 0.002 * n} <= hh.keys()
    assert not {k for k, v in counts.items() if v < 0.0015 * n} & hh.keys()
    assert all(abs(v - counts[k]) <= 0.0005 * n for k, v in hh.items())


def test_sample_does_not_depend_on_the_files(spark, scratch):
    from kpiforge.queries import sketches as queries
    from kpiforge.sources.tables import read_player_sessions

    rows = read_player_sessions(spark, tables_dir("sf0.01"))
    found = []
    for files in (1, 8):
        folder = f"{scratch}/in{files}"
        rows.repartition(files).write.parquet(f"{folder}/player_sessions.parquet")
        found.append(queries.sampled_session_metrics(spark, folder).first().sampled_rows)
    assert found[0] == found[1] == queries.sampled_session_metrics(spark, tables_dir("sf0.01")).first().sampled_rows

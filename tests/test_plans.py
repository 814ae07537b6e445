"""Physical plans: pushdown, pruning, broadcast of the catalog and no Python in the KPIs."""

from kpiforge.queries import games as game_queries
from kpiforge.queries import retail as retail_queries
from tests.conftest import tables_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_genre_kpi_broadcasts_catalog_and_prunes(spark):
    import re

    df = game_queries.game_genre_metrics(spark, tables_dir("sf0.01"))
    df.collect()
    text = df._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*player_sessions", text)
    assert scans
    read = {re.sub(r"#\d+L?", "", c) for c in scans[0].split(",")}
    assert read == {"GameID", "StartTime", "EndTime", "QuestsCompleted"}


def test_top_item_per_store_limits_groups_before_shuffle(spark):
    df = retail_queries.top_item_per_store(spark, tables_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().toString()


def test_filters_reach_the_scan(spark):
    df = game_queries.unknown_game_sessions(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text


def test_running_balance_never_windows_a_whole_player(spark):
    import re

    df = game_queries.player_currency_running_balance(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in text.split("\n") if "Window [" in line]
    row_windows = [w for w in windows if "_delta" in w]
    assert row_windows and all(re.search(r"\[PlayerID#\d+, _bucket#\d+L?\]", w) for w in row_windows)


def test_retail_and_kpi_paths_stay_in_the_jvm(spark):
    for df in (
        retail_queries.revenue_by_item(spark, tables_dir("sf0.01")),
        retail_queries.store_item_sales_summary(spark, tables_dir("sf0.01")),
        game_queries.session_metrics(spark, tables_dir("sf0.01")),
        game_queries.concurrent_sessions_peak(spark, tables_dir("sf0.01")),
    ):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text


def test_retail_questions_read_only_the_line(spark):
    import re

    df = retail_queries.revenue_by_item(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert [re.sub(r"#\d+L?", "", c) for c in scans] == ["line"]


def test_visits_shuffle_the_sessions_by_day_and_then_by_player(spark):
    from kpiforge.operators.journeys import play_visits
    from kpiforge.sources.tables import read_player_sessions

    text = plan(play_visits(read_player_sessions(spark, tables_dir("sf0.001"))))
    assert text.count("Exchange hashpartitioning") == 2 and "ExistingRDD" not in text

"""Streams over export files built here end with the batch answers, across stops and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import games, retail, sessions
from kpiforge.sources.tables import read_game_catalog, read_player_sessions
from kpiforge.streaming import purchases as purchase_streams
from kpiforge.streaming import sessions as session_streams
from tests.conftest import tables_dir
from tests.frames import assert_same_rows
from tests.stops import with_stops
from tests.test_jobs import write_log
from tests.test_retail_golden import GOLDEN_LINES


def in_export_order(folder):
    """Give the export files modification times in their ExportedAt order, oldest first."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """sf0.001 session records split into five export files in ExportedAt order."""
    folder = str(tmp_path_factory.mktemp("exports"))
    (
        read_player_sessions(spark, tables_dir("sf0.001"))
        .repartitionByRange(5, "ExportedAt")
        .sortWithinPartitions("ExportedAt")
        .write.mode("overwrite")
        .parquet(folder)
    )
    in_export_order(folder)
    return folder


def test_kpi_streams_equal_batch(spark, exports, scratch):
    batch_clean = games.clean_activities(read_player_sessions(spark, tables_dir("sf0.001")))
    catalog = read_game_catalog(spark, tables_dir("sf0.001"))
    for kpi, expected in [
        ("session_metrics", games.session_metrics(batch_clean)),
        ("player_level_metrics", games.player_level_metrics(batch_clean)),
        ("game_genre_metrics", games.game_genre_metrics(batch_clean, games.clean_games(catalog))),
    ]:
        got = session_streams.run_kpi_stream(
            spark, exports, kpi, os.path.join(scratch, kpi), os.path.join(scratch, kpi + "-cp"), catalog, files_per_batch=2
        )
        assert_same_rows(got.collect(), expected.collect())


def test_restarted_kpi_stream_equals_one_run(spark, exports, scratch):
    from kpiforge.plans.game_kpis import stack_kpis

    catalog = read_game_catalog(spark, tables_dir("sf0.001"))
    outputs = session_streams.run_session_kpis(
        spark, exports, catalog, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), run=with_stops(3)
    )
    batch = games.clean_activities(read_player_sessions(spark, tables_dir("sf0.001")))
    expected = games.session_metrics(batch).collect()[0]
    got = {r.metric: r.value for r in stack_kpis(spark, outputs).collect() if r.report == "session_metrics"}
    assert got == expected.asDict()


def test_upsert_stream_equals_batch_upsert(spark, exports, scratch):
    got = session_streams.run_upsert_stream(
        spark, exports, os.path.join(scratch, "t"), os.path.join(scratch, "cp"), run=with_stops(2)
    )
    expected = sessions.upsert_sessions(read_player_sessions(spark, tables_dir("sf0.001"))).select(*got.columns)
    assert_same_rows(got.collect(), expected.collect())


def test_hourly_starts_respects_lateness(spark, scratch):
    base = dt.datetime(2026, 10, 1, 10, 0, 0)
    # Made-up records: one on time, one 5 h late, one 7 h late, one with a bad start.
    rows = [
        ("p1", "2026-10-01T10:15:00", base + dt.timedelta(hours=1)),
        ("p2", "2026-10-01T10:20:00", base + dt.timedelta(hours=6)),
        ("p3", "2026-10-01T10:25:00", base + dt.timedelta(hours=8)),
        ("p1", "2026-10-01T10:30:00", base + dt.timedelta(hours=8)),
        ("p4", "bad", base + dt.timedelta(hours=8)),
        ("p5", "2026-10-01T17:00:00", base + dt.timedelta(hours=8)),
    ]
    folder = os.path.join(scratch, "exports")
    df = spark.createDataFrame(rows, "PlayerID string, StartTime string, ExportedAt timestamp")
    for col in read_player_sessions(spark, tables_dir("sf0.001")).columns:
        if col not in df.columns:
            df = df.withColumn(col, F.lit(None))
    full = df.select(*read_player_sessions(spark, tables_dir("sf0.001")).schema.fieldNames())
    full = spark.createDataFrame(full.collect(), read_player_sessions(spark, tables_dir("sf0.001")).schema)
    full.repartitionByRange(3, "ExportedAt").sortWithinPartitions("ExportedAt").write.parquet(folder)
    in_export_order(folder)
    got = session_streams.run_hourly_starts_stream(
        spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), files_per_batch=1
    ).collect()
    by_window = {r.window_start.hour: (r.session_rows, r.players) for r in got}
    assert by_window == {10: (2, 2), 17: (1, 1)}


def test_hourly_starts_keep_records_that_share_an_export_time(spark, scratch):
    schema = read_player_sessions(spark, tables_dir("sf0.001")).schema
    exported = dt.datetime(2026, 10, 1, 11)
    folder = os.path.join(scratch, "exports")
    for i in range(5):
        # Made-up records, one per file and batch; only the fields that count are set.
        values = {"PlayerID": f"p{i}", "SessionID": f"s{i}", "StartTime": "2026-10-01T10:15:00", "ExportedAt": exported}
        row = tuple(values.get(name) for name in schema.fieldNames())
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    got = session_streams.run_hourly_starts_stream(
        spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), files_per_batch=1
    ).collect()
    assert [(r.session_rows, r.players) for r in got] == [(5, 5)]


def test_a_carriage_return_inside_an_item_is_kept_by_batch_stream_and_report(spark, scratch):
    from kpiforge.plans.retail_reports import read_answer, run_retail_reports
    from kpiforge.sources.purchase_files import read_purchase_lines

    log = os.path.join(scratch, "log")
    write_log(log, {"incoming/2024-03-01/till-1.tsv": ["2024-03-01\t10:00\tA\tred\rbox\t2.50\tCash"]})
    lines = read_purchase_lines(spark, log)
    written = run_retail_reports(spark, lines, os.path.join(scratch, "reports"))
    stream = purchase_streams.run_retail_stream(
        spark, os.path.join(log, "*", "*", "*"), "q1", os.path.join(scratch, "q1"), os.path.join(scratch, "cp")
    )
    for answer in (retail.revenue_by_item(retail.parse_purchases(lines)), stream, read_answer(spark, written["q1"], "q1")):
        assert [(r.item, r.total_sales) for r in answer.collect()] == [("red\rbox", 2.5)]


def test_retail_streams_and_ingest_equal_batch(spark, scratch):
    log = os.path.join(scratch, "log")
    files = {f"incoming/2024-03-0{i}/till-0000{i}.tsv": GOLDEN_LINES[i * 3:(i + 1) * 3] for i in range(5)}
    write_log(log, files)
    glob = os.path.join(log, "*", "*", "*")
    lines = spark.createDataFrame([(line,) for line in GOLDEN_LINES], "line string")
    parsed = retail.parse_purchases(lines)
    for q, op in [("q1", retail.revenue_by_item), ("q3", retail.avg_sale_by_store), ("q4", retail.top_item_per_store)]:
        got = purchase_streams.run_retail_stream(spark, glob, q, os.path.join(scratch, q), os.path.join(scratch, q + "cp"))
        assert_same_rows(got.select(*op(parsed).columns).collect(), op(parsed).collect())
    table = purchase_streams.run_file_ingest(
        spark, glob, log, os.path.join(scratch, "tbl"), os.path.join(scratch, "rej"), os.path.join(scratch, "icp"), run=with_stops(2)
    )
    assert table.count() == parsed.count()
    assert table.select("file_name", "byte_offset").distinct().count() == parsed.count()


def test_loading_files_again_adds_only_new_ones_whatever_their_age(spark, scratch):
    log, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    glob = os.path.join(log, "*")
    # Made-up lines: a sale, one with an invalid date and cost, and one that is no sale.
    write_log(log, {"one.tsv": ["2024-03-01\t10:00\tA\tpen\t2.50\tCash", "2024-02-31\t10:00\tA\tpen\tn/a\tCash", "\ta\t "]})
    purchase_streams.load_purchases(spark, glob, log, out)
    write_log(log, {"two.tsv": ["x"]})
    os.utime(os.path.join(log, "two.tsv"), (1_000_000_000, 1_000_000_000))
    for _ in range(2):
        sales, rejects = purchase_streams.load_purchases(spark, glob, log, out)
        assert sorted((r.byte_offset, str(r.sale_date), r.cost, r.cost_value) for r in sales.collect()) == [
            (0, "2024-03-01", "2.50", 2.5),
            (33, "None", "n/a", None),
        ]
        assert sorted(map(tuple, rejects.collect())) == [("one.tsv", 65, "\ta\t "), ("two.tsv", 0, "x")]


def test_streams_with_no_files_give_empty_tables(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    assert session_streams.run_upsert_stream(
        spark, exports, os.path.join(scratch, "t"), os.path.join(scratch, "cp1")
    ).count() == 0
    assert session_streams.run_hourly_starts_stream(
        spark, exports, os.path.join(scratch, "h"), os.path.join(scratch, "cp2")
    ).count() == 0
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    assert purchase_streams.run_file_ingest(
        spark, os.path.join(logs, "*"), logs, os.path.join(scratch, "i"), os.path.join(scratch, "r"),
        os.path.join(scratch, "cp3"),
    ).count() == 0


def test_update_log_snapshot_reads_the_same(spark, scratch):
    from kpiforge.streaming.runner import UpdateLog, snapshot

    log = UpdateLog(os.path.join(scratch, "log"), ["k"], [F.col("v").desc()])
    log.write(spark.createDataFrame([("a", 1), ("b", 5)], "k string, v long"), 0)
    log.write(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    based = snapshot(spark, log, os.path.join(scratch, "snap"))
    assert sorted(map(tuple, based.read(spark).collect())) == sorted(map(tuple, log.read(spark).collect()))
    log.write(spark.createDataFrame([("b", 2), ("c", 7)], "k string, v long"), 2)
    assert sorted(map(tuple, based.read(spark).collect())) == [("a", 3), ("b", 5), ("c", 7)]
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 3), ("b", 5), ("c", 7)]

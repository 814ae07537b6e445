"""Jobs and sinks: files in, files out, read back; reruns and existing folders."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge import schemas
from kpiforge.plans import game_kpis, retail_reports
from kpiforge.plans.session_facts import load_session_facts, stack_facts
from kpiforge.queries import games as game_queries
from kpiforge.sources.purchase_files import read_purchase_files, read_purchase_lines
from kpiforge.sources.tables import MissingColumnError, read_game_catalog, read_player_sessions, table_path
from kpiforge.sources.formats import read_csv_table, read_tsv, write_csv_table, write_tsv
from tests.conftest import tables_dir
from tests.test_retail_golden import GOLDEN_LINES


def write_log(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_retail_reports_from_text_files(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(log, {"incoming/2024-03-01/till-00000.tsv": GOLDEN_LINES[:7], "incoming/2024-03-02/till-00001.tsv": GOLDEN_LINES[7:]})
    lines = read_purchase_lines(spark, log)
    assert lines.count() == len(GOLDEN_LINES)
    assert {r.file_name for r in lines.collect()} == {"incoming/2024-03-01/till-00000.tsv", "incoming/2024-03-02/till-00001.tsv"}
    out = os.path.join(scratch, "out")
    written = retail_reports.run_retail_reports(spark, lines, out)
    stacked = {(r.report, r.store, r.item): r.value for r in retail_reports.stack_answers(spark, written).collect()}
    assert stacked[("q1", None, "Books")] == 50.0
    assert stacked[("q2", None, "Books")] == 50.0
    assert stacked[("q3", "Boston", None)] == 22.75
    assert stacked[("q4", "Chicago", "Garden")] == 1.0
    with pytest.raises(Exception):
        retail_reports.run_retail_reports(spark, lines, out)


def test_offsets_of_a_file_read_in_splits(spark, scratch):
    root = os.path.join(scratch, "day 1+é%20")
    # Made-up lines with multi-byte letters, an empty line and a blank one.
    lines = ["é\tx", "", "   ", "z"] + [f"{i}\t{'ü' * (i % 50)}" for i in range(300)]
    files = {"a b/c+d é.tsv": lines, "small.tsv": lines[:4]}
    write_log(root, files)
    expected = []
    for name, content in files.items():
        at = 0
        for line in content:
            expected.append((name, at, line))
            at += len(line.encode()) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_purchase_files(spark, root)
        assert got.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, got.collect())) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_ordered_answers_are_numbered_through_all_files_and_checked(spark, scratch):
    def answer(name, *parts):
        write_log(os.path.join(scratch, name), {f"part-{i:05d}": lines for i, lines in enumerate(parts)})
        return retail_reports.read_ordered_answer(spark, os.path.join(scratch, name), "q3")

    good = answer("good", ["A\t1.0", "B\t2.0"], [], ["a\t3.0"])
    assert sorted((r.pos, r.store, r.avg_sale) for r in good.collect()) == [(1, "A", 1.0), (2, "B", 2.0), (3, "a", 3.0)]
    with pytest.raises(ValueError, match="line 3"):
        answer("across", ["A\t1.0", "C\t2.0"], ["B\t3.0"])
    with pytest.raises(ValueError, match="line 2"):
        answer("repeated", ["A\t1.0", "A\t2.0"])


def test_tsv_round_trip_keeps_special_values(spark, scratch):
    schema = T.StructType([T.StructField("store", T.StringType()), T.StructField("avg_sale", T.DoubleType())])
    rows = [("A", float("nan")), ("B", float("inf")), ("C", float("-inf")), ("D", 12345678.9), (None, 1.5), ("E", None)]
    path = os.path.join(scratch, "tsv")
    write_tsv(spark.createDataFrame(rows, schema), path)
    back = {r.store: r.avg_sale for r in read_tsv(spark, path, schema).collect()}
    assert math.isnan(back["A"]) and back["B"] == math.inf and back["C"] == -math.inf
    assert back["D"] == 12345678.9 and back[None] == 1.5 and back["E"] is None
    with pytest.raises(Exception):
        write_tsv(spark.createDataFrame(rows, schema), path)


def test_csv_round_trip_keeps_microseconds_and_spaces(spark, scratch):
    df = game_queries.parse_session_times(spark, tables_dir("sf0.001"))
    path = os.path.join(scratch, "csv")
    write_csv_table(df, path)
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = spark.read.text(path).where(F.col("value").startswith("SessionID")).count()
    assert header >= 1


def test_csv_reads_by_header_name_and_fails_on_missing(spark, scratch):
    catalog = spark.read.parquet(table_path(tables_dir("odd"), "game_catalog"))
    path = os.path.join(scratch, "games")
    write_csv_table(catalog.select(*reversed(catalog.columns)), path)
    back = read_csv_table(spark, path, schemas.GAME_CATALOG)
    assert back.columns == catalog.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, catalog.collect()), key=str)
    bad = os.path.join(scratch, "bad")
    write_csv_table(catalog.drop("Genre"), bad)
    with pytest.raises(MissingColumnError):
        read_csv_table(spark, bad, schemas.GAME_CATALOG)


def test_game_kpi_job_writes_three_outputs_and_reruns(spark, scratch):
    folder = tables_dir("sf0.01")
    out = os.path.join(scratch, "kpis")
    written = game_kpis.run_game_kpis(spark, table_path(folder, "game_catalog"), table_path(folder, "player_sessions"), out)
    assert sorted(os.path.basename(p) for p in written.values()) == sorted(game_kpis.OUTPUT_NAMES.values())
    first = sorted(map(tuple, game_kpis.stack_kpis(spark, written).collect()), key=str)
    game_kpis.run_game_kpis(spark, table_path(folder, "game_catalog"), table_path(folder, "player_sessions"), out)
    again = sorted(map(tuple, game_kpis.stack_kpis(spark, written).collect()), key=str)
    assert first == again
    direct = game_queries.game_genre_metrics(spark, folder).collect()
    genre = {(r.grp, r.metric): r.value for r in game_kpis.stack_kpis(spark, written).collect() if r.report == "game_genre_metrics"}
    for r in direct:
        assert genre[(r.Genre, "Avg_SessionDuration_minutes")] == r.Avg_SessionDuration_minutes
        assert genre[(r.Genre, "Total_QuestsCompleted")] == float(r.Total_QuestsCompleted)


def test_job_fails_on_missing_column(spark, scratch):
    sessions = spark.read.parquet(table_path(tables_dir("sf0.001"), "player_sessions")).drop("Level")
    path = os.path.join(scratch, "sessions")
    sessions.write.parquet(path)
    with pytest.raises(MissingColumnError):
        game_kpis.run_game_kpis(spark, table_path(tables_dir("sf0.001"), "game_catalog"), path, os.path.join(scratch, "o"))


def test_generate_then_run_the_kpi_job_on_csv(spark, scratch):
    from kpiforge.__main__ import main

    data = os.path.join(scratch, "data")
    written = main(["generate", "--out", data, "--games", "12", "--sessions", "2000", "--seed", "4", "--as-of", "2026-11-15"])
    games = read_csv_table(spark, written["games"], schemas.GAME_CATALOG)
    assert games.count() == 12
    inferred = read_csv_table(spark, written["activities"])
    assert inferred.count() == 2000 and dict(inferred.dtypes)["Level"] == "int"
    sessions_back = read_csv_table(spark, written["activities"], schemas.SESSION_RECORD)
    assert sessions_back.where(F.month("StartTime") != 11).count() == 0
    out = os.path.join(scratch, "kpis")
    kpis = main(["game-kpis", "--games", written["games"], "--sessions", written["activities"], "--out", out])
    stacked = game_kpis.stack_kpis(spark, kpis).collect()
    levels = {r.grp for r in stacked if r.report == "player_level_metrics"}
    assert levels == {"Beginner", "Mid-Level", "Advanced", "Unknown"}
    genres = {r.grp for r in stacked if r.report == "game_genre_metrics"}
    assert genres <= {"MMO", "FPS", "RPG", "Adventure", "Strategy"}


def test_retail_reports_command_line(spark, scratch):
    from kpiforge.__main__ import main

    log = os.path.join(scratch, "log")
    write_log(log, {"incoming/2024-03-01/till-00000.tsv": GOLDEN_LINES})
    written = main(["retail-reports", "--log", log, "--out", os.path.join(scratch, "out")])
    q4 = {(r.store, r.item, r.sales_count) for r in retail_reports.read_answer(spark, written["q4"], "q4").collect()}
    assert q4 == {("Austin", "Toys", 2), ("Boston", "Music", 2), ("Chicago", "Garden", 1)}


def test_sizing_settings_scale_with_input():
    from kpiforge.session import sizing_conf

    small, large = sizing_conf(1 << 30), sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20) + 1
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_a_refused_rerun_changes_no_file_and_rejects_keep_their_tabs(spark, scratch):
    from kpiforge.plans.retail_reports import run_retail_reports

    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(out) for f in fs}

    out = os.path.join(scratch, "reports")
    lines = spark.createDataFrame([("f", 0, "only\tthree\tfields "), ("f", 20, "2024-03-01\t10:00\tA\tx\t1.00\tCash")], "file_name string, byte_offset long, line string")
    written = run_retail_reports(spark, lines, out)
    assert [(r.byte_offset, r.line) for r in spark.read.parquet(written["rejects"]).collect()] == [(0, "only\tthree\tfields ")]
    before = files()
    with pytest.raises(FileExistsError):
        run_retail_reports(spark, lines.limit(1), out)
    assert files() == before


def test_session_facts_follow_corrections_and_the_catalog(spark, scratch):
    catalog = read_game_catalog(spark, tables_dir("sf0.001"))
    records = read_player_sessions(spark, tables_dir("sf0.001"))
    game = catalog.select("GameID").first()[0]
    known = {"GameID": game, "PlayerID": "p", "EndTime": "2026-10-01T12:00:00"}

    def load(run, games, *sessions):
        # Made-up records; only the fields that count are set.
        rows = [tuple((known | s).get(name) for name in records.columns) for s in sessions]
        exports = spark.createDataFrame(rows, records.schema)
        written = load_session_facts(spark, exports, games, os.path.join(scratch, "table"), os.path.join(scratch, run))
        return sorted((r.SessionID, r.status, str(r.day)) for r in stack_facts(spark, written).collect())

    first = dt.datetime(2026, 10, 2)
    bad = {"SessionID": "a", "StartTime": "N/A", "ExportedAt": first}
    good = {"SessionID": "b", "StartTime": "2026-10-01T10:00:00", "ExportedAt": first}
    without = catalog.where(F.col("GameID") != game)
    assert load("1", without, bad, good) == [("a", "bad_start", "None"), ("b", "unknown_game", "2026-10-01")]
    corrected = bad | {"StartTime": "2026-09-30T23:00:00", "ExportedAt": first + dt.timedelta(days=1)}
    expected = [("a", "loaded", "2026-09-30"), ("b", "loaded", "2026-10-01")]
    assert load("2", catalog, corrected) == expected
    assert load("3", catalog, corrected, bad) == expected

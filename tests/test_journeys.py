"""Visits, game scores, game paths and level breaks against plain versions of their rules."""

from itertools import combinations

import numpy as np
import pytest

from kpiforge.operators import journeys, refunds, retail, sales_patterns
from tests.frames import assert_same_rows
from tests.test_plans import plan


def test_game_scores_solve_their_equations(spark):
    rng = np.random.default_rng(3)
    flows = rng.integers(0, 50, (12, 12)) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(flows, 0)
    # Nobody leaves games 3 and 7; game 5 is only left.
    flows[[3, 7]] = 0
    flows[:, 5] = 0
    rows = [(f"g{i}", f"g{j}", int(flows[i, j])) for i, j in zip(*np.nonzero(flows))]
    found = dict(journeys.game_destination_rank(spark.createDataFrame(rows, "from_game string, to_game string, switches long")).collect())

    games = sorted(found)
    n = len(games)
    share = np.array([[flows[int(a[1:]), int(b[1:])] for a in games] for b in games], float)
    out = share.sum(axis=0)
    share = np.where(out > 0, share / np.maximum(out, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    assert [found[g] for g in games] == pytest.approx(expected.tolist(), rel=1e-4)
    assert journeys.game_destination_rank(spark.createDataFrame([], "from_game string, to_game string, switches long")).isEmpty()


def follows(path, games) -> bool:
    rest = iter(path)
    return all(g in rest for g in games)


def test_common_paths_are_all_sequences_of_enough_players(spark):
    paths = ["abcab", "acb", "bacb", "ab", "c", "abab", "ca", "", "abc", "b"]
    frame = spark.createDataFrame([(str(i), list(p)) for i, p in enumerate(paths) if p], "PlayerID string, games array<string>")
    found = {"".join(r.games): r.players for r in journeys.common_game_paths(frame, 0.3).collect()}
    parts = {"".join(p[i] for i in at) for p in paths for k in range(2, len(p) + 1) for at in combinations(range(len(p)), k)}
    counts = {part: sum(follows(p, part) for p in paths) for part in parts}
    # Nine players have a path, so three are the least that make 30 percent.
    assert found == {part: n for part, n in counts.items() if n >= 3}


def test_paths_write_successive_games_once(spark):
    rows = [("p", g, f"s{i}", f"2026-10-{day:02d}T00:00:00", "x") for i, (g, day) in enumerate([("b", 3), ("a", 1), ("a", 2), (None, 2), ("a", 4)])]
    frame = spark.createDataFrame(rows, "PlayerID string, GameID string, SessionID string, StartTime string, EndTime string")
    assert [tuple(r) for r in journeys.game_paths(frame).collect()] == [("p", ["a", "b", "a"])]


def divisions(n, least):
    """All ways to cut n places into segments of at least ``least``."""
    for count in range(n // least):
        for cuts in combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                yield list(cuts)


def test_breaks_have_the_lowest_loss():
    rng = np.random.default_rng(5)
    for trial in range(60):
        n = int(rng.integers(6, 15))
        values = rng.normal(0, 1, n) + np.repeat(rng.normal(0, 4, n), 4)[:n]
        penalty = np.mean(np.diff(values) ** 2) * np.log(n)

        def loss(cuts):
            return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + penalty * len(cuts)

        assert sales_patterns.level_breaks(values, 3) == min(divisions(n, 3), key=loss)
        assert sales_patterns.level_breaks(values * 1000, 3) == sales_patterns.level_breaks(values, 3)
    assert sales_patterns.level_breaks(np.full(30, 0.1)) == []
    assert sales_patterns.level_breaks(np.repeat([1.0, 9.0], 7)) == [7]
    assert sales_patterns.level_breaks(np.repeat([1.0, 9.0], 6)) == []


def test_refunds_find_their_sale_across_ranges(spark):
    rng = np.random.default_rng(9)
    lines, plain, expected = [], [], []
    for i in range(600):
        # One item holds most lines, so it is spread over several ranges.
        item = "hot" if rng.random() < 0.8 else f"i{rng.integers(3)}"
        cost = round(float(rng.integers(1, 400)) * (1 if rng.random() < 0.7 else -1) / 4, 2)
        day = 1 + i // 30
        plain.append((item, cost, day, i))
        lines.append(("f", i, f"2026-10-{day:02d}\t10:{i % 30:02d}\tshop\t{item}\t{cost}\tCash"))
    for item, cost, day, i in plain:
        if cost < 0:
            sale = max((p for p in plain[:i] if p[0] == item and p[1] >= -cost), key=lambda p: p[3], default=None)
            expected.append(("f", i, "shop", item, -cost, *(("f", sale[3], day - sale[2]) if sale else (None,) * 3)))
    parsed = retail.parse_purchases(spark.createDataFrame(lines, "file_name string, byte_offset long, line string"))
    # These few rows would otherwise be put into one range.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = refunds.refund_matches(parsed).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows([tuple(r) for r in found], expected)


def test_refunds_of_odd_lines(spark):
    # Made-up lines with odd spaces, costs, dates and times; the last one comes twice.
    odd = [
        "2026-10-01\t10:00\t shop\tpen\t5\tCash",
        "2026-10-01\t10:01\tshop\t pen\t-inf\tCash",
        "2026-10-01\t10:02\tshop\tpen\t-nan\tCash",
        "2026-10-01\t10:03\tshop\tpen\t-0\tCash",
        "2026-10-01\t10:04\tshop\tpen\tn-a\tCash",
        "2026-02-30\t10:05\tshop\tpen\t9\tCash",
        "2026-10-01\t24:00\tshop\tpen\t9\tCash",
        "2026-10-01\t10:06\tshop\tpen\tinf\tCash",
        "2026-10-01\t10:07\tshop\t \t-1\tCash",
        "2026-10-01\t10:08\tshop\tcup\t1e-2\tCash",
        "no sale",
        None,
        "2026-10-02\t10:09\tshop\tpen\t -5e0 \tCard",
        "2026-10-02\t10:09\tshop\tpen\t-.5\tCard",
        "2026-10-02\t10:09\tshop\tpen\t-.5\tCard",
    ]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(odd)], "file_name string, byte_offset long, line string")
    found = refunds.refund_matches(retail.parse_purchases(lines)).collect()
    assert_same_rows([tuple(r) for r in found], [("f", i, "shop", "pen", x, "f", 0, 1) for i, x in ((12, 5.0), (13, 0.5), (14, 0.5))])
    assert refunds.refund_matches(retail.parse_purchases(lines.where("byte_offset < 12"))).isEmpty()


def test_lines_of_items_without_refunds_are_neither_checked_nor_shuffled(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    checkpoint = frame.checkpoint

    def watched(self, *args, **options):
        plans.append(plan(self))
        return checkpoint(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", watched)
    rows = [("f", i, f"2026-10-01\t10:00\tshop\ti{i}\t{cost}\tCash") for i, cost in enumerate([3, -2, 1])]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    assert refunds.refund_matches(retail.parse_purchases(lines)).count() == 1
    assert "LeftSemi" in plans[0] and "hashpartitioning" not in plans[0] and "RLIKE" not in plans[0]

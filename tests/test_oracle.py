"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from kpiforge.queries import games as game_queries
from kpiforge.queries import jobs as job_queries
from kpiforge.queries import journeys as journey_queries
from kpiforge.queries import retail as retail_queries
from tests.conftest import tables_dir
from tests.frames import assert_same_rows, duck_rows

CASES = []
for module in (retail_queries, game_queries, job_queries, journey_queries):
    for attr in sorted(dir(module)):
        if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
            CASES.append((module, attr[:-4].lower(), attr))

# Catalog copies of a GameID may differ in Genre or Game_Length in the odd
# tables, where either copy may apply; those results are not fixed there.
NOT_FIXED_ON_ODD = {"game_genre_metrics", "join_sessions_games", "level_band_by_genre", "run_game_kpis", "run_session_facts"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql_name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_reference_sql(spark, scale, module, name, sql_name):
    if scale == "odd" and name in NOT_FIXED_ON_ODD:
        pytest.skip("result depends on which catalog copy survives")
    folder = tables_dir(scale)
    df = getattr(module, name)(spark, folder)
    cols, expected = duck_rows(folder, getattr(module, sql_name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)

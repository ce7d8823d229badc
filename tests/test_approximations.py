"""Test that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from tests.comparison import assert_matches_sql, connect_duckdb, collect_rows
from tests.leagues import SEASON, write_tables
from touchline.plans import accuracy, ownership, ownership_sql, squads
from touchline.plans.shared_sql import MANAGER_CTES, PLAYER_CTES


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {}
    with connect_duckdb(data_dir) as connection:
        for measure in accuracy.QUANTILE_MEASURES:
            groups = connection.sql(f"""WITH {PLAYER_CTES}
                SELECT season, position, list({measure} ORDER BY {measure})
                FROM weekly JOIN players USING (season, player_id)
                WHERE position IS NOT NULL AND {measure} IS NOT NULL GROUP BY ALL""")
            exact |= {
                (season, position, measure): values
                for season, position, values in groups.fetchall()
            }
    estimates = sorted(collect_rows(accuracy.approx_feature_quantiles(spark, data_dir)))
    assert [row[:4] for row in estimates] == [
        (*key, pct) for key in sorted(exact) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for *key, pct, count, estimate in estimates:
        values = exact[tuple(key)]
        assert count == len(values) and estimate in values
        assert 100 * bisect_left(values, estimate) <= (pct + 1) * count
        assert 100 * bisect_right(values, estimate) >= (pct - 1) * count


def test_manager_percentiles_are_within_one_percentage_point(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(
            f"""WITH {MANAGER_CTES}
            SELECT manager_id, season, round(list_sum(max(xp, 11)) + max(xp), 6) FROM full_squads GROUP BY ALL"""
        ).fetchall()
    estimates = collect_rows(squads.approx_manager_percentile(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for season in {row[1] for row in estimates}:
        season_rows = sorted(row[2:] for row in estimates if row[1] == season)
        scores = [score for score, _ in season_rows]
        assert all(
            low[1] <= high[1] and (low[0] < high[0] or low == high)
            for low, high in pairwise(season_rows)
        )
        for score, percentile in season_rows:
            lower_pct, upper_pct = (
                100 * bisect_fn(scores, score) / len(scores)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert lower_pct - 1 <= percentile <= upper_pct + 1


def test_distinct_owners_are_exact_at_low_cardinality(spark, data_dir):
    assert_matches_sql(
        ownership.approx_distinct_owners(spark, data_dir),
        ownership_sql.EXACT_OWNERS_TO_DATE,
        data_dir,
    )


def test_high_cardinality_owner_estimates_are_accurate_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    body = (
        '{"picks":['
        + ",".join(f'{{"element":{player}}}' for player in range(15))
        + "]}"
    )
    base_response = {"season": SEASON, "http_status": 200, "body": body}
    responses = [
        base_response
        | {"response_id": 2 * manager_id + gw, "manager_id": manager_id, "gw": gw}
        for gw, manager_ids in ((1, range(20_000)), (2, range(15_000, 30_000)))
        for manager_id in manager_ids
    ]
    baseline, with_duplicates = (
        sorted(
            collect_rows(
                ownership.approx_distinct_owners(
                    spark, write_tables(tmp_path / name, squad_responses=rows)
                )
            )
        )
        for name, rows in (
            ("once", responses),
            ("repeated", responses[::-1] + responses[::7]),
        )
    )
    assert baseline == with_duplicates
    assert [row[-1] for row in baseline] == pytest.approx(
        [20_000, 30_000] * 15, rel=0.05
    )

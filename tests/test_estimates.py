"""Approximate jobs against exact answers computed by DuckDB on the same tables."""

from __future__ import annotations

import math

import pytest

from cdrlake.plans import estimates as ES
from cdrlake.plans.records import with_records
from tests.conftest import duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_for(folder)


def test_distinct_callers_by_station_month_within_five_percent(spark, folder, con):
    got = {(r.report_month, r.station_id): (r.n_records, r.n_callers_est)
           for r in ES.approx_distinct_callers_by_station_month(spark, folder).collect()}
    exact = con.execute(with_records("""
        SELECT strftime(file_date, '%Y-%m'), station_id, count(*), count(DISTINCT caller_prefix_full)
        FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2""")).fetchall()
    assert len(got) == len(exact)
    for month, station, n, callers in exact:
        n_est, est = got[(month, station)]
        assert n_est == n
        assert abs(est - callers) <= 0.05 * callers
        assert (est == 0) == (callers == 0)


def test_monthly_active_callers_within_two_percent(spark, folder, con):
    rows = ES.approx_monthly_active_callers(spark, folder).collect()
    exact = dict((m, (n, c)) for m, n, c in con.execute(with_records("""
        SELECT strftime(file_date, '%Y-%m'), count(*), count(DISTINCT caller_prefix_full)
        FROM records WHERE file_date IS NOT NULL GROUP BY 1""")).fetchall())
    assert [r.report_month for r in rows] == sorted(exact)
    for r in rows:
        n, c = exact[r.report_month]
        assert r.n_records == n and abs(r.n_callers_est - c) <= 0.02 * c


def test_duration_percentiles_have_bounded_rank_error(spark, folder, con):
    rows = ES.approx_duration_percentiles(spark, folder).collect()
    values = {}
    for st, d in con.execute(with_records(
            "SELECT service_type, duration FROM records WHERE duration IS NOT NULL")).fetchall():
        values.setdefault(st, []).append(d)
    assert {r.service_type for r in rows} == set(values)
    for r in rows:
        ds = sorted(values[r.service_type])
        n = len(ds)
        assert r.n_durations == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, d in enumerate(ds) if d == got]
            assert ok, f"{got} does not occur"
            assert min(abs(i - target) for i in ok) <= 0.01 * n + 1e-9


def test_heavy_hitters_meet_share_bounds(spark, folder, con):
    rows = {r.caller_prefix_full: r.est_share for r in ES.approx_top_callers(spark, folder).collect()}
    total = con.execute(with_records("SELECT count(*) FROM records")).fetchall()[0][0]
    counts = dict(con.execute(with_records("""
        SELECT caller_prefix_full, count(*) FROM records
        WHERE caller_prefix_full IS NOT NULL GROUP BY 1""")).fetchall())
    for caller, n in counts.items():
        share = n / total
        if share >= 0.0005:
            assert caller in rows
        if share < 0.00025:
            assert caller not in rows
    for caller, est in rows.items():
        exact = counts[caller] / total
        assert abs(est - exact) <= 0.1 * exact


def test_heavy_hitters_on_skewed_rows(spark):
    # Made-up keys: one key holds a third of the rows, a few are warm, the rest unique.
    rows = [("hot",)] * 3000 + [("warm%d" % i,) for i in range(5) for _ in range(200)]
    rows += [("cold%d" % i,) for i in range(5000)] + [(None,)] * 500
    df = spark.createDataFrame(rows, "k string").repartition(7)
    from cdrlake.operators.sketches import heavy_hitters
    got = {r.k: r.est_share for r in heavy_hitters(df, "k", 0.01, 0.001).collect()}
    n = len(rows)
    assert set(got) == {"hot"} | {f"warm{i}" for i in range(5)}
    assert abs(got["hot"] - 3000 / n) <= 0.001
    assert all(abs(got[f"warm{i}"] - 200 / n) <= 0.001 for i in range(5))


def test_sampling_everything_gives_exact_totals(spark, folder, con):
    rows = ES.sampled_station_revenue(spark, folder, fraction=1.0).collect()
    exact = {(m, s): (n, r) for m, s, n, r in con.execute(with_records("""
        SELECT strftime(file_date, '%Y-%m'), station_id, count(*), coalesce(sum(cost), 0)
        FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2""")).fetchall()}
    assert len(rows) == len(exact)
    for r in rows:
        n, rev = exact[(r.report_month, r.station_id)]
        assert r.est_records == n and r.est_revenue == pytest.approx(rev) and r.est_revenue_se == 0


def test_sampled_revenue_is_close_for_the_year(spark, folder, con):
    rows = ES.sampled_station_revenue(spark, folder, fraction=0.2, seed=3).collect()
    est = sum(r.est_revenue for r in rows)
    se = math.sqrt(sum(r.est_revenue_se ** 2 for r in rows))
    exact = con.execute(with_records(
        "SELECT sum(cost) FROM records WHERE file_date IS NOT NULL")).fetchall()[0][0]
    assert abs(est - exact) <= 5 * se

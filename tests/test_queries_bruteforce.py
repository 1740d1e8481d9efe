"""Reports without a SQL statement, checked against brute-force computations."""

import datetime as dt
import math

import numpy as np
import pytest
from aquaflux.plans import risk_reports
from aquaflux.plans.risk_reports import SCORING_SQL
from aquaflux.plans.silver_reports import approx_distinct_meters_daily
from aquaflux.schemas import MEASURES
from tests.conftest import duck, norm, tables

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_centroid_distances(spark, scale):
    got = {}
    for r in risk_reports.centroid_distances(spark, tables(scale)).collect():
        key = (r.event_id, r.hidrometro_id, r.timestamp_evento)
        got.setdefault(key, []).append([(d.centroid_id, d.distance) for d in r.distances])
    rows = duck(scale).execute(f"{SCORING_SQL} SELECT rid, event_id, hidrometro_id, timestamp_evento, centroid_id, dist FROM d").fetchall()
    want = {}
    for rid, eid, hid, ts, cid, dist in rows:
        want.setdefault(rid, (eid, hid, norm(ts), []))[3].append((cid, dist))
    expected = {}
    for eid, hid, ts, items in want.values():
        expected.setdefault((eid, hid, ts), []).append(sorted(items, key=lambda x: (x[1], x[0])))
    got = {(k[0], k[1], norm(k[2])): v for k, v in got.items()}
    assert got.keys() == expected.keys()
    for key, arrays in expected.items():
        assert sorted(got[key]) == sorted(arrays)


@pytest.mark.parametrize("scale", SCALES)
def test_feature_scaler_fit(spark, scale):
    got = {r.feature: r for r in risk_reports.feature_scaler_fit(spark, tables(scale)).collect()}
    cols = duck(scale).execute(f"SELECT {', '.join(MEASURES)} FROM meter_readings").fetchall()
    for i, m in enumerate(MEASURES):
        values = np.array([r[i] for r in cols if r[i] is not None and math.isfinite(r[i])])
        assert got[m].n_values == len(values)
        assert math.isclose(got[m].feature_mean, values.mean(), rel_tol=1e-12)
        assert math.isclose(got[m].feature_stddev, values.std(ddof=1), rel_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_score_quantiles_rank_bounds(spark, scale):
    got = {r.unidade_operacional: r for r in risk_reports.approx_score_quantiles(spark, tables(scale)).collect()}
    rows = duck(scale).execute(f"{SCORING_SQL} SELECT unidade_operacional, dist FROM n").fetchall()
    groups = {}
    for unit, dist in rows:
        groups.setdefault(unit, []).append(dist)
    assert got.keys() == groups.keys()
    for unit, dists in groups.items():
        dists.sort()
        n = len(dists)
        r = got[unit]
        assert r.readings == n
        for q, value in zip((0.25, 0.5, 0.75, 0.9, 0.99), (r.p25, r.p50, r.p75, r.p90, r.p99)):
            exact = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, d in enumerate(dists) if math.isclose(d, value, rel_tol=0, abs_tol=1e-12)]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack
        assert r.p25 <= r.p50 <= r.p75 <= r.p90 <= r.p99


def test_distinct_meters_are_close(spark):
    rows = approx_distinct_meters_daily(spark, tables("odd")).collect()
    exact = {
        (u, d): (n, k)
        for u, d, n, k in duck("odd").execute(
            "SELECT unidade_operacional, CAST(timestamp_evento AS DATE), count(*), count(DISTINCT hidrometro_id) FROM meter_readings GROUP BY ALL"
        ).fetchall()
    }
    assert len(rows) == len(exact)
    for r in rows:
        n, k = exact[(r.unidade_operacional, r.data_leitura)]
        assert r.readings == n and abs(r.active_meters - k) <= max(1 if k < 20 else 0, 0.05 * k)
        assert (r.active_meters == 0) == (k == 0)

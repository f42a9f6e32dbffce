"""Every job that has expected-result SQL gives the same rows as DuckDB over the sf0.01 tables."""

import os

import pytest
from tessera.plans import  telemetry
from tests.compare import data_dir, duck


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_delay_quartiles_within_rank_bound(spark, con):
    """Each returned quartile occupies ranks [#values below it, #values up to it] within 1 % of p n."""
    import bisect
    vals = {}
    for line, v in con.sql("SELECT line_id, delay_s FROM pings WHERE delay_s IS NOT NULL").fetchall():
        vals.setdefault(line, []).append(v)
    got = telemetry.line_delay_quantiles_approx(spark, data_dir("sf0.01")).collect()
    assert {r.line_id for r in got} == set(vals)
    for r in got:
        xs = sorted(vals[r.line_id])
        n = len(xs)
        assert r.n_values == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, upto = bisect.bisect_left(xs, q), bisect.bisect_right(xs, q)
            assert upto > below and below - 0.01 * n <= p * n <= upto + 0.01 * n

"""Stays, headways, transfers and congestion spells against plain Python over made-up pings of a busy stop."""

import datetime as dt
import random
from collections import defaultdict

from tessera.operators import service
from tessera.sources.pings import PING_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 30, 22, tzinfo=UTC)


def busy_pings():
    """Two days around a month end; one vehicle and one stop hold most rows, and some rows repeat."""
    rng = random.Random(7)
    rows = []
    for _ in range(1500):
        ts = START + dt.timedelta(seconds=rng.choice([0, 1800, rng.randrange(180_000)]), milliseconds=rng.choice([0, 0, 250]))
        vehicle, stop = rng.choice([1, 1, 1, 2, 3]), rng.choice([9, 9, 9, 8, -1])
        rows.append((ts, rng.choice([10, 10, 20, 30]), "P", int(rng.random() < 0.12), 0.0, 0.0, 0, vehicle, stop, int(rng.random() < 0.9), ts, "f"))
    return rows + rows[:300]


def frame(spark, rows):
    return spark.createDataFrame(rows, PING_SCHEMA).repartition(7)


def test_headways_follow_stays(spark):
    rows = busy_pings()
    stays = defaultdict(list)
    for ts, line, stop, vehicle in sorted({(r[0], r[1], r[8], r[7]) for r in rows if r[9] == 1 and r[8] != -1}):
        stays[vehicle, ts.date()].append((ts, line, stop))
    arrivals = defaultdict(list)
    for own in stays.values():
        for before, (ts, line, stop) in zip([None, *own], own):
            if not before or before[1:] != (line, stop):
                arrivals[line, stop, ts.date()].append(ts)
    want = defaultdict(lambda: [0, []])
    for (line, stop, _), times in arrivals.items():
        times.sort()
        want[line, stop][0] += len(times)
        want[line, stop][1] += [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    got = {(r.line_id, r.stop_id): r for r in service.stop_headways(frame(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for key, (n, gaps) in want.items():
        r = got[key]
        assert (r.n_arrivals, r.n_headways, r.max_headway_s) == (n, len(gaps), max(gaps, default=None))
        assert not gaps or abs(r.avg_headway_s - sum(gaps) / len(gaps)) < 1e-6


def test_transfers_within_the_horizon(spark):
    rows = busy_pings()
    seen = sorted({(r[8], r[1], r[0]) for r in rows if r[9] == 1 and r[8] != -1})
    lines = {(stop, line) for stop, line, _ in seen}
    want = defaultdict(list)
    for stop, line, ts in seen:
        for other in {b for a, b in lines if a == stop and b != line}:
            later = [(t - ts).total_seconds() for s, b, t in seen if s == stop and b == other and 0 <= (t - ts).total_seconds() <= 1800]
            want[stop, line, other].append(min(later, default=None))
    assert any(w == 1800 for waits in want.values() for w in waits if w) and any(w == 0 for waits in want.values() for w in waits)
    got = {(r.stop_id, r.from_line, r.to_line): r for r in service.transfer_waits(frame(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for key, waits in want.items():
        found = [w for w in waits if w is not None]
        assert (got[key].n_from, got[key].n_connected) == (len(waits), len(found))
        assert not found or abs(got[key].avg_wait_s - sum(found) / len(found)) < 1e-6


def test_spells_cross_midnight_and_never_touch(spark):
    def hour(h, congested, n, line=10):
        return [(START + dt.timedelta(hours=h, minutes=5), line, "P", int(i < congested), 0.0, 0.0, 0, 1, 9, 1, START, "f") for i in range(n)]

    rows = hour(0, 1, 2) + hour(1, 2, 10) + hour(2, 3, 3) + hour(3, 1, 10) + hour(4, 1, 9) + hour(6, 1, 1) + hour(6, 0, 5, line=20)
    got = sorted((r.spell_start.astimezone(UTC), r.spell_end.astimezone(UTC), r.n_hours, r.n_pings, round(r.percentage, 6))
                 for r in service.congestion_spells(frame(spark, rows)).collect())
    at = lambda h: START + dt.timedelta(hours=h)
    assert got == [(at(0), at(3), 3, 15, 40.0), (at(4), at(5), 1, 9, round(100 / 9, 6)), (at(6), at(7), 1, 1, 100.0)]


def test_no_pings(spark):
    for job in (service.stop_headways, service.transfer_waits, service.congestion_spells):
        assert job(frame(spark, [])).collect() == []

"""Small hand-computed cases, including empty, null and tied inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import round_ratio
from tessera.operators import dialogue as dg
from tessera.operators import graph as gr
from tessera.operators import profile as pf
from tessera.operators import telemetry as tm
from tessera.sources.pings import PING_SCHEMA, parse_ping_lines

UTC = dt.timezone.utc


def ping(ts, line=1, stop=2, at_stop=1, delay=0, vehicle=7, congestion=0):
    return (ts, line, "P", congestion, 0.0, 0.0, delay, vehicle, stop, at_stop, ts, "f.csv")


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (201, 200), (-201, 200), (0, 3)], "s long, n long")
    got = [r[0] for r in df.select(round_ratio("s", "n")).collect()]
    assert got == [0.13, -0.13, 1.01, -1.01, 0.0]


def test_hourly_delay_counts_pings_on_weekdays(spark):
    mon = dt.datetime(2024, 3, 4, 8, 10, tzinfo=UTC)
    sat = dt.datetime(2024, 3, 9, 8, 10, tzinfo=UTC)
    rows = [ping(mon, delay=10), ping(mon, delay=20), ping(mon, delay=35), ping(sat, delay=1000),
            ping(mon, delay=500, at_stop=0), ping(mon, delay=None)]
    df = spark.createDataFrame(rows, PING_SCHEMA)
    out = tm.hourly_delay(df, line=1, stop=2).collect()
    assert [(r.hour, r.avg_delay) for r in out] == [("08", 21.67)]


def test_hourly_delay_orders_by_delay_then_hour(spark):
    d = dt.datetime(2024, 3, 5, 7, 0, tzinfo=UTC)
    rows = [ping(d, delay=5), ping(d + dt.timedelta(hours=1), delay=5), ping(d + dt.timedelta(hours=2), delay=-3)]
    out = tm.hourly_delay(spark.createDataFrame(rows, PING_SCHEMA), line=1, stop=2).collect()
    assert [r.hour for r in out] == ["09", "07", "08"]


def test_busiest_days_keeps_all_ties(spark):
    d1 = dt.datetime(2024, 3, 1, 9, tzinfo=UTC)
    rows = [ping(d1, line=1), ping(d1, line=2), ping(d1 + dt.timedelta(days=1), line=2),
            ping(d1 + dt.timedelta(days=1), line=3), ping(d1 + dt.timedelta(days=1), line=3),
            ping(d1 + dt.timedelta(days=2), line=1)]
    out = tm.busiest_days(spark.createDataFrame(rows, PING_SCHEMA), vehicle=7).collect()
    assert [(r.day, r.line_ids) for r in out] == [("01", [1, 2]), ("02", [2, 3])]
    assert tm.busiest_days(spark.createDataFrame(rows, PING_SCHEMA), vehicle=99).count() == 0


def test_itinerary_horizon_closed_and_open(spark):
    start = dt.datetime(2024, 3, 14, 9, 0, tzinfo=UTC)
    end = start + dt.timedelta(seconds=60)
    rows = [ping(start, stop=5, vehicle=3), ping(end, stop=6, vehicle=3), ping(start + dt.timedelta(seconds=1), stop=5, vehicle=2)]
    df = spark.createDataFrame(rows, PING_SCHEMA)
    closed = tm.next_vehicle_itinerary(df, start, stop=5, horizon_s=60).collect()
    assert closed[0].vehicle_id == 3 and [s.stop for s in closed[0].stations] == [5, 6]
    opened = tm.next_vehicle_itinerary(df, start, stop=5, horizon_s=60, closed=False).collect()
    assert opened[0].vehicle_id == 2


def test_congestion_threshold_is_strict(spark):
    d = dt.datetime(2024, 3, 21, 1, tzinfo=UTC)
    rows = [ping(d, congestion=1)] + [ping(d, congestion=0)] * 9
    out = tm.congested_hours(spark.createDataFrame(rows, PING_SCHEMA), threshold=10.0)
    assert out.count() == 0


def test_ping_lines_valid_and_rejected_add_up(spark):
    # made-up feed lines for the test: valid, header, blank, short, bad number, impossible date, CR ending
    lines = [
        "2024-03-04 04:17:37,131,131A1006,0,-6.2,53.4,95,40005,710,1",
        "date,line,pattern,congestion,lon,lat,delay,vehicle,stop,at_stop",
        "",
        "2024-03-04 04:17:37,131,131A1006,0,-6.2,53.4,95,40005,710",
        "2024-03-04 04:17:37,131,,0,-6.2,53.4,12s,40005,710,1",
        "2024-02-30 04:17:37,131,,0,-6.2,53.4,12,40005,710,1",
        "  2024-03-04 25:17:37,131,,0,-6.2,53.4,12,40005,710,1",
        "2024-03-04 05:00:00,40,,1,NaN,53.4,-3,33145,279,1",
        "2024-03-04 05:00:00,40,,1,-6.1,53.4,-3,33145,279,1\r",
    ]
    df = spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    out = parse_ping_lines(df).collect()
    valid = [r for r in out if r.reason is None]
    assert [r.line_no for r in valid] == [0, 8]
    assert valid[1].pattern_id is None and valid[1].delay_s == -3
    assert valid[0].ts == dt.datetime(2024, 3, 4, 4, 17, 37)
    assert len(out) == len(lines)


def test_skewness_and_fences_example(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    s = pf.column_skewness(df, ["v"]).first().skewness
    assert s == pytest.approx(1.469335, abs=1e-6)
    f = pf.iqr_fences(df, ["v"]).first()
    assert (f.q1, f.q3, f.lower, f.upper) == (1.75, 5.5, -3.875, 11.125)


def test_skewness_constant_and_short(spark):
    df = spark.createDataFrame([(3, 1), (3, None), (3, None)], "c int, s int")
    got = {r.column_name: r.skewness for r in pf.column_skewness(df, ["c", "s"]).collect()}
    assert got == {"c": 0.0, "s": None}


def test_fences_skip_zeros_and_empty_column(spark):
    df = spark.createDataFrame([(0, None), (0, None), (1, None), (2, None), (4, None), (10, None)], "g int, e int")
    got = {r.column_name: r for r in pf.iqr_fences(df, ["g", "e"], ignore_zero=["g"]).collect()}
    assert got["g"].q1 == 1.75 and got["e"].q1 is None


def test_tokens_example(spark):
    df = spark.createDataFrame([(1, "It's 12/3")], "line_no long, text string")
    toks = [r.token for r in dg.tokenize(df, "line_no", "text").orderBy("pos").collect()]
    assert toks == ["it", "'", "s", "#", "#", "/", "#"]


def test_bucket_example(spark):
    df = spark.createDataFrame([(i, "train", list(range(q)), list(range(a))) for i, (q, a) in
                                enumerate([(19, 19), (20, 5), (30, 100), (40, 100)])],
                               "q_line_no long, split string, question_ids array<int>, answer_ids array<int>")
    got = [r.bucket for r in dg.assign_buckets(df).orderBy("q_line_no").collect()]
    assert got == [0, 1, 6, None]


def test_pad_and_mask_example(spark):
    df = spark.createDataFrame([(1, "train", [7, 8], [2, 9, 3], 0)],
                               "q_line_no long, split string, question_ids array<int>, answer_ids array<int>, bucket int")
    r = dg.pad_and_mask(df, buckets=[(4, 5)]).first()
    assert (r.encoder_in, r.decoder_in, r.mask) == ([0, 0, 8, 7], [2, 9, 3, 0, 0], [1, 1, 0, 0, 0])


def test_paths_example(spark):
    e = spark.createDataFrame([(1, "a", "b", 1), (2, "b", "c", 1), (3, "a", "c", 5)], "edge_id long, src string, dst string, weight long")
    u = gr.undirected_edges(e)
    hops = {r.node: (r.hops, r.cost, r.path) for r in gr.fewest_hops(u, "a").collect()}
    assert hops["c"] == (1, 5, ["a", "c"]) and hops["a"] == (0, 0, ["a"])
    cheap = {r.node: (r.cost, r.hops, r.path) for r in gr.cheapest_paths(u, "a").collect()}
    assert cheap["c"] == (2, 2, ["a", "b", "c"])


def test_undirected_first_declared_wins(spark):
    e = spark.createDataFrame([(5, "x", "y", 200), (1, "y", "x", 100), (2, "x", "x", 1), (3, "x", "z", None)],
                              "edge_id long, src string, dst string, weight long")
    got = sorted((r.src, r.dst, r.weight) for r in gr.undirected_edges(e).collect())
    assert got == [("x", "y", 100), ("y", "x", 100)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tessera.session import table_path
    from tessera.sources.pings import read_pings
    p = read_pings(spark, table_path(sf001, "pings"))
    a = sorted(tm.line_stop_hourly_delay(p).collect())
    b = sorted(tm.line_stop_hourly_delay(p.repartition(13, F.rand(1))).collect())
    assert a == b

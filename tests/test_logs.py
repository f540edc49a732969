"""Raw line jobs: parsing, rejects, event time, delays, run sums and redelivery."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cartlens.operators.relational import sum_runs
from cartlens.plans import logs

LOG = "log_offset long, received_at timestamp, agent string, line string"
T0 = dt.datetime(2025, 3, 6, 12, 0, 0)

# Made-up raw lines for the tests, one per case.
LINES = [
    "kettle,kitchen,48.95,2020-03-06T09:26:53.000+03:00,61.14.200.7",       # good
    '"mug, boxed",kitchen,5,2020-03-06T09:26:53.000+03:00,61.14.200.7',      # quoted comma
    "kettle,kitchen,n/a,2020-03-06T09:26:53.000+03:00,61.14.200.7",          # bad price
    "kettle,kitchen,10.5",                                                  # short
    "kettle,kitchen,10.5,2020-03-06T09:26:53.000+03:00,61.14.200.7,extra",   # long
    "kettle,kitchen,10.5,,61.14.200.7",                                      # no time
    "kettle,kitchen,10.5,2020-03-06T09:26:53.000+03:00,1.2.3",              # bad address
    " kettle,kitchen,10.5,2020-03-06T09:26:53.000+03:00,61.14.200.7\r",      # blank and CR
    "",                                                                     # empty
    "   ",                                                                  # blanks only
    "kettle,kitchen,1e3,2020-02-30T09:26:53.000+03:00,61.14.200.7",          # no real time
    "kettle,,-2.5E-1,2020-03-06T23:30:00.000-08:00,0.0.0.0",                # empty category
]


def _log(spark, lines):
    return spark.createDataFrame([(i, T0, "edge-01", line) for i, line in enumerate(lines)], LOG)


def test_parse_lines(spark):
    rows = {r.log_offset: r for r in logs.parse_purchase_lines(_log(spark, LINES)).collect()}
    assert tuple(rows[0])[1:] == ("kettle", "kitchen", 48.95, "2020-03-06T09:26:53.000+03:00", "61.14.200.7")
    assert rows[1].product_name == "mug, boxed" and rows[1].product_price == 5.0
    assert rows[2].product_price is None
    assert rows[3].tstmp is None and rows[3].client_ip is None and rows[3].product_price == 10.5
    assert rows[4].client_ip == "61.14.200.7"
    assert rows[5].tstmp is None
    assert rows[7].product_name == " kettle" and rows[7].client_ip == "61.14.200.7\r"
    assert tuple(rows[8])[1:] == (None,) * 5
    assert rows[10].product_price == 1000.0
    assert rows[11].product_category is None and rows[11].product_price == -0.25


def test_a_load_takes_the_first_written_time_only(spark):
    # A made-up line whose first written time does not exist, though a later one does.
    line = "kettle 2025-02-30T10:00:00.000,kitchen,1,2025-03-06T09:26:53.000+03:00,61.14.200.7"
    found = logs.checked_lines(_log(spark, [line, LINES[0]])).orderBy("log_offset").collect()
    assert [(r.reason, r.purchase_date) for r in found] == [("time", None), (None, dt.date(2020, 3, 6))]
    assert logs.quarantine_bad_lines(_log(spark, [line])).count() == 0


def test_reject_reasons_first_failure_wins(spark):
    out = {r.log_offset: r.reason for r in logs.quarantine_bad_lines(_log(spark, LINES)).collect()}
    assert out == {2: "price", 3: "short", 4: "long", 5: "time", 6: "address", 7: "address",
                   8: "empty", 9: "empty", 10: "time"}
    good = {r.log_offset for r in logs.good_purchase_lines(_log(spark, LINES)).collect()}
    assert good == {0, 1, 11}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_event_time_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = {r.log_offset: r for r in logs.stamp_event_time(_log(spark, LINES)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows[11].purchase_date == dt.date(2020, 3, 6)
    assert rows[11].event_time == dt.datetime(2020, 3, 6, 23, 30)
    assert rows[10].event_time is None and rows[8].purchase_date is None


# Made up: a run of one, a null run, and a key that returns twice.
RUNS = [("tea", 4), (None, 7), (None, 1), ("tea", 5), ("tea", 6), ("jam", 9), ("tea", 2), ("jam", 8), ("jam", 8), ("jam", 1)]


@pytest.mark.parametrize("chunk,hot", [(1, 1), (2, 1), (3, 1), (1 << 20, 1), (1 << 20, 1 << 20)])
def test_sum_runs_fixture(spark, chunk, hot):
    df = spark.createDataFrame([("ip", i, k, float(v)) for i, (k, v) in enumerate(RUNS)],
                               "p string, o long, k string, v double")
    runs = sum_runs(df, "p", "o", "k", "v", chunk_size=chunk, hot_rows=hot)
    out = [(r.k, r.rows, r.total) for r in runs.orderBy("run_start").collect()]
    assert out == [("tea", 1, 4.0), (None, 2, 8.0), ("tea", 2, 11.0), ("jam", 1, 9.0), ("tea", 1, 2.0), ("jam", 3, 17.0)]


def test_times_in_a_zone_with_a_clock_change(spark):
    # On this day New York clocks jump from 02:00 to 03:00; lines carry local times as written elsewhere.
    lines = ["a,b,1,2025-03-09T02:15:00.000+03:00,1.2.3.4", "a,b,2,2025-03-09T03:15:00.000+03:00,1.2.3.4",
             "2025-02-30T10:00:00.000,b,3,2025-03-09T03:59:59.999Z,1.2.3.4", "a,b,3,2025-02-30T10:00:00.000Z,1.2.3.4"]
    log = spark.createDataFrame(list(enumerate(lines)), "log_offset long, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = {r.window_start.hour: (r.lines, r.money) for r in logs.hourly_event_counts(log).collect()}
        rejected = {r.log_offset: r.reason for r in logs.quarantine_bad_lines(log).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == {2: (1, 1.0), 3: (1, 2.0)}
    assert rejected == {3: "time"}


def test_sum_runs_edges(spark):
    schema = "p string, o long, k string, v double"
    assert sum_runs(spark.createDataFrame([], schema), "p", "o", "k", "v").count() == 0
    rows = [("x", 0, None, None), ("x", 5, None, 1.0), ("x", 7, "a", None), ("y", 1, "a", 2.0), ("x", 9, None, 3.0)]
    for hot in (1, 100):
        runs = sum_runs(spark.createDataFrame(rows, schema), "p", "o", "k", "v", chunk_size=4, hot_rows=hot)
        out = sorted((r.p, r.run_start, r.k, r.rows, r.total) for r in runs.collect())
        assert out == [("x", 0, None, 2, 1.0), ("x", 7, "a", 1, None), ("x", 9, None, 1, 3.0),
                       ("y", 1, "a", 1, 2.0)]


def _runs_by_pandas(pdf: pd.DataFrame) -> set:
    parts = pdf["line"].str.split(",")
    frame = pd.DataFrame({"o": pdf["log_offset"], "k": parts.str[1], "ip": parts.str[4]})
    frame["price"] = pd.to_numeric(parts.str[2].where(parts.str[2].str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?") == True),
                                   errors="coerce")
    frame = frame[frame["ip"].notna() & (frame["ip"] != "")].sort_values(["ip", "o"])
    key = frame["k"].fillna("\0null")
    start = (key != key.groupby(frame["ip"]).shift()) | frame["ip"].ne(frame["ip"].shift())
    frame["run"] = frame["o"].where(start).groupby(frame["ip"]).ffill()
    agg = frame.groupby(["ip", "run"]).agg(lines=("o", "size"), total=("price", lambda s: s.sum(min_count=1)))
    return {(ip, int(run), int(r.lines), None if pd.isna(r.total) else round(float(r.total), 6))
            for (ip, run), r in agg.iterrows()}


def test_sum_runs_against_pandas(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/purchase_log.parquet")
    pdf = pdf[~pdf["line"].str.contains('"')]      # quoted lines need the quote-aware split
    df = spark.createDataFrame(pdf[["log_offset", "line"]])
    got = {(r.client_ip, r.run_start, r.lines, None if r.total_price is None else round(r.total_price, 6))
           for r in logs.category_runs(df).collect()}
    assert got == _runs_by_pandas(pdf)
    # The same with the busiest addresses sent through the chunked path.
    fields = logs.with_fields(df).select(
        F.col("log_offset"), F.get(F.col(logs.FIELDS), 1).alias("k"),
        F.get(F.col(logs.FIELDS), 4).alias("p"), F.lit(1.0).alias("v")).where(F.col("p").isNotNull())
    hot = sum_runs(fields, "p", "log_offset", "k", "v", chunk_size=64, hot_rows=50)
    cold = sum_runs(fields, "p", "log_offset", "k", "v", hot_rows=1 << 40)
    assert sorted(tuple(r) for r in hot.collect()) == sorted(tuple(r) for r in cold.collect())


def test_dedupe_keeps_first_arrival(spark):
    rows = [(3, T0, "edge-02", "a"), (1, T0, None, "a"), (2, T0, "edge-03", ""), (4, T0, "edge-01", ""),
            (5, T0, "edge-01", "A")]
    out = sorted(tuple(r) for r in logs.dedupe_redelivered_lines(spark.createDataFrame(rows, LOG)).collect())
    assert [(r[0], r[2], r[3]) for r in out] == [(1, None, "a"), (2, "edge-03", ""), (5, "edge-01", "A")]


def test_agent_throughput_hours_in_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = [(1, dt.datetime(2025, 3, 6, 10, 59, 59), "e", "a,b,c,d,e"),
                (2, dt.datetime(2025, 3, 6, 10, 0, 0), "e", "a,b"), (3, dt.datetime(2025, 3, 6, 10, 30), None, "")]
        df = spark.createDataFrame(rows, LOG)
        out = sorted((r.agent or "", r.lines, r.malformed, r.hour_start)
                     for r in logs.agent_throughput(df).select(
                         "agent", "lines", "malformed", F.date_format("hour_start", "mm:ss").alias("hour_start"))
                     .collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(a, n, m) for a, n, m, _ in out] == [("", 1, 1), ("e", 2, 1)]
    # UTC hour starts seen from a +05:30 session zone fall on the half hour.
    assert {h for _, _, _, h in out} == {"30:00"}

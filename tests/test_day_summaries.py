"""Delay quartiles from daily summaries against the delays themselves."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from quaycast.operators import day_summaries
from quaycast.session import new_run_path

START = datetime(2024, 1, 1)
COLUMNS = "reading_id long, terminal_id long, unit_id long, ts timestamp_ntz, delay_minutes double, ingested_at timestamp_ntz"


def feed():
    """Readings made up for the test: three terminals, a gap of some days, missing delays and late corrections."""
    draw, rows = random.Random(5), []
    for unit in range(6):
        for hour in range(0, 24 * 50, 1 + unit):
            if unit % 3 == 2 and 5 * 24 < hour < 40 * 24:
                continue
            ts = START + timedelta(hours=hour)
            delay = draw.choice([None, float("nan"), 5.0, *[round(draw.expovariate(0.1) + hour / 100, 3)] * 9])
            rows.append((len(rows), unit % 3, unit, ts, delay, ts))
    for old in draw.sample(rows, 60):
        rows.append((len(rows), old[1], old[2], old[3], draw.choice([None, 99.0]), START + timedelta(days=51)))
    alone = START + timedelta(days=3)  # a day whose only delay is withdrawn later
    rows += [(len(rows), 7, 70, alone, 4.0, alone), (len(rows) + 1, 7, 70, alone, None, START + timedelta(days=51)),
             (len(rows) + 2, 7, 70, alone + timedelta(days=2), 6.0, alone + timedelta(days=2))]
    return rows


def test_trailing_quartiles_against_all_delays(spark):
    rows = feed()
    readings, folder = spark.createDataFrame(rows + rows[:50], COLUMNS), new_run_path(spark, "days")
    middle, end = START + timedelta(days=45), START + timedelta(days=60)
    day_summaries.renew_days(readings, folder, None, middle)
    day_summaries.renew_days(readings, folder, middle, end)
    stored = day_summaries.stored_days(spark, folder)
    whole = new_run_path(spark, "days")
    day_summaries.renew_days(readings, whole, None, end)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(stored) == key(day_summaries.stored_days(spark, whole))

    latest = {}
    for r in sorted(rows, key=lambda r: (r[5], r[0])):
        latest[r[2], r[3]] = r
    delays = defaultdict(list)
    for r in latest.values():
        if r[4] is not None and r[4] == r[4]:
            delays[r[1]].append((r[3].date(), r[4]))
    for span in (28, 3):
        want = {}
        for terminal, all_ in delays.items():
            day, last = min(all_)[0], max(all_)[0]
            while day <= last:
                held = [d for at, d in all_ if day - timedelta(days=span) < at <= day]
                if held:
                    want[terminal, day] = held
                day += timedelta(days=1)
        got = {(r.terminal_id, r.day): r for r in day_summaries.trailing_quartiles(stored, span).collect()}
        assert got.keys() == want.keys()
        for at, held in want.items():
            r = got[at]
            assert r.n_delays == len(held) and r.q25 <= r.q50 <= r.q75
            for share, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                assert q in held
                assert sum(d < q for d in held) <= (share + 0.01) * len(held) and sum(d <= q for d in held) >= (share - 0.01) * len(held)


def test_only_touched_days_are_written_again(spark):
    rows, folder = feed(), new_run_path(spark, "days")
    readings, middle = spark.createDataFrame(rows, COLUMNS), START + timedelta(days=50, hours=12)
    day_summaries.renew_days(readings, folder, None, middle)
    day_summaries.renew_days(readings, folder, middle, START + timedelta(days=60))
    touched = {(r[1], r[3].date()) for r in rows if r[5] > middle}
    written = spark.read.parquet(folder).groupBy("terminal_id", "day").count().where("count > 1").collect()
    assert {(r.terminal_id, r.day) for r in written} == touched

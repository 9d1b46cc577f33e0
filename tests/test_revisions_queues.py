"""Versions of calls across deliveries, and queues for a berth, on small made-up cases."""

import datetime as dt
import random
from collections import defaultdict

from portflow.operators.queues import anchorage_queue_daily
from portflow.operators.versions import latest_versions, revision_history

SCHEMA = "id_atracacao long, berco string, terminal string, flag int, file_year int, loaded_at timestamp_ntz"


def _day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_history_of_a_call(spark):
    rows = [
        (1, "A", None, 0, 2024, _day(0)),
        (1, "A", None, 0, 2024, _day(0)),  # delivered twice
        (1, "A", None, 0, 2025, _day(1)),  # nothing new
        (1, "B", "x", 0, 2025, _day(2)),
        (1, "A", None, 0, 2025, _day(3)),  # back to what it was
        (1, "A", None, None, 2025, _day(4)),
        (2, None, None, None, 2024, _day(9)),
    ]
    got = [tuple(r) for r in revision_history(spark.createDataFrame(rows, SCHEMA)).orderBy("id_atracacao", "version").collect()]
    assert got == [
        (1, 1, _day(0), _day(2), [], "A", None, 0),
        (1, 2, _day(2), _day(3), ["berco", "terminal"], "B", "x", 0),
        (1, 3, _day(3), _day(4), ["berco", "terminal"], "A", None, 0),
        (1, 4, _day(4), None, ["flag"], "A", None, None),
        (2, 1, _day(9), None, [], None, None, None),
    ]


def test_history_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(1)
    pick = lambda *values: rng.choice(values)
    rows = [(pick(1, 2, 3), pick("A", "B", None), pick("x", None), pick(0, 1), pick(2023, 2024), _day(pick(0, 1, 2))) for _ in range(300)]
    whole = spark.createDataFrame(rows, SCHEMA)
    rng.shuffle(rows)
    parts = spark.createDataFrame(rows[:100], SCHEMA).union(spark.createDataFrame(rows[50:], SCHEMA)).repartition(5)
    want = sorted(map(str, revision_history(whole).collect()))
    assert sorted(map(str, revision_history(parts).collect())) == want
    newest = revision_history(whole).where("valid_to is null").select("id_atracacao", "berco", "terminal", "flag")
    latest = latest_versions(whole).select("id_atracacao", "berco", "terminal", "flag")
    assert sorted(map(str, newest.collect())) == sorted(map(str, latest.collect()))


def _queue(spark, waits):
    text = lambda t: t.strftime("%d/%m/%Y %H:%M:%S") if t else None
    rows = [(i, place, text(a), text(b)) for i, (place, a, b) in enumerate(waits)]
    calls = spark.createDataFrame(rows, "id_atracacao long, cdtup string, data_chegada string, data_atracacao string")
    return {(r.cdtup, r.day): (r.ships, round(r.waiting_hours, 6), r.peak_queue) for r in anchorage_queue_daily(calls).collect()}


def test_queue_at_midnight_and_over_quiet_days(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    day = lambda n: dt.date(2024, 1, n)
    got = _queue(spark, [
        ("P", at(1, 20), at(2, 0)),  # berths at midnight: does not wait on the second day
        ("P", at(2, 0), at(2, 6)),
        ("P", at(2, 6), at(6, 12)),  # arrives as the one before berths
        ("P", at(6, 18), at(6, 18)), ("P", at(7, 1), at(6, 1)), ("P", None, at(6, 1)),  # no wait
        (None, at(3, 0), at(4, 0)),
    ])
    assert got == {
        ("P", day(1)): (1, 4.0, 1), ("P", day(2)): (2, 24.0, 1), ("P", day(3)): (1, 24.0, 1), ("P", day(4)): (1, 24.0, 1),
        ("P", day(5)): (1, 24.0, 1), ("P", day(6)): (1, 12.0, 1), (None, day(3)): (1, 24.0, 1),
    }


def test_queue_equals_counting_every_minute(spark):
    rng = random.Random(2)
    start, waits = dt.datetime(2024, 2, 27), []
    for _ in range(150):
        a = start + dt.timedelta(hours=rng.randint(0, 24 * 9))
        waits.append((rng.choice(["P", "Q"]), a, a + dt.timedelta(hours=rng.choice([-3, 0, 1, 5, 24, 50, 24 * 5]))))
    want = defaultdict(lambda: [set(), 0, 0])
    for place in "PQ":
        for hour in range(24 * 20):
            now = start + dt.timedelta(hours=hour)
            waiting = {i for i, (p, a, b) in enumerate(waits) if p == place and a <= now < b}
            if waiting:
                day = want[place, now.date()]
                day[0] |= waiting
                day[1] += len(waiting)
                day[2] = max(day[2], len(waiting))
    assert _queue(spark, waits) == {k: (len(ships), float(hours), peak) for k, (ships, hours, peak) in want.items()}

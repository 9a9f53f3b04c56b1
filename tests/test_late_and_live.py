"""Streams whose result depends on the rows alone: any division into batches, any part first."""

import datetime as dt
import random

import pytest

from eventide.operators import trending
from eventide.plans import sensors

START = dt.datetime(2024, 3, 6, 10)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def land(spark, rows, schema, folder, parts):
    """Add ``rows`` to a table, dealt over ``parts`` files."""
    spark.createDataFrame(rows, schema).repartition(parts).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def readings():
    """Made-up readings, a fifth of them up to a minute late."""
    rng = random.Random(2)
    rows = []
    for seq in range(600):
        taken = rng.randrange(0, 200)
        rows.append((seq, at(taken), at(taken + (rng.randrange(60) if rng.random() < 0.2 else 0.5)),
                     f"s{seq % 3},{rng.randrange(40)},ok"))
    return rows + rows[:20]


def expected_revisions(readings):
    latest, windows = None, {}
    for _, taken, _, value in sorted(set(readings), key=lambda row: (row[2], row[0])):
        start = taken - dt.timedelta(seconds=(taken - START).total_seconds() % 3, microseconds=0)
        # The start of the day is a multiple of three seconds since the epoch.
        late = latest is not None and latest >= start + dt.timedelta(seconds=13)
        key, number, _ = value.split(",")
        windows.setdefault((key, start), []).append((late, int(number)))
        latest = max(latest or taken, taken)
    return {(*window, sum(late for late, _ in rows), max((n for late, n in rows if not late), default=None),
             max(n for _, n in rows)) for window, rows in windows.items() if any(late for late, _ in rows)}


def test_late_readings_are_the_same_for_any_batches(spark, tmp_path, readings):
    expected = expected_revisions(readings)
    assert sum(row[2] for row in expected) > 20
    schema = "seq bigint, event_ts timestamp, arrived_at timestamp, value string"
    halves = [readings[::2], readings[1::2]]
    for name, loads in {"one": [(readings, 1)], "many": [(readings, 20)], "twice": [(h, 3) for h in halves]}.items():
        folder = tmp_path / name
        for rows, parts in loads:
            land(spark, rows, schema, f"{folder}/measure_lines.parquet", parts)
            found = sensors.late_window_revisions(spark, str(folder), state=f"{folder}/state")
        assert {tuple(row) for row in found.collect()} == expected


def test_sliding_top_counted_window_by_window(spark, monkeypatch):
    """Items dealt over many parts, with gaps in time and ties."""
    monkeypatch.setattr(trending, "ROWS_PER_PART", 50)
    rng = random.Random(7)
    rows = [(rng.choice("aabbbcdefgh") + rng.choice("xyz"), at(rng.choice([rng.randrange(60), 500 + rng.randrange(9)])))
            for _ in range(800)]
    found = trending.sliding_top_k(spark.createDataFrame(rows, "w string, ts timestamp"), "w", "ts", 3, 20, 5)
    expected = set()
    for end in range(0, 700, 5):
        counts = {}
        for word, ts in rows:
            if end - 20 <= (ts - START).total_seconds() < end:
                counts[word] = counts.get(word, 0) + 1
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3]
        expected |= {(at(end), rank, word, n) for rank, (word, n) in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == expected

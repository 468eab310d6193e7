"""Followed recommendations: order within a session, repeated titles, and very long sessions."""

import datetime as dt

import numpy as np

from tomesim.operators.followed import followed_lookups

LOG = "lookup_id long, session_id long, typed string, asked_at timestamp"


def _frames(spark, log, listing):
    keys = sorted({k for k, _ in listing} | {"alone"})
    start = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)
    rows = [(i, s, t, start + dt.timedelta(minutes=m)) for i, s, t, m in log]
    return spark.createDataFrame(rows, LOG), spark.createDataFrame([(k,) for k in keys], "doc_id string"), spark.createDataFrame(listing, "doc_id string, neighbor_id string")


def _counts(spark, log, listing):
    return sorted(tuple(r) for r in followed_lookups(*_frames(spark, log, listing)).collect())


def test_only_later_lookups_of_the_same_session_count(spark):
    listing = [("a", "b"), ("b", "a"), ("c", "a")]
    log = [
        (1, 1, "a", 0), (2, 1, "b", 5), (3, 1, "a", 9),  # the first two are followed
        (9, 2, "a", 3), (8, 2, "b", 3),  # at the same time the smaller id comes first
        (4, 3, "alone", 0), (5, 3, "a", 1), (6, 4, "c", 0), (7, 4, " a", 1), (10, 4, None, 2),
    ]
    assert _counts(spark, log, listing) == [("a", 4, 1), ("alone", 1, 0), ("b", 2, 2), ("c", 1, 0)]


def test_one_session_may_hold_most_of_the_log(spark):
    rng = np.random.default_rng(1)
    names = [f"t{i}" for i in range(50)]
    listing = [(a, b) for i, a in enumerate(names) for b in (names[(i + 7) % 50], names[(i + 11) % 50])]
    log = [(i, int(i % 100 == 0), names[t], int(m)) for i, (t, m) in enumerate(zip(rng.zipf(1.5, 30_000) % 50, rng.integers(0, 10**6, 30_000), strict=True))]
    lists, last, want = {}, {}, {n: [0, 0] for n in names}
    for a, b in listing:
        lists.setdefault(a, []).append(b)
    for i, session, typed, _ in sorted(log, key=lambda r: (r[3], r[0]), reverse=True):
        want[typed][0] += 1
        want[typed][1] += any((session, b) in last for b in lists[typed])
        last[session, typed] = i
    assert _counts(spark, log, listing) == sorted((n, *c) for n, c in want.items() if c[0])

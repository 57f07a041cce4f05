"""Gap-based activity sessions against a direct per-visitor scan."""

import random

from covisit.operators.activity import activity_sessions

GAP = 1000


def brute_force(events):
    out = []
    by_user = {}
    for u, ts, item in events:
        by_user.setdefault(u, []).append((ts, item))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for ts, item in evs:
            if cur is None or ts - cur["end"] > GAP:
                if cur:
                    out.append(cur)
                cur = {"user": u, "start": ts, "end": ts, "n": 0, "items": set()}
            cur["end"] = ts
            cur["n"] += 1
            if item is not None:
                cur["items"].add(item)
        out.append(cur)
    return sorted((s["user"], s["start"], s["end"], s["n"], len(s["items"])) for s in out)


def test_matches_direct_scan(spark):
    rng = random.Random(1)
    events = []
    for u in range(6):
        t = rng.randrange(10_000)
        for _ in range(rng.randrange(1, 80)):
            t += rng.choice([0, 1, 500, 999, 1000, 1001, 2500, 40])
            events.append((f"u{u}", t, rng.choice([None, "a", "b", "c"])))
    events += events[:10]
    df = spark.createDataFrame(events, "user string, ts_ms bigint, item string")
    got = sorted(tuple(r) for r in activity_sessions(df, GAP).collect())
    assert got == brute_force(events)

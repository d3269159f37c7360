"""Gap sessions across bucket borders against a single ordered pass."""

from __future__ import annotations

import datetime as dt
import random

from footfall.operators.sessions import gap_sessions


def _brute(rows, gap):
    out = []
    by_key = {}
    for k, t, item, flag in rows:
        by_key.setdefault(k, []).append((t, item, flag))
    for k, evs in by_key.items():
        evs.sort()
        cur = None
        for t, item, flag in evs:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                if cur:
                    out.append(cur)
                cur = {"k": k, "start": t, "end": t, "rows": 0, "items": set(), "flagged": 0}
            cur["end"] = t
            cur["rows"] += 1
            if item is not None:
                cur["items"].add(item)
            cur["flagged"] += int(flag)
        out.append(cur)
    return sorted((s["k"], s["start"], s["end"], s["rows"], len(s["items"]), s["flagged"]) for s in out)


def test_sessions_match_one_ordered_pass(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(400):
        k = 1 if rnd.random() < 0.4 else rnd.randrange(2, 6)  # one busy key
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 1800, 1801]) + rnd.randrange(0, 40000))
        rows.append((k, t, rnd.choice(["s1", "s2", None]), rnd.random() < 0.5))
    rows.append((9, base, "s1", True))
    rows.append((9, base + dt.timedelta(seconds=1800), "s1", False))  # exactly the gap: same visit
    rows.append((9, base + dt.timedelta(seconds=3601), None, False))  # just over: new visit
    df = spark.createDataFrame(rows, "k long, t timestamp, item string, flag boolean")
    got = gap_sessions(df, "k", "t", 1800, bucket_seconds=600, item="item", flag="flag").collect()
    got = sorted((r["k"], r["session_start"], r["session_end"], r["rows"], r["items"], r["flagged"])
                 for r in got)
    want = _brute(rows, 1800)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [(g[3], g[4], g[5]) for g in got] == [(w[3], w[4], w[5]) for w in want]
    assert [(g[1].timestamp(), g[2].timestamp()) for g in got] == \
        [(w[1].timestamp(), w[2].timestamp()) for w in want]

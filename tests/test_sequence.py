import random


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 12)}"
        t = rnd.choice([rnd.randint(0, 50), rnd.randint(0, 5000)])   # dense and sparse stretches
        rows.append((key, t, f"id{i:04d}", float(rnd.choice([5, 5, 5, rnd.randint(1, 100), 1000]))))
    return rows


def _sorted(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_batch_sessions_match_a_brute_force_count_for_long_sessions(spark):
    from cartwheel.streaming.web import sessions_batch
    rnd = random.Random(11)
    rows, t = [], 1736150400000
    for i in range(300):
        t += rnd.choice([60_000, 600_000, 1_800_000, 1_800_001, 7_200_000])   # gaps around the 30-minute rule
        rows.append((f"e{i}", "crawl" if i % 3 else "s2", "u", "view_item", "p", "c", t, "ip", "desktop", None))
    df = spark.createDataFrame(rows, "event_id string, session_id string, user_id string, event_type string, "
                                     "product_id string, category string, timestamp long, ip_address string, "
                                     "device_type string, received_at timestamp")
    got = sorted((r.session_id, r.session_start, r.event_count) for r in sessions_batch(df).collect())
    want = []
    for sid in ("crawl", "s2"):
        ts = sorted(r[6] for r in rows if r[1] == sid)
        start, n, prev = ts[0], 0, None
        for x in ts:
            if prev is not None and x - prev > 1_800_000:
                want.append((sid, start, n))
                start, n = x, 0
            n, prev = n + 1, x
        want.append((sid, start, n))
    import datetime as dt
    want = sorted((s, dt.datetime.fromtimestamp(a / 1000, dt.timezone.utc).replace(tzinfo=None), n) for s, a, n in want)
    assert got == want

"""Point-in-time questions: interval semantics and the exact interval join."""

from __future__ import annotations

import datetime as dt
import random

from helpers import history_df
from tidemark.functions.time import utc
from tidemark.operators import temporal

H0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def life_cycle(spark):
    return history_df(spark, [(101, 123, H0, "some_asset_info", H0 + HOUR, False, "c"),
                              (101, 123, H0 + HOUR, "new_asset_info", H0 + 2 * HOUR, False, "u")])


def test_start_inclusive_end_exclusive(spark):
    h = life_cycle(spark)

    def at(t):
        return [r.asset_info for r in temporal.point_in_time(h, 123, t).collect()]

    assert at(H0 - dt.timedelta(microseconds=1)) == []
    assert at(H0) == ["some_asset_info"]
    assert at(H0 + HOUR) == ["new_asset_info"]
    assert at(H0 + 2 * HOUR) == []


def test_point_in_time_filter_reaches_the_scan(spark, scratch):
    life_cycle(spark).write.parquet(f"{scratch}/h")
    h = spark.read.parquet(f"{scratch}/h")
    plan = temporal.point_in_time(h, 123, H0)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(owner_id,123)" in plan


def naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def brute(probes, versions):
    out = []
    for pid, owner, t in probes:
        hits = [(pid, owner, t, s, info, st) for (s, o, st, info, en) in versions
                if t is not None and o == owner and st <= t and (en is None or t < en)]
        out.extend(hits or [(pid, owner, t, None, None, None)])
    return sorted((tuple(naive(v) for v in r) for r in out), key=repr)


def test_probe_join_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

    def t(sec):
        return base + dt.timedelta(seconds=sec, microseconds=rnd.choice([0, 0, 500_000]))

    versions = []
    for i in range(300):
        owner = rnd.choice([100, 100, 100, 1, 2, 3])
        s = rnd.randrange(0, 400_000)
        kind = rnd.random()
        if kind < 0.2:
            end = None
        elif kind < 0.3:
            end = t(s - rnd.randrange(0, 50))          # inverted or empty
        else:
            end = t(s + rnd.choice([1, 59, 3600, 86_400, 200_000]))
        versions.append((i, owner, t(s), f"p{i}", end))
    probes = [(j, rnd.choice([100, 1, 2, 9]),
               None if j % 37 == 0 else (versions[rnd.randrange(300)][2] if j % 3 == 0 else t(rnd.randrange(0, 500_000))))
              for j in range(400)]
    h = history_df(spark, [(s, o, st, info, en, en is None, "c") for (s, o, st, info, en) in versions])
    p = spark.createDataFrame(probes, "probe_id bigint, owner_id int, as_of timestamp")
    got = sorted((tuple(r) for r in temporal.answer_probes(p, h).collect()), key=repr)
    want = brute(probes, [(s, o, st, info, en) for (s, o, st, info, en) in versions])
    assert got == want


def test_daily_active_counts_each_midnight(spark):
    d = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    h = history_df(spark, [(1, 7, d, "a", d + dt.timedelta(days=2), False, "c"),
                           (2, 7, d + dt.timedelta(hours=1), "b", None, True, "c"),
                           (3, 8, d - dt.timedelta(hours=1), "c", d, False, "c")])
    got = {r.day.isoformat(): (r.versions, r.owners)
           for r in temporal.daily_active(h, dt.date(2025, 3, 1), dt.date(2025, 3, 5)).collect()}
    assert got == {"2025-03-01": (0, 0), "2025-03-02": (1, 1), "2025-03-03": (2, 1),
                   "2025-03-04": (1, 1), "2025-03-05": (1, 1)}


def test_holdings_changes(spark):
    t1, t2 = utc(2025, 4, 1), utc(2025, 5, 1)
    early, mid = utc(2025, 3, 1), utc(2025, 4, 15)
    h = history_df(spark, [(1, 7, early, "a", None, True, "c"),                 # unchanged
                           (2, 8, early, "a", mid, False, "c"), (2, 8, mid, "A", None, True, "u"),  # changed
                           (3, 9, mid, "x", None, True, "c"),                   # added
                           (4, 6, early, "y", mid, False, "c")])                # removed
    got = {r.owner_id: r.change for r in temporal.holdings_changes(h, t1, t2).collect()}
    assert got == {8: "changed", 9: "added", 6: "removed"}


def test_compaction_merges_touching_repeats_only(spark):
    from tidemark.operators import audit

    def t(h):
        return H0 + dt.timedelta(hours=h)

    h = history_df(spark, [
        (1, 7, t(0), "a", t(1), False, "c"), (1, 7, t(1), "a", t(2), False, "u"),   # merged ...
        (1, 7, t(2), "a", None, True, "u"),                                         # ... into one open run
        (2, 8, t(0), "b", t(1), False, "c"), (2, 8, t(1), "B", t(2), False, "u"),   # payload differs
        (3, 9, t(0), "c", t(1), False, "c"), (3, 9, t(3), "c", None, True, "u"),    # gap: not touching
        (4, 9, t(1), "d", t(3), False, "c"),
    ])
    got = sorted(tuple(naive(v) for v in r) for r in audit.compact_runs(h).collect())
    n = naive
    assert got == sorted([
        (1, 7, n(t(0)), "a", None, True, "c"),
        (2, 8, n(t(0)), "b", n(t(1)), False, "c"), (2, 8, n(t(1)), "B", n(t(2)), False, "u"),
        (3, 9, n(t(0)), "c", n(t(1)), False, "c"), (3, 9, n(t(3)), "c", None, True, "u"),
        (4, 9, n(t(1)), "d", n(t(3)), False, "c")])
    # The same with each owner's rows cut into time ranges.
    edges = [float((H0 + dt.timedelta(hours=1, minutes=30)).timestamp() * 1e6)]
    assert sorted(tuple(naive(v) for v in r) for r in audit.compact_runs(h, edges).collect()) == got


def brute_compaction(rows):
    """Runs of an owner's rows in (start, source) order merged when they repeat and touch."""
    out = []
    by_owner = {}
    for r in rows:
        by_owner.setdefault(r[1], []).append(r)
    for owner, rs in by_owner.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        run = None
        for r in rs:
            if run and run["src"] == r[0] and run["info"] == r[3] and run["end"] == r[2]:
                run["end"] = r[4]
            else:
                if run:
                    out.append(run)
                run = {"src": r[0], "owner": owner, "start": r[2], "info": r[3], "end": r[4], "op": r[6]}
        if run:
            out.append(run)
    return sorted((x["src"], x["owner"], x["start"], x["info"], x["end"], x["end"] is None, x["op"]) for x in out)


def test_compaction_equals_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from tidemark.operators import audit

    base = dt.datetime(2025, 3, 1)
    row = st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(0, 6), st.sampled_from(["a", "b"]),
                    st.one_of(st.none(), st.integers(0, 7)), st.sampled_from(["c", "u"]))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=10, unique_by=lambda r: (r[0], r[1], r[2])))
    def check(raw):
        def t(h):
            return None if h is None else base + dt.timedelta(hours=h)
        rows = [(s, o, t(a), info, t(e), e is None, op) for s, o, a, info, e, op in raw]
        h = history_df(spark, [(s, o, a.replace(tzinfo=dt.timezone.utc), i, None if e is None else
                                e.replace(tzinfo=dt.timezone.utc), c, op) for s, o, a, i, e, c, op in rows])
        got = sorted(tuple(naive(v) for v in r) for r in audit.compact_runs(h).collect())
        assert got == brute_compaction(rows)

    check()

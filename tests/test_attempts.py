
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import rows
from yieldlens.operators import attempts


def _decisions(spark, log, window=900, limit=5):
    df = attempts.throttle_decisions(rows.attempts(spark, log), window, limit)
    return [r["decision"] for r in df.orderBy("attempt_id").collect()]


def _replay(log, window, limit):
    """Straightforward replay of the limiter, one client at a time."""
    out = {}
    by_client = {}
    for i, (t, ok, client) in enumerate(log):
        by_client.setdefault(client, []).append((t, i + 1, ok))
    for client, items in by_client.items():
        recorded = []
        for t, aid, ok in sorted(items):
            recorded = [r for r in recorded if r > t - window]
            n = len(recorded)
            if n >= limit:
                out[aid] = ("blocked", n)
            elif ok:
                out[aid] = ("ok", n)
                recorded = []
            else:
                out[aid] = ("failed", n)
                recorded.append(t)
    return out


def test_limit_reached_blocks_the_next_attempt(spark):
    assert _decisions(spark, [(0, False), (1, False), (2, False), (3, True)], limit=3) == \
        ["failed", "failed", "failed", "blocked"]


def test_block_lifts_when_the_window_has_passed(spark):
    log = [(40, False), (250, False), (700, False), (939, True), (940, True), (1150, False)]
    assert _decisions(spark, log, limit=2) == ["failed", "failed", "blocked", "blocked", "ok", "failed"]


def test_success_clears_history(spark):
    assert _decisions(spark, [(0, False), (1, True), (2, False), (3, False)], limit=2) == \
        ["failed", "ok", "failed", "failed"]


def test_sixth_failure_is_blocked(spark):
    assert _decisions(spark, [(i, False) for i in range(6)]) == ["failed"] * 5 + ["blocked"]


def test_expired_failure_and_blocked_success(spark):
    log = [(0, False), (1, False), (899, True), (900, False), (901, True), (902, False)]
    assert _decisions(spark, log, limit=2) == ["failed", "failed", "blocked", "failed", "ok", "failed"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20_000), st.booleans(), st.sampled_from(["a", "b", "c"])),
                min_size=1, max_size=120),
       st.integers(1, 4), st.sampled_from([60, 900, 3000]))
def test_limiter_equals_a_plain_replay(spark, log, limit, window):
    df = attempts.throttle_decisions(rows.attempts(spark, log), window, limit)
    got = {r["attempt_id"]: (r["decision"], r["recent_failures"]) for r in df.collect()}
    assert got == _replay(log, window, limit)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.booleans(), st.sampled_from(["a", "b"])),
                min_size=1, max_size=120), st.sampled_from([60, 900]))
def test_trailing_failures_equal_brute_force(spark, log, window):
    df = attempts.trailing_failures(rows.attempts(spark, log), window, 3)
    got = {r["attempt_id"]: r["failures"] for r in df.collect()}
    want = {i + 1: sum(1 for (t2, ok2, c2) in log if c2 == c and not ok2 and t - window < t2 <= t)
            for i, (t, ok, c) in enumerate(log)}
    assert got == want


def test_repeated_attempt_rows_count_once(spark):
    df = rows.attempts(spark, [(0, False), (1, False)])
    doubled = df.unionByName(df.where("attempt_id = 1"))
    out = attempts.trailing_failures(doubled, 900, 5).orderBy("attempt_id").collect()
    assert [r["failures"] for r in out] == [1, 2]


def test_blocked_summary_and_heavy_hitters(spark):
    log = [(i, False, "scan") for i in range(10)] + [(i, True, f"user{i}") for i in range(5)] + [(20, False, "u1")]
    decisions = attempts.throttle_decisions(rows.attempts(spark, log), 900, 5)
    summary = {r["client"]: r for r in attempts.blocked_clients_summary(decisions).collect()}
    assert (summary["scan"]["attempts"], summary["scan"]["failed"], summary["scan"]["blocked"]) == (10, 5, 5)
    top = {r["client"]: r["approx_failures"] for r in
           attempts.top_failing_clients(rows.attempts(spark, log), 0.2).collect()}
    assert top == {"scan": 10.0}

"""Campaigns of sign-in failures.  Clients and times are made up for the test."""

import random
from itertools import combinations

import duckdb
import pytest

from tests import rows
from tests.compare import normalized, spark_rows
from yieldlens.operators.campaigns import sign_in_campaigns
from yieldlens.reference_sql import reference_queries


def _bursts(spark, clients):
    """Each client fails once in each of its windows of ten minutes."""
    return rows.attempts(spark, [(burst * 600 + i % 600, False, client) for i, (client, own) in enumerate(clients.items()) for burst in own])


def _campaigns(clients):
    """Every pair compared, then joined up."""
    groups = {c: {c} for c in clients}
    for a, b in combinations(clients, 2):
        shared = len(clients[a] & clients[b])
        if shared >= 3 and 2 * shared >= len(clients[a] | clients[b]) and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    return {c: (min(g), len(g)) for c, g in groups.items() if len(g) > 1}


@pytest.mark.parametrize("seed", range(4))
def test_campaigns_equal_a_comparison_of_all_pairs(spark, seed):
    draw = random.Random(seed)
    plans = [set(draw.sample(range(60), draw.randint(3, 14))) for _ in range(8)]
    clients = {f"c{i:02}": {b for b in draw.choice(plans) if draw.random() < 0.8} | set(draw.sample(range(60), draw.randint(0, 3)))
               for i in range(70)}
    got = sign_in_campaigns(_bursts(spark, clients)).collect()
    assert {r.client: (r.campaign, r.clients) for r in got} == _campaigns(clients)
    assert all(r.bursts == r.failures == len(clients[r.client]) for r in got)


def test_successes_unknown_clients_and_copies_do_not_count(spark):
    log = _bursts(spark, {"b": {1, 2, 3}, "a": {1, 2, 3}, "unknown": {1, 2, 3}, "few": {1, 2}, "busy": set(range(1, 8))})
    found = sign_in_campaigns(log.union(log).union(log.selectExpr("attempt_id + 1000", "'fine'", "ts", "true", "username")))
    assert [(r.client, r.campaign, r.clients, r.failures) for r in found.orderBy("client").collect()] == [("a", "a", 2, 3), ("b", "a", 2, 3)]


def test_campaigns_equal_the_reference_query(spark):
    log = _bursts(spark, {"a": {1, 2, 3, 4}, "b": {2, 3, 4, 5}, "c": {3, 4, 5, 6}, "d": {4, 5, 6, 9, 10, 11}, "e": {20, 21, 22}, "f": {20, 21, 22}})
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("login_attempts", log.toArrow())
    expected = con.execute(reference_queries()["sign_in_campaigns"]).fetchall()
    assert len(expected) == 5 and normalized(spark_rows(sign_in_campaigns(log))[1]) == normalized(expected)

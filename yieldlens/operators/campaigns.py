"""Password guessing that is spread over many addresses.

Each address stays below the limiter's threshold, but all of them fail in the same short
bursts.  Addresses whose bursts largely agree are linked, and linked ones form a campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.attempts import MICROS, distinct_attempts
from yieldlens.operators.components import component_roots


def _similar_sets(sets: DataFrame, shared: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of clients that share at least ``shared`` bursts and half of all
    that either has.

    Two such sets have one of their rarest bursts in common, even if each leaves out as many of
    the commonest as it could miss.  Only clients that meet in one of those are compared.
    """
    # There is one row per burst time: some 50,000 a year, however many clients there are.
    common = sets.select(F.explode("bursts").alias("burst")).groupBy("burst").agg(F.count(F.lit(1)).alias("clients"))
    needed = F.greatest(F.lit(shared), F.ceil(F.col("size") / 2))
    ranked = (sets.select("client", F.size("bursts").alias("size"), F.explode("bursts").alias("burst"))
              .join(F.broadcast(common), "burst").groupBy("client", "size")
              .agg(F.array_sort(F.collect_list(F.struct("clients", "burst"))).alias("ranked")))
    rare = ranked.select("client", "size", F.explode(F.slice("ranked.burst", F.lit(1), (F.col("size") - needed + 1).cast("int"))).alias("burst"))
    a, b = rare.alias("a"), rare.alias("b")
    near_size = F.greatest("a.size", "b.size") <= 2 * F.least("a.size", "b.size")
    met = (a.join(b, (F.col("a.burst") == F.col("b.burst")) & (F.col("a.client") < F.col("b.client")) & near_size)
           .select(F.col("a.client").alias("a"), F.col("b.client").alias("b")).distinct())
    both = (met.join(sets.select(F.col("client").alias("a"), F.col("bursts").alias("of_a")), "a")
            .join(sets.select(F.col("client").alias("b"), F.col("bursts").alias("of_b")), "b")
            .withColumn("shared", F.size(F.array_intersect("of_a", "of_b"))))
    return both.where((F.col("shared") >= shared) & (3 * F.col("shared") >= F.size("of_a") + F.size("of_b"))).select("a", "b")


def sign_in_campaigns(attempts: DataFrame, minutes: int = 10, shared: int = 3) -> DataFrame:
    """Clients that fail to sign in during the same bursts as others, with their campaign.

    A burst is a window of ``minutes`` in which a client fails.  Clients are linked if they share
    at least ``shared`` bursts and half of all that either has; a campaign holds all clients that
    links connect, and is named after the first of them.  ``bursts`` and ``failures`` are the
    client's own; ``clients``, ``first_ts`` and ``last_ts`` are the campaign's.  The client
    ``unknown`` stands for many and is left out.
    """
    failures = distinct_attempts(attempts).where("not ok and client != 'unknown'")
    bursts = (failures.groupBy("client", F.floor(F.col("_t") / (minutes * 60 * MICROS)).alias("burst"))
              .agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    clients = (bursts.groupBy("client")
               .agg(F.array_sort(F.collect_list("burst")).alias("bursts"), F.sum("failures").alias("failures"),
                    F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
               .where(F.size("bursts") >= shared).checkpoint())
    # Clients with the very same bursts are compared once, through the first of them.
    alike = clients.groupBy("bursts").agg(F.min("client").alias("first_alike"))
    links = _similar_sets(alike.select(F.col("first_alike").alias("client"), "bursts"), shared)
    roots = component_roots(links).select(F.col("node").alias("first_alike"), "root")
    members = (clients.join(alike, "bursts").join(roots, "first_alike", "left")
               .withColumn("campaign", F.coalesce("root", "first_alike")))
    campaigns = (members.groupBy("campaign").agg(F.count(F.lit(1)).alias("clients"), F.min("first_ts").alias("first_ts"),
                                                 F.max("last_ts").alias("last_ts")).where("clients > 1"))
    return (members.select("client", "campaign", F.size("bursts").cast("bigint").alias("bursts"), "failures")
            .join(campaigns, "campaign")
            .select("client", "campaign", "clients", "bursts", "failures", "first_ts", "last_ts"))

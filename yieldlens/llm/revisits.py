"""Complete "not modified" records of a crawl from the response they refer to.

A crawler that gets "304 Not Modified" stores a revisit record without a body.  Its content is
that of the latest full response for the same address before it.  The operator finds that
response, checks that the validators of both agree, and merges the header fields that such an
answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SLICE_SECONDS = 86_400

# Header fields that a "not modified" answer may update in the stored response.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "vary")

TRACKING = "utm_[a-z]+|gclid|fbclid|sessionid|phpsessid|jsessionid"


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters, the order of parameters and
    a closing slash are left out of account, as is the letter case of the host.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~F.lower(p).rlike(f"^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _fields(headers: str) -> str:
    """Header fields as entries with lower-case names, the first of each name."""
    entries = f"transform(map_entries({headers}), e -> struct(lower(e.key) as key, e.value as value))"
    return (f"coalesce(filter(array_sort({entries}), (e, i) -> i = 0 or "
            f"e.key != element_at(array_sort({entries}), i).key), array())")


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit: ``record_id``, ``url_key``, ``refers_to``, ``outcome`` and ``headers``.

    ``records`` has ``record_id`` (unique but for repeated rows, which count once), ``record_type`` (``response`` or ``revisit``),
    ``url``, ``fetched_at`` (timestamp), ``payload_digest`` and ``headers`` (map of strings).
    ``refers_to`` is the latest response fetched before the revisit, the larger id of two at
    the same time.  The ``outcome`` compares payload digest, ``etag`` and ``last-modified``,
    as far as both records have them: ``resolved`` when one agrees and none differs,
    ``changed`` when one differs, ``unverified`` when there is nothing to compare, and
    ``missing`` without a response.  Only resolved and unverified revisits get headers: those
    of the response, updated by the fields that a "not modified" answer may change.  Records
    without address or time take no part, so such a revisit is ``missing``.

    The search runs within slices of time, and each slice hands its last response on.  So an
    address that makes up much of a crawl is shared out over many tasks.
    """
    records = records.dropDuplicates(["record_id"])
    rows = records.select("record_id", "record_type", canonical_url(F.col("url")).alias("url_key"),
                          F.unix_micros("fetched_at").alias("at"))
    usable = F.col("url_key").isNotNull() & F.col("at").isNotNull()
    rows = rows.where(usable).withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    response = F.when(F.col("record_type") == "response", F.struct("at", "record_id"))

    within = Window.partitionBy("url_key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = (rows.groupBy("url_key", "slice").agg(F.max(response).alias("last"))
              .withColumn("handed", F.max("last").over(across)).select("url_key", "slice", "handed"))
    referred = (rows.withColumn("found", F.max(response).over(within)).where("record_type = 'revisit'")
                .join(handed, ["url_key", "slice"])
                .select("record_id", F.coalesce("found", "handed")["record_id"].alias("refers_to")))

    stored = records.select(F.col("record_id").alias("_response"), F.col("payload_digest").alias("old_digest"),
                            F.expr(_fields("headers")).alias("old")).where(F.col("record_type") == "response")
    revisits = (records.where("record_type = 'revisit'")
                .select("record_id", canonical_url(F.col("url")).alias("url_key"), "payload_digest",
                        F.expr(_fields("headers")).alias("new")))
    # A revisit without a response looks for its own id, which no response has: nulls would meet in one task.
    both = (revisits.join(referred, "record_id", "left").withColumn("_response", F.coalesce("refers_to", "record_id"))
            .join(stored, "_response", "left"))

    def value(fields: str, name: str) -> Column:
        return F.expr(f"regexp_replace(get(filter({fields}, e -> e.key = '{name}'), 0).value, '^W/', '')")

    same = [F.col("payload_digest") == F.col("old_digest"), value("new", "etag") == value("old", "etag"),
            value("new", "last-modified") == value("old", "last-modified")]
    differs = F.lit(False)
    agrees = F.lit(False)
    for s in same:
        differs, agrees = differs | F.coalesce(~s, F.lit(False)), agrees | F.coalesce(s, F.lit(False))
    outcome = (F.when(F.col("refers_to").isNull(), "missing").when(differs, "changed")
               .when(agrees, "resolved").otherwise("unverified"))
    updates = ", ".join(f"'{name}'" for name in UPDATABLE)
    merged = F.expr(f"map_from_entries(concat(filter(old, o -> not (o.key in ({updates}) and "
                    f"exists(new, n -> n.key = o.key))), filter(new, n -> n.key in ({updates}))))")
    return both.withColumn("outcome", outcome).select(
        "record_id", "url_key", "refers_to", "outcome",
        F.when(F.col("outcome").isin("resolved", "unverified"), merged).alias("headers"))

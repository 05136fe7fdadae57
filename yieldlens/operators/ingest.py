"""Ingest of landed vendor poll responses.

Each landed line should hold one JSON envelope ``{success, exception, code, result}``.
A line is ``malformed`` when it is not one JSON object (or its ``result`` is neither
null nor an object), an ``api_error`` when ``success`` is falsy, ``empty`` when there
is no result, and ``ok`` otherwise.  An ok result is typed into reading columns;
lines with a bad key, time or number are quarantined with a reason.  Typed readings
are appended first-write-wins on ``(inverter_sn, sn, upload_time)``: a key already
stored, or seen on an earlier line (by ``received_at``, then line text), is a
duplicate, even when its values differ.

Parsing uses Spark's VARIANT type (``try_parse_json``), which rejects truncated text,
trailing commas and non-JSON bodies, keeps member names case-sensitive and keeps exact
number text, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.schemas import MEASURE_COLUMNS, PAYLOAD_MEMBERS, READING_COLUMNS, READING_KEY

OUTCOMES = ("saved", "duplicate", "empty", "failed", "rejected")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")

UPLOAD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
UTC_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
OBJECT_TEXT_PATTERN = r"(?s)^\s*\{.*\}\s*$"


def _fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator.

    The optimizer neither inlines projections into, pushes filters below, nor infers
    constraints through a generator, so expensive parse expressions are computed once,
    in a method small enough for whole-stage code generation, and later joins plan
    against plain columns instead of the whole typing expression tree.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Add ``_list``, the line parsed as a list, and ``_closes``, whether it ends that list itself.

    The parser stops after the first value and ignores what follows, so the line is parsed
    as the only element of an array: anything behind it then breaks the array or becomes a
    second element.  Only a line that closes that array itself passes both; such a line is
    parsed once more, as a member of an object, which it cannot close as well.  Of members
    with the same name the last one counts.
    """
    conf = lines.sparkSession.conf
    repeated, before = "spark.sql.variant.allowDuplicateKeys", conf.get("spark.sql.variant.allowDuplicateKeys")
    conf.set(repeated, "true")  # read when an expression is resolved, so set only meanwhile
    try:
        parsed = lines.select("*", F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))).alias("_list"),
                              F.when(F.col("line").rlike(r"\}\s*\]"),
                                     F.try_parse_json(F.concat(F.lit('{"line":'), "line", F.lit("}"))).isNull())
                              .otherwise(False).alias("_closes"))
        parsed.schema
    finally:
        conf.set(repeated, before)
    return parsed


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(type_name: Column) -> Column:
    cond = F.lit(False)
    for prefix in NUMERIC_PREFIXES:
        cond = cond | type_name.startswith(prefix)
    return cond


def parse_payloads(lines: DataFrame) -> DataFrame:
    """Decode each landed line into the envelope's members, keeping the raw line.

    ``success_raw`` is the member's JSON text (``true``, ``0``, ``null``, ``""`` ...),
    ``code`` is kept only when it is a JSON integer, and ``result`` becomes a map of
    member name to text (strings unquoted, numbers exactly as sent, JSON null as NULL).
    Every parsed column is NULL when the line is not one JSON object.

    The parse runs in stages (one projection each) so the variant is decoded once per
    line rather than once per output column.
    """
    base = ["line", "received_at", "source_file"]
    staged = _fence(_parsed_lines(lines.select(*base)))
    staged = staged.select(*base, F.variant_get("_list", "$[0]", "variant").alias("_v"),
                           (F.variant_get("_list", "$[1]", "variant").isNotNull() | F.col("_closes")).alias("_more"))
    # Text that starts with "{" and parses is a JSON object.
    valid = F.col("_v").isNotNull() & ~F.col("_more") & F.col("line").rlike(OBJECT_TEXT_PATTERN)
    staged = staged.select(*base, F.coalesce(valid, F.lit(False)).alias("valid_json"),
                           F.when(valid, F.col("_v")).alias("_v"))
    staged = staged.select(
        *base, "valid_json",
        F.variant_get(F.col("_v"), "$.success", "variant").alias("_success"),
        F.variant_get(F.col("_v"), "$.code", "variant").alias("_code"),
        F.variant_get(F.col("_v"), "$.result", "variant").alias("_result"),
        F.try_variant_get(F.col("_v"), "$.exception", "string").alias("exception"))
    return _fence(staged.select(
        *base, "valid_json",
        F.to_json(F.col("_success")).alias("success_raw"),
        "exception",
        F.when(_type_of(F.col("_code")).isin(*INTEGER_TYPES),
               F.try_variant_get(F.col("_code"), "$", "bigint")).alias("code"),
        F.col("_result").try_cast("map<string,string>").alias("result"),
        F.col("_result").isNotNull().alias("_result_present"),
        F.is_variant_null(F.col("_result")).alias("_result_null"),
        _type_of(F.col("_success")).alias("_success_type"),
        F.try_variant_get(F.col("_success"), "$", "double").alias("_success_num"),
    ))


def _status(parsed: DataFrame) -> Column:
    falsy = (F.col("success_raw").isNull()
             | F.col("success_raw").isin("null", "false", '""')
             | (_is_numeric(F.col("_success_type")) & (F.col("_success_num") == 0)))
    present = F.col("_result_present") & ~F.col("_result_null")
    no_result = ~present | (F.size(F.col("result")) == 0)
    return (F.when(~F.col("valid_json") | (present & F.col("result").isNull()), F.lit("malformed"))
            .when(falsy, F.lit("api_error"))
            .when(no_result, F.lit("empty"))
            .otherwise(F.lit("ok")))


def classify_payloads(lines: DataFrame) -> DataFrame:
    """Label each line ``malformed``, ``api_error``, ``empty`` or ``ok`` (first match
    wins), keeping the vendor's error text and code."""
    parsed = parse_payloads(lines)
    return parsed.select("line", "received_at", "source_file", _status(parsed).alias("status"),
                         "exception", "code")


def _typed_columns() -> tuple[list[Column], Column]:
    """Reading columns typed from the ``_t_<column>`` text columns, and the reject
    reason."""
    text = {col: F.col(f"_t_{col}") for col in PAYLOAD_MEMBERS.values()}
    cols: dict[str, Column] = {}
    bad_number = F.lit(False)
    for col in MEASURE_COLUMNS:
        value = text[col].try_cast("decimal(10,2)")
        cols[col] = value
        bad_number = bad_number | (text[col].isNotNull() & value.isNull())
    up = text["upload_time"]
    cols["upload_time"] = F.when(up.rlike(UPLOAD_TIME_PATTERN), up.try_cast("timestamp_ntz"))
    utc = F.when(text["utc_time"] != "", text["utc_time"])
    cols["utc_time"] = F.when(utc.rlike(UTC_TIME_PATTERN), utc.try_cast("timestamp"))
    for col in ("inverter_sn", "sn", "inverter_type", "inverter_status", "bat_status"):
        cols[col] = text[col]
    bad_key = (F.coalesce(cols["inverter_sn"], F.lit("")) == "") | (F.coalesce(cols["sn"], F.lit("")) == "")
    bad_time = cols["upload_time"].isNull() | (utc.isNotNull() & cols["utc_time"].isNull())
    reason = (F.when(bad_key, F.lit("bad_key")).when(bad_time, F.lit("bad_time"))
              .when(bad_number, F.lit("bad_number")))
    ordered = [cols[c].alias(c) for c in READING_COLUMNS if c != "received_at"]
    return ordered, reason


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status and, for ok lines, typed reading columns and the
    reject reason (NULL when the reading is accepted)."""
    parsed = parse_payloads(lines)
    base = ["line", "received_at", "source_file", "status"]
    with_text = parsed.select(
        "line", "received_at", "source_file", _status(parsed).alias("status"),
        *[F.try_element_at(F.col("result"), F.lit(member)).alias(f"_t_{col}")
          for member, col in PAYLOAD_MEMBERS.items()])
    cols, reason = _typed_columns()
    return _fence(with_text.select(*base, *cols,
                                   F.when(F.col("status") == "ok", reason).alias("reject_reason")))


def project_samples(lines: DataFrame) -> DataFrame:
    """Typed reading columns for every ok line, with a reject reason for bad keys,
    times or numbers (first match wins)."""
    typed = typed_lines(lines).where(F.col("status") == "ok")
    return typed.select("line", "received_at", *[c for c in READING_COLUMNS if c != "received_at"],
                        "reject_reason")


def quarantined_payloads(lines: DataFrame) -> DataFrame:
    """Lines that cannot become readings: malformed, or ok but rejected by typing."""
    return quarantined(typed_lines(lines))


def quarantined(typed: DataFrame) -> DataFrame:
    """``quarantined_payloads`` of lines that are typed already."""
    reason = F.when(F.col("status") == "malformed", F.lit("malformed")).otherwise(F.col("reject_reason"))
    return (typed.where((F.col("status") == "malformed")
                        | ((F.col("status") == "ok") & F.col("reject_reason").isNotNull()))
            .select("line", "received_at", "source_file", reason.alias("reason")))


def stored_keys(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keys of the stored readings that candidate rows could collide with.

    On the month-partitioned history table (``day`` and ``month_start`` stored) only the
    candidates' months and days are read: a broadcast semi-join on the partition column
    lets Spark prune every other month, so an ingest run or micro-batch does not scan
    the whole history.  Other tables are compared key for key.
    """
    if {"day", "month_start"} <= set(existing.columns):
        days = (candidates.select(F.to_date("upload_time").alias("day")).distinct()
                .withColumn("month_start", F.trunc("day", "month")))
        existing = existing.join(F.broadcast(days), ["month_start", "day"], "left_semi")
    return existing.select(*READING_KEY)


def _accepted() -> Column:
    return (F.col("status") == "ok") & F.col("reject_reason").isNull()


def stored_line_keys(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """Those keys of accepted lines that the stored readings hold already.

    ``typed_outcomes`` and ``new_readings`` give the same with these few keys as with all stored
    readings, so a caller that needs both can read the stored readings once.
    """
    accepted = typed.where(_accepted())
    return stored_keys(existing, accepted).join(accepted, list(READING_KEY), "left_semi")


def _key_salt() -> Column:
    return F.xxhash64(*READING_KEY)


def rank_lines(typed: DataFrame) -> DataFrame:
    """Number accepted lines per reading key in arrival order (received_at, then line
    text, then source file) in one window over all lines.

    Lines that are not accepted get a salt from their own content, so they spread
    over many window partitions instead of piling into the NULL-key group.
    """
    salt = F.when(_accepted(), _key_salt()).otherwise(F.xxhash64("line", "received_at", "source_file"))
    w = Window.partitionBy(*READING_KEY, "_salt").orderBy("received_at", "line", "source_file")
    return typed.withColumn("_salt", salt).withColumn("_arrival", F.row_number().over(w))


def rank_accepted(typed: DataFrame) -> DataFrame:
    """Accepted lines numbered per reading key in arrival order."""
    return rank_lines(typed.where(_accepted()))


def new_readings(ranked: DataFrame, existing: DataFrame) -> DataFrame:
    """The first accepted line of every key not yet stored, as reading rows."""
    firsts = ranked.where(_accepted() & (F.col("_arrival") == 1))
    return firsts.join(stored_keys(existing, firsts), list(READING_KEY), "left_anti").select(*READING_COLUMNS)


def append_new_samples(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Typed readings whose key is not stored yet; the first line with a key wins."""
    return new_readings(rank_accepted(typed_lines(lines)), existing)


def line_outcomes(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Every line with its ingest outcome: saved, duplicate, empty, failed or rejected."""
    return typed_outcomes(typed_lines(lines), existing)


def typed_outcomes(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """``line_outcomes`` of lines that are typed already.

    Stored keys carry the same salt as accepted lines.  The join then works on the ranked
    rows where they are, and lines without a key stay spread over all partitions.
    """
    ranked = rank_lines(typed)
    stored = (stored_keys(existing, typed.where(_accepted())).select(*READING_KEY, _key_salt().alias("_salt"))
              .distinct().withColumn("_stored", F.lit(True)))
    outcome = (F.when(F.col("status").isin("malformed", "api_error"), F.lit("failed"))
               .when(F.col("status") == "empty", F.lit("empty"))
               .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
               .when((F.col("_arrival") == 1) & F.col("_stored").isNull(), F.lit("saved"))
               .otherwise(F.lit("duplicate")))
    return (ranked.join(stored, [*READING_KEY, "_salt"], "left")
            .select("line", "received_at", "source_file", outcome.alias("outcome")))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Lines per outcome, all five outcomes present (0 when none)."""
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    all_outcomes = outcomes.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (all_outcomes.join(counts, "outcome", "left")
            .select("outcome", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def outcomes_by_file(outcomes: DataFrame) -> DataFrame:
    """Per landed file: its line count and the count of each outcome."""
    return (outcomes.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[F.count(F.when(F.col("outcome") == o, True)).alias(o) for o in OUTCOMES]))

"""Find personal data in texts with Spark's own functions.

Patterns propose spans, checks confirm them (ranges of address parts, digit counts, the Luhn
sum of card numbers, the mod-97 sum of bank accounts), and words nearby adjust each span's
score.  Spark's functions return what a pattern matches but not where, so places are added up
from the lengths of the matches and of the stretches between them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F


class Kind(NamedTuple):
    """A kind of personal data: its pattern, a check in SQL on a match ``m``, the score of a
    confirmed match, and words nearby that make it likelier.

    With a ``step``, the match is the pattern's first group, and the pattern itself takes only
    so many characters: a match that fails its check hides none that starts inside it."""

    pattern: str
    check: str
    score: float
    context: str
    step: int = 0


DIGITS = "regexp_replace(m, '[^0-9]', '')"
LUHN = (f"aggregate(sequence(1, length({DIGITS})), 0, (s, i) -> s + "
        f"int(substr('0123456789' || '0246813579', 1 + int(substr({DIGITS}, -i, 1)) + if(i % 2 = 0, 10, 0), 1))) % 10 = 0")
ACCOUNT = "replace(m, ' ', '')"
MOD_97 = (f"aggregate(split(substr({ACCOUNT}, 5) || substr({ACCOUNT}, 1, 4), ''), 0L, (r, c) -> "
          "if(c = '', r, if(c between '0' and '9', r * 10 + int(c), r * 100 + ascii(c) - 55) % 97)) = 1")

# How many characters an account number has in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNTS = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, codes in ACCOUNT_LENGTHS.items())

# The patterns are written so that the matcher never tries a run of characters twice: a
# repetition keeps what it took, and a match starts where a run or the last match ends.
# Kinds are in the order in which results list them; those after ``phone`` count only with a
# score of at least LEAST_SCORE.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  "true", 0.9, "mail|contact"),
    "ip": Kind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
               "forall(split(m, '[.]'), p -> p rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')",
               0.6, "address|server|host"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", f"length({DIGITS}) between 16 and 19 and {LUHN}",
                 0.8, "card|visa|credit|karte|carte|tarjeta"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) between 8 and 15", 0.7, "phone|call|tel|mobile|fax"),
    "iban": Kind(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{ACCOUNTS})\b))[A-Z0-9]{{4}}", MOD_97, 0.9,
                 "iban|bank|account|konto", step=4),
    "ssn": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
                "not m rlike '^(000|666|9)|-00-|-0000$'", 0.3, "ssn|social security"),
}
ALWAYS = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
BLOCK_CHARS = 1000


NO_SPANS = "cast(array() as array<struct<kind: string, start: bigint, end: bigint, score: double>>)"


def _running(values: str, size: str, combine: str, none: str) -> str:
    """Each value of an array combined with all before it, as in running sums.

    Every step reaches twice as far back as the last, so n values take n log n operations.
    """
    return (f"aggregate(sequence(0, length(bin({size} - 1)) - 1), {values}, (s, k) -> zip_with("
            f"concat(array_repeat({none}, shiftleft(1, k)), slice(s, 1, greatest(0, {size} - shiftleft(1, k)))), s, (a, b) -> {combine}))")


def _cut(start: str, length: str) -> str:
    """A part of the text, from 0, taken from the blocks it lies in, not counted from the text's beginning."""
    first = f"int(({start}) div {BLOCK_CHARS})"
    blocks = f"slice(_blocks, {first} + 1, int(({start} + {length}) div {BLOCK_CHARS}) - {first} + 1)"
    return f"substring(array_join({blocks}, ''), int(({start}) % {BLOCK_CHARS}) + 1, int({length}))"


def _places(name: str) -> str:
    """Where the matches of a kind start, from the stretches before them."""
    taken = KINDS[name].step or "length(m)"
    lengths = f"zip_with(slice(_{name}_gaps, 1, size(_{name})), _{name}, (g, m) -> length(g) + {taken})"
    return f"zip_with({_running(lengths, f'size(_{name})', 'a + b', '0')}, _{name}, (e, m) -> e - {taken})"


def _spans(name: str) -> str:
    """The confirmed matches of a kind with places and scores."""
    kind = KINDS[name]
    confirmed = (f"filter(zip_with({_places(name)}, _{name}, (s, m) -> struct(s, m)), "
                 f"x -> exists(array(x.m), m -> {kind.check}))")
    around = f"lower({_cut(f'greatest(0, x.s - {CONTEXT_CHARS})', f'(least(x.s, {CONTEXT_CHARS}) + length(x.m) + {CONTEXT_CHARS})')})"
    score = f"double(least(1.0, {kind.score} + if({around} rlike '{kind.context}', {CONTEXT_SCORE}, 0.0)))"
    spans = (f"transform({confirmed}, x -> struct('{name}' as kind, bigint(x.s) as start, "
             f"bigint(x.s + length(x.m)) as end, {score} as score))")
    if name not in ALWAYS:
        spans = f"filter({spans}, x -> x.score >= {LEAST_SCORE})"
    return f"if(coalesce(size(_{name}), 0) < 1, {NO_SPANS}, {spans})"


def _with_findings(rows: DataFrame) -> DataFrame:
    """Add ``findings`` to rows with a column ``text``."""
    rows = rows.withColumns({f"_{name}": F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(int(kind.step > 0)))
                             for name, kind in KINDS.items()})
    rows = rows.withColumns({f"_{name}_gaps": F.when(F.size(f"_{name}") > 0, F.split("text", kind.pattern, -1))
                             for name, kind in KINDS.items()})
    matched = " or ".join(f"size(_{name}) > 0" for name in KINDS)
    rows = rows.withColumn("_blocks", F.expr(f"if({matched}, regexp_extract_all(text, '(?s).{{1,{BLOCK_CHARS}}}', 0), null)"))
    return rows.withColumn("findings", F.expr(f"concat({', '.join(map(_spans, KINDS))})"))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``findings``, by kind in the order of ``KINDS``, then start.

    A finding has its ``kind``, ``start`` and ``end`` (code points, end exclusive) and a
    ``score`` between 0 and 1.  Addresses, cards and phone numbers that pass their check
    always count; other kinds need a score of ``LEAST_SCORE``.  A null text has no findings.
    Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _with_findings(rows).select(F.col("id").alias(id_column), "findings")


def redact(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same columns and rows, with personal data in the text replaced by ``[KIND]``.

    Spans that overlap are each named, and nothing of them stays.  A text without findings
    stays as it is.
    """
    others = [F.col(c).alias(f"_kept_{i}") for i, c in enumerate(documents.columns)]
    found = _with_findings(documents.select(*others, F.col(text_column).alias("text")))
    found = found.withColumn("_found", F.array_sort(F.transform("findings", lambda x: F.struct(x["start"], x["end"], x["kind"]))))
    # Up to where the text is dealt with after each finding, beginning with none.
    done = _running("transform(_found, x -> x.end)", "size(_found)", "greatest(a, b)", "0L")
    found = found.withColumn("_done", F.expr(f"if(size(_found) > 0, concat(array(0L), {done}), null)"))
    pieces = (f"zip_with(_found, slice(_done, 1, size(_found)), (x, at) -> if(x.end <= at, '', "
              f"{_cut('at', 'greatest(0L, x.start - at)')} || '[' || upper(x.kind) || ']'))")
    masked = F.expr(f"array_join({pieces}, '') || substring(text, int(element_at(_done, -1)) + 1)")
    text = F.when(F.size("findings") > 0, masked).otherwise(F.col("text"))
    return found.select(*[(text if c == text_column else F.col(f"_kept_{i}")).alias(c)
                          for i, c in enumerate(documents.columns)])

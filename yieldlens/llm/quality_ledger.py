"""Quality rules whose outcomes are stored once and judged by versioned policies.

``rule_ledger`` reads every text once and keeps, per document, the measurements and one bit
for each rule that failed.  A policy is a named set of rules; applying one, or asking what
dropping a rule would change, only reads those bits, never the texts.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from yieldlens.llm.text_arrays import IS_SPACE, mixed, span_hashes, spans_between, text_slices, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 10

# Each rule's condition for failure; its place in this table is its bit.  New rules go at
# the end, so that stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 and 100 * n_dup_lines > 50 * n_lines",
}

POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "odd_word_length", "symbols", "repeated_lines"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum flags between neighbouring cuts."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[cuts])


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per hash: whether its text holds it more than once, and whether it came before."""
    keys = mixed(hashes + mixed(owner.astype(np.uint64)))
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(keys.size, bool)
    before[first] = False
    return count[which] > 1, before


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of some texts, given as their joint bytes and boundaries."""
    texts = np.arange(bounds.size - 1)
    blank = IS_SPACE[data]
    starts, ends = spans_between(blank, bounds)
    word_cuts = np.searchsorted(starts, bounds)
    words = np.diff(word_cuts)
    owner = np.repeat(texts, words)
    repeated = np.zeros(starts.size, bool)
    threes = windows(span_hashes(data, starts, ends), 3)
    inside = owner[2:] == owner[:-2]
    at = np.flatnonzero(inside)
    again, _ = _repeats(threes[inside], owner[at])
    for k in range(3):
        repeated[at[again] + k] = True

    line_starts, line_ends = spans_between(NEWLINE[data], bounds)
    words_before = np.searchsorted(starts, np.stack((line_starts, line_ends)))
    worded = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_cuts = np.searchsorted(line_starts, bounds)
    _, seen = _repeats(span_hashes(data, line_starts, line_ends), np.repeat(texts, np.diff(line_cuts)))
    return {
        "n_words": words,
        "word_chars": _per_text(~blank & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(IS_SYMBOL[data], bounds),
        "n_lines": np.diff(line_cuts),
        "n_dup_lines": _per_text(seen, line_cuts),
        "n_repeat_words": _per_text(repeated, word_cuts),
    }


def _measured(batches):
    for batch in batches:
        parts = [measure(part.data, part.bounds) for part in text_slices(batch.column(batch.num_columns - 1))]
        values = [pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64()) for m in MEASURES]
        yield pa.record_batch([*batch.columns[:-1], *values], [*batch.schema.names[:-1], *MEASURES])


def with_measures(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns of ``documents`` but its earlier measures, and those of the text.

    Counts are of whole texts; a null text has no words.  ``n_words`` counts runs of
    anything but ASCII white space and ``word_chars`` their code points; ``n_symbols`` counts
    ``# * $ % & | < >``; ``n_lines`` counts lines with a word, and ``n_dup_lines`` those equal
    to an earlier one; ``n_repeat_words`` counts words inside three-word windows that the text
    holds twice or more.
    """
    kept = documents.drop(*MEASURES)
    rows = kept.withColumn("_measured_text", F.col(text_column))
    schema = StructType([*kept.schema.fields, *(StructField(m, LongType()) for m in MEASURES)])
    return rows.mapInArrow(_measured, schema)


def with_failed_rules(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with their measurements and ``failed_rules``, a bit for each failed rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(0) for k, condition in enumerate(RULES.values())]
    return with_measures(documents, text_column).withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, the measurements and the failed rules; other columns are ignored.

    A repeated row gives a repeated entry; a null text fails only rules that an empty one fails.
    """
    return with_failed_rules(documents.select(id_column, text_column), text_column).drop(text_column)


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Add ``kept``: whether a document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(policy_mask(policy)) == 0)


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: documents failing it, and failing nothing else.

    The latter would be kept without the rule.  Documents are first counted per combination
    of bits, of which there are few, so the texts and the number of rules cost nothing more.
    """
    spark, mask = ledger.sparkSession, policy_mask(policy)
    combined = (ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = spark.createDataFrame([(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[policy]],
                                  "rule string, bit long")
    return (rules.join(combined, F.col("bits").bitwiseAND(F.col("bit")) != 0, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this")))

"""Name the language of web pages from several kinds of evidence.

Letters alone decide poorly on short pages, so their likelihood is combined, by Bayes' rule,
with the language that the page declares, the suffix of its address, and the languages of the
same host.  How far each can be trusted is counted from the pages themselves.  A host with
few pages borrows from its domain, and a domain from the whole crawl.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from yieldlens.llm.shared_tables import stored
from yieldlens.llm.text_arrays import text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 16
BORROWED = 5.0
EVIDENCE_LETTERS = 200

# Letters, with A-Z folded; every other ASCII byte separates words.
LETTERS = np.arange(256)
LETTERS[65:91] += 32
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


class LetterModel(NamedTuple):
    """Languages and, for each, the log likelihood of every bucket of three bytes."""

    languages: list[str]
    likelihood: np.ndarray


def _threes(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each place on; 0 where two separators meet."""
    letters = np.append(LETTERS[data], (32, 32))
    first, second, third = letters[:-2], letters[1:-1], letters[2:]
    buckets = ((first * 40_503 + second) * 40_503 + third) * 2_654_435_761 >> 12 & (BUCKETS - 1)
    return np.where((second == 32) & ((first == 32) | (third == 32)), 0, np.maximum(buckets, 1))


def _counted(batches):
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for part in text_slices(batch.column(1)):
            buckets = _threes(part.data)
            for row in range(part.first, part.last):
                own = buckets[part.bounds[row - part.first]:part.bounds[row - part.first + 1]]
                counts = totals.setdefault(languages[row], np.zeros(BUCKETS, np.int64))
                counts += np.bincount(own, minlength=BUCKETS)
    for language, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([language] * used.size), pa.array(used), pa.array(counts[used])],
                              ["lang", "bucket", "n"])


def train_letter_model(labelled: DataFrame) -> LetterModel:
    """Count byte triples in all rows with ``lang`` and ``text``, whatever their number.

    The result has ``BUCKETS`` numbers for each language.  Rows without language or text are
    left out; without any row there is no language, and pages get a null one.
    """
    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_counted, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"]] += counts["n"]
    table[:, 0] = 1
    likelihood = np.log(table / table[:, 1:].sum(axis=1, keepdims=True))
    likelihood[:, 0] = 0
    return LetterModel(languages, likelihood.astype(np.float32))


def _letter_evidence(model):
    def run(batches):
        table = model.value.likelihood
        for batch in batches:
            rows = []
            for part in text_slices(batch.column(batch.num_columns - 1)):
                buckets = _threes(part.data)
                sums = np.concatenate((np.zeros((len(table), 1)), np.cumsum(table[:, buckets], axis=1, dtype=float)), 1)
                used = np.concatenate(([0], np.cumsum(buckets > 0)))
                total, letters = np.diff(sums[:, part.bounds], axis=1), np.diff(used[part.bounds])
                rows += list((total * np.minimum(1, EVIDENCE_LETTERS / np.maximum(letters, 1)) / 4).T)
            yield pa.record_batch([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                  [*batch.schema.names[:-1], "letters"])
    return run


def visible_text(html: Column) -> Column:
    """What a page shows: no scripts, styles, comments or tags."""
    hidden = r"(?is)<(script|style)\b[^>]*+>.*?</\1\s*+>|<!--.*?-->|<[^>]*+>|&[a-z]++;"
    return F.regexp_replace(html, hidden, " ")


def _normal(scores: Column) -> Column:
    """Log scores as probabilities."""
    top = F.array_max(scores)
    weights = F.transform(scores, lambda s: F.exp(s - top))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x))


def _sums(rows: DataFrame, keys: list[str], languages: int, name: str) -> DataFrame:
    """Expected pages per language and key, from each page's probabilities."""
    return rows.groupBy(*keys).agg(F.array(*[F.coalesce(F.sum(F.col("p")[i]), F.lit(0.0))
                                             for i in range(languages)]).alias(name))


def identify_languages(pages: DataFrame, model: LetterModel, id_column: str = "page_id") -> DataFrame:
    """One row per page: its id, ``lang``, ``probability``, ``declared`` and ``letters_lang``.

    ``pages`` has ``url`` and ``html``.  ``letters_lang`` is what the text alone suggests.  A
    page is not counted as evidence for itself.  Null addresses or texts add no evidence;
    such a page is judged by the rest.  Repeated rows are judged alike.  Other columns are
    ignored.
    """
    n = len(model.languages)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(host, F.lit("")).alias("host"),
                        F.coalesce(declared, F.lit("")).alias("declared"), visible_text(F.col("html")).alias("text"))
    if not n:
        return rows.select(F.col("id").alias(id_column), F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"), "declared",
                           F.lit(None).cast("string").alias("letters_lang"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rows = rows.mapInArrow(_letter_evidence(shared), f"id {kind}, host string, declared string, letters array<double>")
    rows = stored(rows.withColumn("p", _normal(F.col("letters")))
                  .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
                  .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)), "page_evidence")

    whole = _sums(rows, [], n, "whole").first()["whole"]
    pages_counted = max(sum(whole), 1.0)
    overall = [(w + 1) / (pages_counted + n) for w in whole]
    counted = rows
    for key in ("host", "domain", "suffix", "declared"):
        counted = counted.join(_sums(rows, [key], n, f"of_{key}"), key)

    def others(key: str, i: int) -> Column:
        return F.greatest(F.col(f"of_{key}")[i] - F.col("p")[i], F.lit(0.0))

    def total(key: str) -> Column:
        return F.greatest(F.aggregate(f"of_{key}", F.lit(0.0), lambda a, x: a + x) - 1, F.lit(0.0))

    scores = []
    for i in range(n):
        domain = (others("domain", i) + BORROWED * overall[i]) / (total("domain") + BORROWED)
        prior = (others("host", i) + BORROWED * domain) / (total("host") + BORROWED)
        # How much likelier a declaration or suffix is in this language than in general.
        tells = [(others(key, i) + BORROWED * overall[i]) / (total(key) + BORROWED) / overall[i]
                 for key in ("declared", "suffix")]
        scores.append(F.col("letters")[i] + F.log(prior) + sum(F.log(t) for t in tells))
    names = F.array(*map(F.lit, model.languages))

    def best(values: Column) -> Column:
        return names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]

    judged = counted.withColumn("fused", _normal(F.array(*scores)))
    return judged.select(F.col("id").alias(id_column), best(F.col("fused")).alias("lang"),
                         F.array_max("fused").alias("probability"), "declared", best(F.col("p")).alias("letters_lang"))

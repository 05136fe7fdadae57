"""Spelling variants: words of the corpus that differ by one letter, and the form most texts use.

The vocabulary is kept as minimised acceptors: automata whose paths spell the words, with
equal endings shared.  An acceptor is composed with a transducer that makes one edit and
with the acceptor again; the paths of the composition are the pairs of words with exactly
one inserted, deleted or replaced letter.

The composition is split by its initial states.  Two words that are one edit apart agree in
the first or in the second half of their letters, so each word starts from the state that
one half leads to, and only words that start there together are composed.  A task holds one
such state's words at a time.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from yieldlens.llm.shared_tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 16


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def _run_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def taken():
        rows = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            counts.update(RUN.findall(ascii_lower(text.as_py() or "")))
            if len(counts) >= COUNTED_AT_ONCE:
                yield taken()
    yield taken()


def count_words(documents: DataFrame, text_column: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of letters, A-Z in lower case, that are long and frequent enough."""
    return (documents.select(text_column).mapInArrow(_run_counts, "word string, n long")
            .where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Acceptors:
    """Minimised acceptors that share their states.  A state is a dict from letters to states."""

    def __init__(self):
        self._known = {}

    def _shared(self, state: dict) -> dict:
        return self._known.setdefault(tuple((letter, id(after)) for letter, after in state.items()), state)

    def accept(self, words: Iterable[str]) -> dict:
        """The initial state for distinct words of equal length, given in ascending order."""
        path, last = [{}], ""
        for word in words:
            same = next((i for i, (x, y) in enumerate(zip(word, last)) if x != y), 0)
            while len(path) > same + 1:
                state = self._shared(path.pop())
                path[-1][last[len(path) - 1]] = state
            path += [{} for _ in word[same:]]
            last = word
        while len(path) > 1:
            state = self._shared(path.pop())
            path[-1][last[len(path) - 1]] = state
        return path[0]


def _endings(one: dict, other: dict, barred: str = "") -> Iterator[str]:
    """What both states accept, without words that begin with the barred letter."""
    open_states = [(one, other, "")]
    while open_states:
        x, y, read = open_states.pop()
        if not x and not y:
            yield read
        for letter in x.keys() & y.keys():
            if read or letter != barred:
                open_states.append((x[letter], y[letter], read + letter))


def one_edit_pairs(shorter: dict, longer: dict) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words with one edit between them.

    Both are initial states, the second for words with one letter more.  A letter is replaced
    within the shorter words, or inserted to give a longer one.  In a row of equal letters the
    inserted one counts as the last, so no pair comes twice.
    """
    open_states = [(shorter, longer, "")]
    while open_states:
        x, y, read = open_states.pop()
        for one, other in combinations(x, 2):
            for rest in _endings(x[one], x[other]):
                yield read + one + rest, read + other + rest
        for letter, after in y.items():
            for rest in _endings(x, after, letter):
                yield read + rest, read + letter + rest
        open_states.extend((x[letter], y.get(letter, {}), read + letter) for letter in x)


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs among words that arrive grouped by ``ending``, ``letters`` and the half they share.

    With ``ending`` they share their last letters, else the first.  A pair that shares both
    belongs to the first.
    """
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found = []

    def taken():
        columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.string(), pa.int64()))]
        found.clear()
        return pa.record_batch(columns, ["word", "near", "near_n"])

    for (ending, letters, half), group in groupby(rows(), lambda row: row[:3]):
        counts = {word: n for *_, word, n in group}
        cut = slice(None, -len(half)) if ending else slice(len(half), None)
        rests = ([], [])
        for word in sorted(counts):
            rests[len(word) - letters].append(word[cut])
        acceptors = Acceptors()
        for one, other in one_edit_pairs(*map(acceptors.accept, rests)):
            if ending and len(one) < len(other) and other.startswith(one):
                continue
            x, y = (one + half, other + half) if ending else (half + one, half + other)
            found += (x, y, counts[y]), (y, x, counts[x])
            if len(found) >= PAIRS_AT_ONCE:
                yield taken()
    if found:
        yield taken()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, in both directions.

    ``words`` has distinct words of two letters or more, and their counts ``n``.  A word takes part once for pairs
    whose shorter word is as long as itself and once for those whose shorter word lacks a
    letter; either way it is filed under both of its halves.
    """
    length = F.length("word")
    filed = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("letters"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ending"))
             .withColumn("half", F.when(F.col("ending"), F.expr("right(word, letters - letters div 2)"))
                         .otherwise(F.expr("left(word, letters div 2)"))))
    together = ("ending", "letters", "half")
    met = filed.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy(*together))).where("members > 1")
    return (met.select(*together, "word", "n").sortWithinPartitions(*together)
            .mapInArrow(_near_words, "word string, near string, near_n long"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word without a form; each step doubles the distance."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(links.join(onward, "root", "left"), "spelling_roots")
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def variant_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """For every word its usual form, if another spelling is far more frequent.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  The form is the
    most frequent word one edit away, the first in code-point order among equals, if it occurs
    at least ``times`` as often (more than once); else null.  The root is where forms lead in
    the end, the word itself without a form.  ``n_near`` counts all words one edit away.
    """
    words = stored(words.select("word", "n"), "spelling_words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                 F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= times * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n")), "spelling_forms")
    roots = _last_forms(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

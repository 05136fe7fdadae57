"""Find benchmark items inside documents, allowing for small edits.

An item with an error budget of k edits is cut into k + 1 pieces.  If a document holds the
item with at most k edits, at least one piece survives unchanged.  So all pieces are searched
at once by an Aho-Corasick automaton, and only the surroundings of a hit are compared with the
whole item, by Myers' bit-parallel edit distance.  Items too short for an edit could occur
inside other words by chance, so they must stand as whole words.

The benchmark is sent to every task in blocks of bounded size; the documents are read once
per block and are not shuffled.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR_PERCENT = 5
EVERYDAY_PERCENT = 0.1
BLOCK_CHARS = 4_000_000
# Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def folded(text: str) -> str:
    """Lower case, with every character staying in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def nearest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of the item to any stretch of the text, and where that ends.

    Myers' algorithm keeps a whole column of the distance table in two integers, a bit for
    each character of the item.
    """
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for i, c in enumerate(text, 1):
        same = places.get(c, 0)
        carry = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(carry | up)), up & carry
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~((same | down) | rise)) & full, rise & (same | down) & full
        if distance < best:
            best, end = distance, i
    return best, end


def pieces(length: int, errors: int) -> list[tuple[int, int]]:
    """Cut a length into ``errors`` + 1 nearly equal parts."""
    cuts = [length * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts[:-1], cuts[1:]))


def within_word(text: str, at: int) -> bool:
    """Whether a place in a text lies between two characters of one word."""
    pair = text[max(0, at - 1):at + 1]
    return 0 < at < len(text) and pair.isalnum() and not UNSPACED.search(pair)


class ItemSearch:
    """All pieces of a block of benchmark items, ready to be searched at once."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int):
        self.items = [(item, folded(text)) for item, text in items]
        self.errors = [len(text) * error_percent // 100 for _, text in self.items]
        found = defaultdict(list)
        for i, (_, text) in enumerate(self.items):
            for start, end in pieces(len(text), self.errors[i]):
                found[text[start:end]].append((i, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and edits of the best match of each item that the text holds."""
        if not self.items:
            return []
        text, best, tried = folded(text), {}, {}
        for at, places in self.automaton.iter(text):
            for i, piece_end in places:
                start = at + 1 - piece_end
                if best.get(i, (1,))[0] == 0 or tried.get(i) == start:
                    continue
                tried[i] = start
                item, errors = self.items[i][1], self.errors[i]
                if not errors and (within_word(text, start) or within_word(text, at + 1)):
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[i] = (0, start, start + len(item))
                    continue
                left = max(0, start - errors)
                around = text[left:start + len(item) + errors]
                edits, end = nearest(item, around)
                if edits <= errors and (i not in best or edits < best[i][0]):
                    length = nearest(item[::-1], around[:end][::-1])[1]
                    best[i] = (edits, left + end - length, left + end)
        return [(self.items[i][0], start, end, edits) for i, (edits, start, end) in sorted(best.items())]


def _searched(items, error_percent: int):
    def run(batches):
        search = ItemSearch(items.value, error_percent)
        for batch in batches:
            rows, hits = [], []
            for row, text in enumerate(batch.column(1)):
                own = search.find(text.as_py() or "")
                rows += [row] * len(own)
                hits += own
            columns = list(zip(*hits)) or [[]] * 4
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())),
                                   *(pa.array(c, pa.int64()) for c in columns)],
                                  ["id", "item_id", "start", "end", "edits"])
    return run


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", error_percent: int = ERROR_PERCENT,
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item in it: ids, ``start``, ``end`` and ``edits``.

    ``benchmark`` has columns ``item_id`` (integer) and ``text``.  An item may differ by
    ``error_percent`` edits per hundred characters; letter case does not matter.  Of several
    places in a document the one with the fewest edits counts.  Positions are code points of
    the text, end exclusive.  Items that are too short for an edit count as whole words only.  Blank and null texts and items without an id are not searched.  Repeated documents give repeated rows,
    repeated items do not.  Other columns are ignored.
    """
    spark = documents.sparkSession
    wanted = (benchmark.where(F.col("text").rlike(r"\S") & F.col("item_id").isNotNull())
              .select(F.col("item_id").cast("long"), "text").distinct())
    blocks = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, start long, end long, edits long"
    found = None
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        items = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        hits = texts.mapInArrow(_searched(items, error_percent), schema)
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", id_column)


def without_everyday_phrases(hits: DataFrame, n_documents: int, id_column: str = "doc_id",
                             percent: float = EVERYDAY_PERCENT) -> DataFrame:
    """The findings without items that are ordinary language rather than leaks.

    An item counts as such if it is too short for an edit and more than ``percent`` of all
    documents hold it.  Longer items always count, however many documents hold them.
    """
    short = hits.where((F.col("end") - F.col("start")) * ERROR_PERCENT < 100)
    everyday = (short.select("item_id", id_column).distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") * 100 > percent * n_documents))
    return hits.join(everyday, "item_id", "left_anti")

"""Token ids of a corpus in compressed, randomly readable shards.

Documents are encoded in the order of their ids and written as Parquet rows, one for each
shard of about a million ids.  A shard is compressed by Re-Pair: pairs of neighbouring ids that
occur often are replaced by new symbols, again and again.  It holds the rules, the number of
ids each symbol stands for, and the remaining sequence, so any range of ids can be decoded
without the rest of the shard.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from yieldlens.llm.prefix_bpe import LATIN, MARKS, SPACES, Remembered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_IDS = 1 << 20
LEAST_COUNT = 8
LEAST_GAIN = 0.01
SLOTS = 1 << 16
REMEMBERED = 340_000
WORDS_A_CALL = 2048
ENCODED_AT_ONCE = 1 << 19

# The first steps of a tokenizer, as its file gives them, that lower-case a text and part letters from marks.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
LETTERS_OR_MARKS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# Latin letters and marks are lower-cased and split by Python as by those steps.  Words with any other character,
# or with the "<" that opens a special token, stand apart: splitting at them puts them at the odd places.
OTHER_WORDS = re.compile(f"(?<![^{SPACES}])([{LATIN}{MARKS}]*+[^{LATIN}{MARKS}{SPACES}][^{SPACES}]*+)").split
WORDS = re.compile(f"([^{SPACES}]+)").split
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[^{LATIN}{SPACES}]+").findall
# Byte-level vocabularies write the bytes that are no visible Latin-1 character as letters from U+0100 on.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def _frequent_pairs(pairs: np.ndarray, least_count: int) -> np.ndarray:
    """Pairs of neighbours, as one number each, that occur often; at most one for each slot."""
    pairs = np.sort(pairs)
    begins = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
    counts = np.diff(np.append(begins, pairs.size))
    often = counts >= least_count
    pairs, counts = pairs[begins[often]], counts[often]
    pairs = pairs[np.argsort(counts, kind="stable")]
    best = np.zeros(SLOTS, np.uint64)
    best[_slot(pairs)] = pairs  # the most frequent comes last and stays
    return best


def _slot(pairs: np.ndarray) -> np.ndarray:
    mixed = pairs * np.uint64(0x9E3779B97F4A7C15)
    mixed >>= np.uint64(48)
    return mixed.view(np.int64)


def compress(ids: np.ndarray, least_count: int = LEAST_COUNT) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the first new symbol, the rules, the ids under each, and the sequence left.

    All frequent pairs of a round are replaced together, overlapping ones from the left.
    Rounds go on while they shorten the sequence by at least a hundredth.
    """
    sequence = ids.astype(np.uint64)
    first = int(sequence.max()) + 1 if sequence.size else 0
    rules, lengths = [np.zeros((0, 2), np.uint32)], [np.ones(0, np.uint32)]
    spans, symbols, before = np.ones(first, np.uint32), first, None
    while sequence.size > 1 and (before is None or sequence.size < before * (1 - LEAST_GAIN)):
        before = sequence.size
        pairs = sequence[:-1] << np.uint64(32)
        pairs |= sequence[1:]
        best = _frequent_pairs(pairs, least_count)
        slots = _slot(pairs)
        hits = np.flatnonzero((best[slots] == pairs) & (pairs != 0))
        if not hits.size:
            break
        run = np.flatnonzero(np.concatenate(([True], np.diff(hits) != 1)))
        place = np.arange(hits.size) - np.repeat(run, np.diff(np.append(run, hits.size)))
        hits = hits[place % 2 == 0]
        used = np.unique(slots[hits])
        number = np.zeros(SLOTS, np.uint64)
        number[used] = np.arange(symbols, symbols + used.size)
        sequence[hits] = number[slots[hits]]
        keep = np.ones(sequence.size, bool)
        keep[hits + 1] = False
        sequence = sequence[keep]
        new = np.stack((best[used] >> np.uint64(32), best[used] & np.uint64(0xFFFFFFFF)), axis=1)
        rules.append(new.astype(np.uint32))
        lengths.append(spans[new.astype(np.int64)].sum(axis=1, dtype=np.uint32))
        spans = np.concatenate((spans, lengths[-1]))
        symbols += used.size
    return first, np.concatenate(rules), np.concatenate(lengths), sequence.astype(np.uint32)


class Shard:
    """A compressed shard, opened for reading."""

    def __init__(self, first: int, rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray):
        self.first, self.rules, self.sequence = first, rules.astype(np.int64), sequence.astype(np.int64)
        self.spans = np.concatenate((np.ones(first, np.int64), lengths.astype(np.int64)))
        self.ends = np.cumsum(self.spans[self.sequence])

    def read(self, start: int, count: int) -> np.ndarray:
        """The ids from ``start`` on; only symbols that reach into the range are expanded."""
        if count <= 0 or not self.ends.size:
            return np.zeros(0, np.uint32)
        left, right = np.searchsorted(self.ends, (start, start + count - 1), "right")
        part = self.sequence[left:right + 1]
        skip = start - (int(self.ends[left - 1]) if left else 0)
        while (ruled := part >= self.first).any():
            places = np.arange(part.size) + np.cumsum(ruled) - ruled
            wider = np.empty(part.size + int(ruled.sum()), np.int64)
            wider[places] = part
            pairs = self.rules[part[ruled] - self.first]
            wider[places[ruled]], wider[places[ruled] + 1] = pairs[:, 0], pairs[:, 1]
            part = wider
        return part[skip:skip + count].astype(np.uint32)


class WordEncoder:
    """A tokenizer that drops white space, applied word by word with a memory for words.

    No token of such a vocabulary reaches across white space, so a text's ids are those of its
    words in order.  If the tokenizer also lower-cases and parts letters from marks, stretches of
    Latin letters and marks are split into their pieces at once: these are far fewer than words,
    and the tokenizer's model takes a piece without the costly steps before it.  Tasks share the
    cores already, so the tokenizer starts no threads of its own unless the environment variable
    TOKENIZERS_PARALLELISM says so; each would hold memory.
    """

    def __init__(self, definition: str):
        self.definition, self.known, self.tokenizer = definition, None, None

    def __getstate__(self):
        return {"definition": self.definition, "known": None, "tokenizer": None}

    def _open(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = False
        self.model, self.whole = self.tokenizer.model, {}
        self.known = Remembered(self.whole.setdefault, REMEMBERED)  # None: the word has to wait for the tokenizer
        self.pieces = Remembered(self._encode_piece, REMEMBERED)
        parts = json.loads(self.definition)
        parts_words = ((parts["normalizer"], parts["pre_tokenizer"]) == (LOWER_CASE, LETTERS_OR_MARKS)
                       and all(token["content"].startswith("<|") for token in parts["added_tokens"]))
        self.apart = OTHER_WORDS if parts_words else WORDS

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _joined(self, text: str) -> bytes | None:
        """The ids of a text, or None if one of its words has to wait."""
        ids = []
        for i, part in enumerate(self.apart(text)):
            if i % 2:
                ids.append(self.known[part])
            else:
                ids += map(self.pieces.__getitem__, PIECES(part.lower()))
        return None if None in ids else b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  Waiting words of all texts go to the tokenizer together, in calls of
        ``WORDS_A_CALL``, because what it returns for a word takes far more memory than the ids."""
        if self.tokenizer is None:
            self._open()
        ids = [self._joined(text) for text in texts]
        while waiting := [w for w, own in self.whole.items() if own is None]:
            for some in batched(waiting, WORDS_A_CALL):
                encoded = self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
                self.whole.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, encoded))
            # Words that were forgotten meanwhile wait for another turn.
            ids = [self._joined(text) if own is None else own for text, own in zip(texts, ids)]
        self.whole.clear()
        return ids


SHARD_SCHEMA = ("part int, shard int, doc_ids array<long>, counts array<long>, n_ids long, first_symbol long, "
                "rules binary, lengths binary, sequence binary")


def _packed(part: int, shard: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    first, rules, lengths, sequence = compress(np.frombuffer(b"".join(texts), "<u4"))
    row = {"part": part, "shard": shard, "doc_ids": doc_ids, "counts": [len(t) // 4 for t in texts],
           "n_ids": sum(map(len, texts)) // 4, "first_symbol": first, "rules": rules.astype("<u4").tobytes(),
           "lengths": lengths.astype("<u4").tobytes(), "sequence": sequence.astype("<u4").tobytes()}
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(),
             pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _encoded(encoder, batches):
    """Document ids and their texts' token ids, encoded some half a million characters at a time."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= ENCODED_AT_ONCE:
                yield from zip(doc_ids, encoder.value.encode(texts))
                doc_ids, texts, size = [], [], 0
    yield from zip(doc_ids, encoder.value.encode(texts))


def _shards(encoder, end_id: int, shard_ids: int):
    def run(batches):
        part, shard, size, end = TaskContext.get().partitionId(), 0, 0, np.array([end_id], "<u4").tobytes()
        doc_ids, texts = [], []
        for doc_id, ids in _encoded(encoder, batches):
            doc_ids.append(doc_id)
            texts.append(ids + end)
            size += len(texts[-1]) // 4
            if size >= shard_ids:
                yield _packed(part, shard, doc_ids, texts)
                doc_ids, texts, shard, size = [], [], shard + 1, 0
        if doc_ids:
            yield _packed(part, shard, doc_ids, texts)
    return run


def write_token_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_column: str = "doc_id",
                       text_column: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode documents and write their ids to ``path``, in ascending order of document id.

    ``tokenizer`` is the path of a tokenizer file, read once on the driver; its tokens must not
    reach across white space.  ``end_id`` closes every document.  A null text counts as an
    empty one.  Documents without an id come first; repeated rows are all written.  A shard
    ends with a document, so a very long document makes a larger shard.
    """
    with open(tokenizer, encoding="utf-8") as file:
        encoder = documents.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))
    (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_shards(encoder, end_id, shard_ids), SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def open_shard(row: dict) -> Shard:
    """A stored row as a readable shard."""
    rules, lengths, sequence = (np.frombuffer(row[k], "<u4") for k in ("rules", "lengths", "sequence"))
    return Shard(row["first_symbol"], rules.reshape(-1, 2), lengths, sequence)


def _documents(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            counts = np.array(row["counts"], np.int64)
            ids = open_shard(row).read(0, row["n_ids"]).astype("<u4")
            begins = np.cumsum(counts) - counts
            for cut in range(0, counts.size, 1000):
                own = slice(cut, cut + 1000)
                yield pa.record_batch(
                    [pa.array(row["doc_ids"][own], pa.int64()), pa.array(begins[own] + row["begin"]),
                     pa.array(counts[own]),
                     pa.array([ids[b:b + n].tobytes() for b, n in zip(begins[own], counts[own])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the number of ids of all documents before it; ``token_ids`` are little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_begin"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = (shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("shard_begin"))
              .join(parts, "part").select("part", "shard", (F.col("part_begin") + F.col("shard_begin")).alias("begin")))
    return (shards.join(begins, ["part", "shard"])
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, token_ids binary"))

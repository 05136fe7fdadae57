"""Byte-level BPE by dynamic programming over byte prefixes.

Every prefix of a piece of text has exactly one encoding, hence one last token, and a
sequence of tokens is the right encoding exactly when each neighbouring pair is.  So the last
token of a prefix is the one token that ends there and goes with the last token before it.
The work is linear in the text, also for one endless word.

The last tokens of all prefixes are worth keeping for texts that change: appending continues
from the stored table, and an edit is encoded anew only up to the next place where old and new
text are split alike.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How texts are split before encoding; fixed by the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 120_000
LONGEST_REMEMBERED = 64
BATCH_BYTES = 1 << 20

# White space, letters and marks (but "<") whose kind is plain, so that Python's faster ``re`` can split such texts.
SPACES, LATIN = "\t-\r ", "A-Za-zÀ-ÖØ-öø-įı-ſ"
MARKS = "!-/:;=-@[-`{-~¡-©«¬®-±´¶-¸»¿×÷‐-‧"
LATIN_TEXT = re.compile(f"[{SPACES}{LATIN}{MARKS}<0-9]*").fullmatch
LATIN_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+").findall


class Remembered(dict):
    """Results of a function by argument; when there are too many, the older half stays.

    Arguments met early are the frequent ones.  Long ones hardly come again and are not kept,
    nor is a result of None.
    """

    def __init__(self, compute, most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if value is None or len(key) > LONGEST_REMEMBERED:
            return value
        if len(self) >= self.most:
            early = list(islice(self.items(), self.most // 2))
            self.clear()
            self.update(early)
        self[key] = value
        return value


class PrefixEncoder:
    """Encoder and decoder for a vocabulary given as token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._ready = False

    def __getstate__(self):
        return {"ranks": self.ranks, "_ready": False}

    def ready(self) -> PrefixEncoder:
        """Build the tables that are not worth sending to other processes."""
        if not self._ready:
            self.tokens = [b""] * (max(self.ranks.values(), default=0) + 1)
            for token, rank in self.ranks.items():
                self.tokens[rank] = token
            self.split = regex.compile(PATTERN)
            self.goes_with = Remembered(lambda pair: self.merge(b"".join(self.tokens[t] for t in pair)) == [*pair])
            self.last_of = Remembered(self._last_token)  # words share beginnings
            self.pieces = Remembered(lambda piece: self._encode_piece(piece.encode()))
            self._ready = True
        return self

    @cached_property
    def endings(self) -> dict[bytes, int | None]:
        """Every ending of a token, with its own rank if it is a token itself."""
        return {token[i:]: self.ranks.get(token[i:]) for token in self.ranks for i in range(len(token))}

    def merge(self, piece: bytes) -> list[int]:
        """Plain BPE, for one or two tokens: join the pair of least rank until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of a piece; ``known`` has those of the first prefixes."""
        last, endings, goes_with = list(known or ()), self.endings, self.goes_with
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            while start >= 0 and (ending := piece[start:end]) in endings:
                token = endings[ending]
                if token is not None and goes_with[(last[start - 1], token) if start else (token,)]:
                    last.append(token)
                    break
                start -= 1
            else:
                raise ValueError(f"no token ends at byte {end}: the vocabulary lacks single bytes")
        return last

    def _last_token(self, prefix: bytes) -> int:
        """The last token of one prefix; of the shorter ones, only those that long tokens leave over count."""
        for start in range(len(prefix)):
            token = self.ranks.get(prefix[start:])
            if token is not None and self.goes_with[(self.last_of[prefix[:start]], token) if start else (token,)]:
                return token
        raise ValueError(f"no token ends at byte {len(prefix)}: the vocabulary lacks single bytes")

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding of a text, from the last tokens of its prefixes."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def _encode_piece(self, piece: bytes) -> bytes:
        token = self.ranks.get(piece)
        if token is not None:
            return token.to_bytes(4, "little")
        if len(piece) > LONGEST_REMEMBERED:
            return np.array(self.walk_back(self.last_tokens(piece)), "<u4").tobytes()
        ids = []
        while piece:
            ids.append(self.last_of[piece])
            piece = piece[:-len(self.tokens[ids[-1]])]
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        pieces = LATIN_PIECES(text) if LATIN_TEXT(text) else self.split.findall(text)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def prefix_table(self, text: str) -> list[int]:
        """The last token of every byte prefix of a whole text, each piece by itself."""
        table: list[int] = []
        for piece in self.split.findall(text):
            own = piece.encode()
            token = self.ranks.get(own)
            table += self.last_tokens(own)[:-1] + [token] if token is not None else self.last_tokens(own)
        return table

    def edited(self, text: str, table: list[int], start: int, end: int, new: str) -> tuple[str, list[int]]:
        """Replace ``text[start:end]`` and bring the prefix table up to date.

        A single space between other characters always opens a piece.  Only what lies
        between the last such space before the edit and the first one behind it is encoded.
        """
        left = start - 2
        while left > 0 and not self._opens(text, left):
            left -= 1
        left = max(left, 0)
        right = end + 1
        while right < len(text) and not self._opens(text, right):
            right += 1
        right = min(right, len(text))
        changed = text[left:start] + new + text[end:right]
        head, tail = len(text[:left].encode()), len(text[right:].encode())
        same = len(text[left:start].encode())
        resumes = start - left >= 2 and not text[left:left + 2].isspace()  # else the first piece may end elsewhere
        middle: list[int] = []
        for i, piece in enumerate(self.split.findall(changed)):
            own = piece.encode()
            known = table[head:head + min(same, len(own)) - 1] if i == 0 and resumes else None
            last = self.last_tokens(own, known)
            if own in self.ranks:
                last[-1] = self.ranks[own]
            middle += last
        return text[:start] + new + text[end:], table[:head] + middle + table[len(table) - tail:]

    @staticmethod
    def _opens(text: str, at: int) -> bool:
        return text[at] == " " and at + 1 < len(text) and not text[at - 1].isspace() and not text[at + 1].isspace()


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _small(batches):
    """The same rows in batches of about ``BATCH_BYTES``: results stay in memory until their batch is complete."""
    for batch in batches:
        rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _mapped(encoder, value: str, kind: pa.DataType, convert):
    def run(batches):
        own = encoder.value.ready()
        for batch in _small(batches):
            column = batch.column(batch.num_columns - 1)
            yield pa.record_batch([*batch.columns[:-1], pa.array([convert(own, x.as_py()) for x in column], kind)],
                                  [*batch.schema.names[:-1], value])
    return run


def _round_trip(encoder):
    def run(batches):
        own = encoder.value.ready()
        for batch in _small(batches):
            ids = [own.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())],
                                  ["id", "token_ids", "decoded"])
    return run


def encode_and_decode(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``encode_documents`` and ``decode_documents`` in one pass over the texts, to check a vocabulary."""
    encoder = documents.sparkSession.sparkContext.broadcast(PrefixEncoder(read_vocabulary(vocabulary)))
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_round_trip(encoder), f"id {kind}, token_ids binary, decoded binary")
            .withColumnRenamed("id", id_column))


def encode_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``token_ids``, little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a rank file, read once on the driver.  The ids are those of
    plain BPE on every piece of the text, without special tokens.  A null text counts as an
    empty one, without ids.  Other columns are ignored.
    """
    # The broadcast object lives as long as a Python worker, and so do the words it remembers.
    encoder = documents.sparkSession.sparkContext.broadcast(PrefixEncoder(read_vocabulary(vocabulary)))
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
            .mapInArrow(_mapped(encoder, "token_ids", pa.binary(), lambda e, text: e.encode(text or "")),
                        f"id {kind}, token_ids binary").withColumnRenamed("id", id_column))


def decode_documents(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to the ids and token ids."""
    encoder = encoded.sparkSession.sparkContext.broadcast(PrefixEncoder(read_vocabulary(vocabulary)))
    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), "token_ids", F.col("token_ids").alias("decoded"))
    return rows.mapInArrow(_mapped(encoder, "decoded", pa.binary(), lambda e, ids: e.decode(ids or b"")),
                           f"id {kind}, token_ids binary, decoded binary").withColumnRenamed("id", id_column)


def _tables(encoder):
    def run(batches):
        own = encoder.value.ready()
        for batch in _small(batches):
            tables = [np.array(own.prefix_table(text.as_py() or ""), "<u4").tobytes() for text in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(tables, pa.binary())], ["id", "text", "prefix_tokens"])
    return run


def _edited(encoder):
    def run(batches):
        own = encoder.value.ready()
        for batch in _small(batches):
            texts, ids, tables = [], [], []
            for row in batch.select(["text", "prefix_tokens", "start", "end", "new"]).to_pylist():
                text, table = own.edited(row["text"] or "", np.frombuffer(row["prefix_tokens"], "<u4").tolist(),
                                         row["start"], row["end"], row["new"] or "")
                texts.append(text)
                tables.append(np.array(table, "<u4").tobytes())
                ids.append(np.array(own.walk_back(table), "<u4").tobytes())
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string()), pa.array(ids, pa.binary()),
                                   pa.array(tables, pa.binary())], ["id", "text", "token_ids", "prefix_tokens"])
    return run


def prefix_tables(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Id, ``text`` and ``prefix_tokens``: the last token of every byte prefix, 4 bytes each."""
    encoder = documents.sparkSession.sparkContext.broadcast(PrefixEncoder(read_vocabulary(vocabulary)))
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_tables(encoder), f"id {kind}, text string, prefix_tokens binary")
            .withColumnRenamed("id", id_column))


def apply_edits(tables: DataFrame, edits: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Apply one edit per document and update its encoding near the edit.

    ``tables`` comes from ``prefix_tables``; ``edits`` has the id, ``start`` and ``end`` of the
    replaced code points and the ``new`` text.  An edit at the end of the text is an append.
    Returns the id, ``text``, ``token_ids`` and ``prefix_tokens`` of the edited documents.
    """
    encoder = tables.sparkSession.sparkContext.broadcast(PrefixEncoder(read_vocabulary(vocabulary)))
    kind = tables.schema[id_column].dataType.simpleString()
    rows = (tables.select(F.col(id_column).alias("id"), "text", "prefix_tokens")
            .join(edits.select(F.col(id_column).alias("id"), "start", "end", "new"), "id"))
    return (rows.mapInArrow(_edited(encoder), f"id {kind}, text string, token_ids binary, prefix_tokens binary")
            .withColumnRenamed("id", id_column))

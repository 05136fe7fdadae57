"""The corpus operators against plain versions, round trips and rows built for the test.

All texts, credentials and personal data here are made up for the tests.
"""

import base64
import collections
import gzip
import io
import os
import random
import re
import tarfile
import types
import urllib.parse

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yieldlens.llm import (balanced_shards, decontaminate, language_id, ngram_join, pii, prefix_bpe, quality_ledger,
                           revisits, secret_scan, token_shards)
from yieldlens.operators.components import component_roots

WORD = re.compile(r"[^\x20\x09-\x0d]+")
SYLLABLES = ("ta", "ri", "mon", "é", "ku", "los", "B", "9", "!", "日")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    plain = [sentence(rng, n) for n in (1, 4, 5, 60, 200)]
    return [None, "", " \n\t ", "one", *plain, plain[-1], "x" * 30_000, " ".join(["again"] * 3_000), "a\x1cb　c  d\n"]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts with ids, an id-less row, a repeated row and columns with clashing names."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(odd_texts())] + [(None, "no id here", "x", 1, 2), (3, "one", "x", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, class string, n int, id int").repartition(3)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_copies_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(12):
        words = sentence(rng, rng.choice((3, 8, 40, 90))).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            own = list(words)
            for _ in range(min(edits, len(own) - 1)):
                own[rng.randrange(len(own))] = "edited" + str(rng.randrange(10**6))
            texts.append(" ".join(own).upper() if edits == 1 else " ".join(own))
    texts += ["", "  \n", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copy_components(frame).collect()}
    assert got == linked_groups(dict(enumerate(texts)))


def test_near_copies_of_odd_rows_and_no_rows(documents):
    got = ngram_join.near_copy_components(documents).collect()
    assert len(got) == documents.count()
    assert {r.component_id for r in got if r.doc_id is None} == {None}
    assert ngram_join.near_copy_components(documents.limit(0)).collect() == []


def test_rows_without_an_id_link_their_near_copies(spark):
    words = sentence(random.Random(8), 104).split()
    one, between, other = (" ".join(words[i:i + 80]) for i in (0, 8, 16))
    frame = spark.createDataFrame([(1, one), (None, between), (None, between), (2, other)], "doc_id long, text string")
    found = ngram_join.near_copy_components(frame).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (0, 1), (1, 1), (2, 1)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_token_shards_hold_what_the_tokenizer_gives(spark, documents, scratch_dir):
    path = tokenizer_path("word_bpe_49k.json")
    token_shards.write_token_shards(documents, f"{scratch_dir}/shards", path, shard_ids=500)
    rows = token_shards.read_token_shards(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in documents.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    plain, texts = Tokenizer.from_file(path), dict(enumerate(odd_texts()))
    for r in rows:
        if r.doc_id is not None:
            expected = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(r.token_ids, "<u4").tolist() == expected


def test_new_words_go_to_the_tokenizer_in_small_calls():
    path, sizes = tokenizer_path("word_bpe_49k.json"), []
    with open(path, encoding="utf-8") as file:
        encoder = token_shards.WordEncoder(file.read())
    encoder.encode([""])
    plain = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return plain.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"word{i}" for i in range(5000))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 5000 and max(sizes) <= 2048


def test_words_of_known_pieces_do_not_go_to_the_tokenizer():
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(4)
    with open(path, encoding="utf-8") as file:
        encoder = token_shards.WordEncoder(file.read())
    plain = Tokenizer.from_file(path)
    letters = [*map(chr, range(0x21, 0x250)), "'s", "'LL", "<|startoftext|>", "<|EndOfText|>", "<|", "日", "\u0301", "\xa0"]
    words = letters + ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(5000)]
    expected = [e.ids for e in plain.encode_batch(words, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(words)] == expected
    encoder.tokenizer = object()  # would fail if it was asked for a word
    assert encoder.encode(["émonrita, ÉMONRITA!"]) == [b"".join(encoder.encode(["émonrita", ",", "émonrita", "!"]))]


def test_latin_words_are_not_remembered_beside_their_pieces():
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(8)
    with open(path, encoding="utf-8") as file:
        encoder = token_shards.WordEncoder(file.read())
    encoder.encode(["Monrita, monrita!\t(MONRITA)"])
    assert not encoder.known and set(encoder.pieces) == {"monrita", ",", "!", "(", ")"}
    parts = (" ", " ", "\n", "\x0b", "\x1c", "\xa0", "\u3000", "ta", "Ri", "É", "'s", "'", "…", "“", "9", "日", "<", "<|endoftext|>", ".")
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_words_are_encoded_right_when_few_are_remembered(monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED", 4)
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_shards.WordEncoder(file.read())
    plain, rng = Tokenizer.from_file(path), random.Random(6)
    for _ in range(50):
        texts = [" ".join(rng.choices(["日本", "w1", "w2", "one", "two.", "x" * 70, "9" * 70], k=6)) for _ in range(5)]
        expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_repair_reads_any_range():
    rng = random.Random(1)
    for _ in range(500):
        ids = np.array([rng.choice((0, 0, 1, 2, 3)) for _ in range(rng.randint(0, 80))], np.uint32)
        shard = token_shards.Shard(*token_shards.compress(ids, 2))
        start = rng.randint(0, len(ids))
        count = rng.randint(0, len(ids) - start)
        assert shard.read(start, count).tolist() == ids[start:start + count].tolist()


@pytest.fixture(scope="module")
def bpe():
    ranks = prefix_bpe.read_vocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=prefix_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return prefix_bpe.PrefixEncoder(ranks).ready(), plain


def test_byte_bpe_equals_plain_bpe_and_survives_edits(bpe):
    encoder, plain = bpe
    rng, parts = random.Random(2), (" ", " ", "  ", "\n", "a", "the", "ing", "'s", "'", "é", "日本", "12", ".", "\x1c", "　", "😀")
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode_ordinary(text)
        start = rng.randint(0, len(text))
        end = rng.randint(start, len(text))
        new = "".join(rng.choice(parts) for _ in range(rng.randint(0, 3)))
        changed, table = encoder.edited(text, encoder.prefix_table(text), start, end, new)
        assert encoder.walk_back(table) == plain.encode_ordinary(changed)


def test_byte_bpe_works_out_a_shared_beginning_once(bpe):
    encoder, plain = prefix_bpe.PrefixEncoder(bpe[0].ranks).ready(), bpe[1]
    encoder.encode("so monritakulos")
    seen = dict(encoder.last_of)
    assert np.frombuffer(encoder.encode("so monritakulos,"), "<u4").tolist() == plain.encode_ordinary("so monritakulos,")
    assert seen and encoder.last_of == seen


def test_byte_bpe_splits_latin_texts_alike(bpe):
    encoder, plain = bpe
    rng, letters = random.Random(9), [c for c in map(chr, range(0x2030)) if prefix_bpe.LATIN_TEXT(c)]
    for _ in range(5000):
        text = "".join(rng.choice((rng.choice(letters), " ", "'s", "a")) for _ in range(rng.randint(1, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode_ordinary(text)


def test_byte_bpe_hands_on_results_before_a_large_batch_ends(bpe):
    texts = [f"text {i} " + "again " * 2000 for i in range(700)] + [None]
    batch = pa.record_batch([pa.array(range(701)), pa.array(texts)], ["id", "text"])
    for run in (prefix_bpe._round_trip(types.SimpleNamespace(value=bpe[0])), prefix_bpe._mapped(
            types.SimpleNamespace(value=bpe[0]), "token_ids", pa.binary(), lambda e, text: e.encode(text or ""))):
        out = list(run(iter([batch])))
        assert [i for b in out for i in b.column(0).to_pylist()] == [*range(701)]
        assert max(b.column(1).nbytes for b in out) < batch.nbytes / 7


def test_byte_bpe_round_trip_and_edits_of_tables(documents, bpe):
    path, texts = tokenizer_path("byte_bpe_50k.tiktoken"), dict(enumerate(odd_texts()))
    decoded = prefix_bpe.decode_documents(prefix_bpe.encode_documents(documents, path), path).collect()
    assert len(decoded) == documents.count()
    assert all(bytes(r.decoded).decode() == (texts[r.doc_id] or "") for r in decoded if r.doc_id is not None)
    edits = documents.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("New ").alias("new")).distinct()
    edited = prefix_bpe.apply_edits(prefix_bpe.prefix_tables(documents, path), edits, path).collect()
    assert all(np.frombuffer(r.token_ids, "<u4").tolist() == bpe[1].encode_ordinary(r.text) for r in edited)


def test_benchmark_items_with_edits_are_found(spark, documents):
    rng = random.Random(5)
    item = " ".join(sentence(rng, 30).split())
    allowed = len(item) * decontaminate.ERROR_PERCENT // 100
    changed = list(item)
    for k in range(allowed):
        changed[3 + k * (len(item) // allowed)] = "#"
    texts = [(1, "before " + item.upper() + " after"), (2, "x" * 50 + "".join(changed) + " tail"),
             (3, "".join(changed).replace("#", "##")), (4, sentence(rng, 200)), (5, None), (None, item)]
    benchmark = spark.createDataFrame([(8, item), (8, item), (9, "too short"), (10, None), (None, item)], "item_id long, text string")
    found = decontaminate.find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark, block_chars=100)
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(1, 8, 0), (2, 8, allowed), (None, 8, 0)}
    assert decontaminate.find_benchmark_items(documents, benchmark.limit(0)).collect() == []


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Q: What is 2+2? A: 4", "so what is 2+2?", "somewhat is 2+2?", "what is 2+3?", "他问日本的首都是哪里？谢谢", "a cart, a Car", "cars"]
    benchmark = spark.createDataFrame([(1, "What is 2+2?"), (2, "日本的首都是哪里"), (3, "car"), (4, " "), (5, "")], "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_benchmark_items(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found} == {
        (0, 1, 3, 15, 0), (1, 1, 3, 15, 0), (4, 2, 2, 10, 0), (5, 3, 10, 13, 0)}


def test_edit_distance_equals_the_table():
    def table(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    rng = random.Random(4)
    for _ in range(1000):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 14))
        assert decontaminate.nearest(item, text)[0] == table(item, text)


def test_secrets_under_layers_map_back(documents):
    secret = "and token=madeup1234567"
    layers = [base64.b64encode(secret.encode()).decode(), urllib.parse.quote(secret, safe=""),
              base64.b64encode(gzip.compress(secret.encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in secret)]
    layers.append(urllib.parse.quote(base64.b64encode(layers[1].encode()).decode(), safe=""))
    for layer in layers:
        found = secret_scan.scan("é " + layer + " end")
        assert len(found) == 1 and not found[0][3] and 2 <= found[0][0] < found[0][2] <= 2 + len(layer)
    assert secret_scan.scan("secret=token =abcdefghijk") == []
    assert [f[:3] for f in secret_scan.scan("API_KEY: 'abcdefgh' AKIA" + "A" * 12)] == [(0, 0, 18), (20, 1, 36)]
    assert secret_scan.find_secrets(documents).count() == documents.count()


def test_secrets_with_only_a_part_escaped():
    for text, secret in (('{"password": "\\u0068\\u0075nter2secret"}', 'password": "\\u0068\\u0075nter2secret'),
                         ("a token = %61%62cdefgh12 b", "token = %61%62cdefgh12"),
                         ("caf%E9 %74oken : abcdefgh%252541 b", "%74oken : abcdefgh%252541")):
        assert [text[start:end] for start, _, end, plain in secret_scan.scan(text) if not plain] == [secret]


def test_secrets_in_wrapped_base64():
    secret = ("x" * 40 + "é" * 9 + " token=madeup1234567 " + sentence(random.Random(3), 40)).encode()
    for data in (secret, gzip.compress(secret)):
        for width, line_break in ((64, "\n"), (76, "\r\n"), (50, "\n  "), (64, "\\n")):
            body = base64.b64encode(data).decode()
            lines = line_break.join(body[i:i + width] for i in range(0, len(body), width))
            for before in ("", "Basic ", f"-----BEGIN CERTIFICATE-----{line_break}", f"word{line_break}"):
                text = before + lines + line_break + "Regards"
                found = secret_scan.scan(text)
                assert len(found) == 1 and len(before) <= found[0][0] < found[0][2], (width, before)
                if data is secret:
                    own = re.sub(r"\s|\\n", "", text[found[0][0]:found[0][2]])
                    assert own in body and len(own) in (26, 27)


def test_secrets_in_layers_that_do_not_begin_as_text(monkeypatch):
    secret = b"token=madeup1234567"
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        for name, data in (("picture", bytes(range(256))), ("settings", secret)):
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            tar.addfile(entry, io.BytesIO(data))
    layers = [b"\xef\xbb\xbf" + secret, b"\xc2\xa0" + secret, b"\0" + secret, b"\xff" + secret, archive.getvalue(),
              secret.decode().encode("utf-16"), gzip.compress(b"first") + gzip.compress(gzip.compress(secret))]
    for layer in layers:
        assert len(secret_scan.scan("a " + base64.b64encode(layer).decode() + " b")) == 1, layer
    monkeypatch.setattr(secret_scan, "PIECE", 64)
    for before in range(30, 140, 7):
        packed = base64.b64encode(gzip.compress(b"." * before + secret + b"." * 500)).decode()
        assert secret_scan.scan(packed) == [(0, 0, len(packed.rstrip("=")), False)]


def luhn(digits: str) -> bool:
    return sum(int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(digits[::-1])) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    }
    rng = random.Random(6)
    parts = ("1", "55", "4111 1111 1111 1111", ".", "-", " ", "+", "@", "a", "b.", "é", "😀", "(", "_", "256", "10.0.0.1", "x@y.org")
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 16))) for _ in range(4000)]
    texts += [None, "", "1" * 30_000, "x@" + "a." * 20_000 + "a", "+1" + "(" * 20_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in pii.find_personal_data(frame).collect():
        expected = [(kind, m.start(), m.end()) for kind, (pattern, holds) in checks.items()
                    for m in re.finditer(pattern, texts[row.doc_id] or "")
                    if len(m.group()) < 10_000 and holds(m.group(), re.sub("[^0-9]", "", m.group())) or kind == "email"]
        assert [(f.kind, f.start, f.end) for f in row.findings if f.kind in checks] == expected


def test_masking_replaces_only_the_findings(spark):
    texts = ["mail me@here.org or 10.0.0.1 now", "iban DE89 3704 0044 0532 0130 00.", "ssn 078-05-1120", "order 078-05-1120", None]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, findings int")
    masked = pii.redact(frame)
    assert masked.columns == frame.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [
        "mail [EMAIL] or [IP] now", "iban [IBAN].", "ssn [SSN]", "order 078-05-1120", None]


def test_places_and_context_hold_all_through_a_long_text(spark):
    """Addresses and numbers are made up for the test.  A number counts only with a word like "ssn" nearby."""
    mixed = "".join(f"😀 {'é' * (i % 97)} ssn 078-05-{1000 + i} a{i}@b.org@c.org {'x' * (50 + i % 53)} order 078-05-{1000 + i} {'-' * 90}" for i in range(600))
    edges = ["é" * before + " ssn 078-05-1120" for before in range(960, 1010)]
    texts = [mixed, *edges]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    numbers = {r.doc_id: [(f.start, f.end) for f in r.findings if f.kind == "ssn"] for r in pii.find_personal_data(frame).collect()}
    assert numbers == {i: [m.span(1) for m in re.finditer(r"ssn ([0-9-]{11})", text)] for i, text in enumerate(texts)}
    plain = [re.sub(r"a[0-9]+@b\.org", "[EMAIL]", re.sub(r"ssn [0-9-]{11}", "ssn [SSN]", text)) for text in texts]
    assert [r.text for r in pii.redact(frame).orderBy("doc_id").collect()] == plain


def test_account_numbers_end_where_their_country_says(spark):
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "NO93 8601 1117 947",
                "DE89 3704 0044 0532 0130 00", "PL61 1090 1014 0000 0712 1981 2874"]
    texts = [f"{before}{account}{after}" for account in accounts
             for before in ("to ", "é AT12 ") for after in (" BIC CAIX", " EUR 500", " 500", ".", f" {accounts[0]}")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_personal_data(frame).collect():
        found = [texts[row.doc_id][f.start:f.end] for f in row.findings if f.kind == "iban"]
        assert found == [accounts[row.doc_id // 10]] + accounts[:1] * (row.doc_id % 5 == 4)
    assert not any(a[:10] in r.text for r in pii.redact(frame).collect() for a in accounts)


def test_revisits_take_the_latest_earlier_response(spark):
    def record(name, kind, day, digest, headers, url="http://www.a.org/x/?b=1&a=2#top"):
        return name, kind, url, day, digest, headers

    rows = [record("r1", "response", 1, "d1", {"ETag": '"1"', "Content-Type": "text/html", "Date": "old"}),
            record("r2", "response", 5, "d2", {"ETag": '"2"', "Content-Type": "text/html"}),
            record("v0", "revisit", 1, None, {"ETag": '"1"'}),
            record("v1", "revisit", 4, None, {"etag": 'W/"1"', "Date": "new", "Content-Type": "x"}, "https://A.org:443/x?a=2&b=1&utm_source=m"),
            record("v2", "revisit", 9, None, {"ETag": '"1"'}), record("v3", "revisit", 9, None, None),
            record("v4", "revisit", 9, None, {}, None)]
    records = spark.createDataFrame(rows, "record_id string, record_type string, url string, day long, payload_digest string, "
                                          "headers map<string,string>").withColumn("fetched_at", F.timestamp_seconds(F.col("day") * 86_400))
    got = {r.record_id: (r.refers_to, r.outcome) for r in revisits.resolve_revisits(records).collect()}
    assert got == {"v0": (None, "missing"), "v1": ("r1", "resolved"), "v2": ("r2", "changed"), "v3": ("r2", "unverified"),
                   "v4": (None, "missing")}
    merged = revisits.resolve_revisits(records).where("record_id = 'v1'").first().headers
    assert merged == {"etag": 'W/"1"', "date": "new", "content-type": "text/html"}


def test_shards_are_even_gapless_and_keep_copies_together(spark, documents):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(900)] + ["copied text"] * 60
    dealt = balanced_shards.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 7).collect()
    loads, slots = collections.Counter(), collections.defaultdict(list)
    for r in dealt:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(loads.values()) <= 1.01 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in dealt if texts[r.doc_id] == "copied text"}) == 1
    assert balanced_shards.assign_shards(documents, 3).count() == documents.count()
    assert balanced_shards.assign_shards(documents.limit(0), 3).count() == 0


def test_quality_measures_and_ablations(documents):
    ledger = quality_ledger.apply_policy(quality_ledger.rule_ledger(documents)).collect()
    texts = dict(enumerate(odd_texts()))
    for r in (r for r in ledger if r.doc_id is not None):
        words = WORD.findall(texts[r.doc_id] or "")
        threes = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not r.kept or len(words) >= 50
    effects = {r.rule: r for r in quality_ledger.ablations(quality_ledger.rule_ledger(documents)).collect()}
    assert set(effects) == set(quality_ledger.POLICIES["v1"])
    assert effects["few_words"].n_failed == sum(r.n_words < 50 for r in ledger)


def test_language_of_held_out_pages(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train_letter_model(rows.where("doc_id % 2 = 0"))
    pages = rows.where("doc_id % 2 = 1").select(
        F.col("doc_id").alias("page_id"), F.concat(F.lit("http://h"), F.pmod("doc_id", F.lit(9)), F.lit(".org/")).alias("url"),
        F.concat(F.lit("<html><script>var the = 1</script><p>"), "text", F.lit("</p>")).alias("html"), F.col("lang").alias("truth"))
    got = language_id.identify_languages(pages, model).join(pages.select("page_id", "truth"), "page_id")
    assert got.where("lang = truth").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None, None), (2, "", ""), (None, "x", "<p>")], "page_id long, url string, html string")
    assert language_id.identify_languages(odd, model).count() == 3
    nothing = language_id.train_letter_model(rows.limit(0))
    assert language_id.identify_languages(odd, nothing).where("lang is null").count() == 3


def test_parities_never_overstate_how_far_two_sets_are_apart():
    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 700, 5000):
        pool = np.unique(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64))
        for kept in (size, size - size // 10, size // 2):
            one, other = np.sort(pool[:size]), np.sort(np.r_[pool[:kept], pool[size:size + size // 5]])
            if other.size:
                total, apart = ngram_join.least_difference(ngram_join._parities(one), ngram_join._parities(other))
                true = np.setxor1d(one, other).size
                assert total == one.size + other.size and 0.6 * true <= apart <= true


def test_encoded_secrets_are_found_behind_any_text():
    secret = base64.b64encode(b"password = hunter2secret").decode().rstrip("=")
    packed = b"HDR" + gzip.compress(b"token: abcdefgh12")
    for lead in ("", "a", "ab", "abc", "id-", "a/b/", "x_y+z", "tok/a/", "v1/tok/a"):
        for text in (f"see https://h.org/{lead}{secret} there", f"{lead}{base64.b64encode(packed).decode()}"):
            found = [span for span in secret_scan.scan(text) if not span[3]]
            assert found and all(text[start:end] for start, _, end, _ in found), (lead, text)


def test_repeated_crawl_records_count_once(spark):
    import datetime
    day = datetime.datetime(2026, 1, 1)
    rows = [("r", "response", "http://a.org", day, "d", {"ETag": "1"}), ("v", "revisit", "http://a.org", day.replace(day=2), None, {"ETag": "1"})]
    schema = "record_id string, record_type string, url string, fetched_at timestamp, payload_digest string, headers map<string,string>"
    found = revisits.resolve_revisits(spark.createDataFrame(rows * 2, schema)).collect()
    assert [(r.record_id, r.refers_to, r.outcome) for r in found] == [("v", "r", "resolved")]
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).collect() == []


def test_round_trip_in_one_pass_equals_two(documents):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    two = prefix_bpe.decode_documents(prefix_bpe.encode_documents(documents, path), path)
    assert sorted(map(str, prefix_bpe.encode_and_decode(documents, path).collect())) == sorted(map(str, two.collect()))

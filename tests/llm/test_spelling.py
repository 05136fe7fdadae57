"""Spelling variants against all pairs of words.  All texts are made up for the test."""

import random
from collections import Counter

from yieldlens.llm.spelling import Acceptors, count_words, near_words, one_edit_pairs, variant_forms


def one_edit(x: str, y: str) -> bool:
    x, y = sorted((x, y), key=len)
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return any(y[:i] + y[i + 1:] == x for i in range(len(y)))


def test_composed_acceptors_give_each_pair_once():
    rng = random.Random(4)
    short, long = ({"".join(rng.choice("abé") for _ in range(n)) for _ in range(60)} for n in (4, 5))
    acceptors = Acceptors()
    found = [frozenset(pair) for pair in one_edit_pairs(acceptors.accept(sorted(short)), acceptors.accept(sorted(long)))]
    expected = {frozenset((x, y)) for x in short for y in short | long if x != y and one_edit(x, y)}
    assert len(found) == len(set(found)) and set(found) == expected


def test_minimised_acceptors_share_endings():
    start = Acceptors().accept(["abing", "acing", "adong"])
    assert start["a"]["b"] is start["a"]["c"] is not start["a"]["d"]


def test_variants_equal_all_pairs(spark):
    rng, counts = random.Random(5), Counter()
    for _ in range(60):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 9)))
        counts[word] = rng.choice((5, 30, 400, 3000))
        for _ in range(5):
            i = rng.randrange(len(word))
            other = word[:i] + rng.choice(("", "x", word[i] * 2)) + word[i + 1:]
            counts[other] = rng.choice((5, 6, 30, 150))
    counts |= {"x" * 5_000: 5, "x" * 5_001: 25}
    counts = {word: n for word, n in counts.items() if len(word) >= 6}
    near = {word: [other for other in counts if other != word and abs(len(word) - len(other)) < 2 and one_edit(word, other)]
            for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    forms = {word: form for word, form in best.items() if counts[form] >= 5 * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    found = variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)).collect()
    assert {tuple(r) for r in found} == {(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word)))
                                         for word, n in counts.items()}
    assert len(found) == len(counts)


def test_words_of_odd_texts(spark):
    rows = [(None, 1), ("", 1), ("Straße STRASSE Écoles école", 1), ("straße-straße_STRAßE\nstraße Écoles", 1), ("écoles " * 5, 1)]
    documents = spark.createDataFrame(rows, "text string, n int")
    assert {tuple(r) for r in count_words(documents).collect()} == {("straße", 5), ("écoles", 5)}
    nothing = documents.limit(0)
    assert variant_forms(count_words(nothing)).collect() == near_words(count_words(nothing)).collect() == []

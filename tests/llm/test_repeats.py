"""Removal of repeated passages against brute force, on small made-up texts."""

import random

import pytest

from shoplake.llm import repeats


def expected(rows, length):
    """(id, words, removed, kept text) of each row, by looking every window up in all documents."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, float("inf")), float("inf") if i is None else i)
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < (float("inf") if i is None else i):
                gone.update(range(at, at + length))
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length", [3, 13, 30])
def test_equals_a_search_of_every_window(spark, length, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 3000)  # many pieces, so that windows meet across them
    rng = random.Random(length)
    word = lambda: rng.choice("ab") * rng.randint(1, 3) if rng.random() < 0.5 else str(rng.randint(0, 99))
    shared = [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(6)]
    texts = []
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        parts += [rng.choice(shared)[rng.randint(0, 20) :] for _ in range(rng.randint(0, 2))]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[0], texts[0], None, "", " \n ", "one", "x " * 500, "x " * 30, "é ü " * 40, "é ü " * 20]
    rows = [(None if n % 40 == 7 else n // 2 * 5 if n % 11 == 0 else n * 5, t) for n, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, kept int, piece int").repartition(4)
    found = [tuple(r) for r in repeats.without_repeats(docs, length).collect()]
    assert sorted(found, key=repr) == expected(rows, length)


def test_an_empty_table_has_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Suffix arrays against sorting, and repeated passages against looking up every window, on
made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrine.llm.flat_text import SLICE_BYTES
from vitrine.llm.suffix_duplicates import PASSAGE, remove_repeated_passages, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 5, 300])
def test_suffix_array_is_the_sorted_order(letters):
    rng = np.random.default_rng(letters)
    for n in [*range(12), 100, 101, 102, 700]:
        symbols = rng.integers(1, letters + 1, n)
        if n > 600:
            symbols[400:600] = symbols[100:300]
        assert suffix_array(symbols).tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())


def _expected(rows):
    """By (doc_id, text): the bytes left over, and how many runs were removed."""
    seen, out = set(), {}
    for doc_id, text in sorted({(k, t or "") for k, t in rows if k is not None}):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - PASSAGE + 1):
            window = data[a:a + PASSAGE]
            if window in seen:
                gone[a:a + PASSAGE] = True
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        out[doc_id, len(data), kept] = int((np.diff(gone.astype(int)) < 0).sum())
    return out


def _found(df):
    rows = [r for r in df.collect() if r.doc_id is not None]
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)
    return {(r.doc_id, r.n_bytes, bytes(r.kept)): r.n_spans for r in rows}, len(rows)


def _texts():
    rng = random.Random(8)
    write = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [write(n) for n in (60, 95, 99, 100, 130, 400)] + ["x" * 300, "ab" * 150, "abcdefg" * 40]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 700]
    for _ in range(60):
        texts.append("".join(rng.choice([write(rng.randrange(80)), rng.choice(passages)]) for _ in range(rng.randrange(8))))
    original = write(900)
    for _ in range(30):
        at = rng.randrange(900)
        texts.append(original[:at] + rng.choice(["", "#", "zz"]) + original[at + 1:])
    return texts + texts[10:20]


@pytest.mark.parametrize("group", [3, 4096])
def test_removed_bytes_equal_looking_up_every_window(spark, group):
    rows = [(k - 20, t) for k, t in enumerate(_texts())]
    rng = random.Random(1)
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "m") for r in [*rows, rows[3], (None, "b" * 250), (None, None)]],
                                 "doc_id bigint, text string, variant int, mark string")
    found, n = _found(remove_repeated_passages(docs, group))
    assert n == len(rows) + 1 and found == _expected(rows)


def test_texts_with_one_id_and_long_texts(spark):
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefgh ", k=2 * SLICE_BYTES + 5000))
    rows = [(1, long + long[-300:]), (2, long[2 * SLICE_BYTES - 200:2 * SLICE_BYTES + 200]), (3, "q" + long[:150]), (3, "w" + long[:150])]
    found, n = _found(remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert n == 4 and {k[:2]: len(k[2]) for k in found} == {(1, len(long) + 300): len(long), (2, 400): 0, (3, 151): 1}


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()

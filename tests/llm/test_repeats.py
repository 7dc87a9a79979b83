"""What is left after removing repeats agrees with comparing every window."""

import random
from collections import Counter

import pytest

from feedyard.llm import substrings, suffixes


def gone(sequences, window):
    """Per sequence, which symbols a plain count of all windows finds repeated."""
    seen = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        mask = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
        out.append(mask)
    return out


def corpus(seed):
    """Texts with whole copies, edited copies, shared passages at any place, and loops."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "漢字"]
    shared = [r.choices(words, k=r.choice([34, 35, 36, 60, 120])) for _ in range(6)]
    texts = [None, "", "one", " \n\t", " ".join(["loop"] * 90), "ab" * 300]
    for _ in range(25):
        text = r.choices(words, k=r.randint(1, 300))
        for passage in r.sample(shared, r.randint(0, 3)):
            at = r.randint(0, len(text))
            text[at:at] = passage
        texts.append(" ".join(text))
        if r.random() < 0.4:
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = r.choice(words)
            texts.append(r.choice([" ", "\n", "  "]).join(text))
    return texts + texts[8:10]


@pytest.mark.parametrize("seed", [1, 2])
def test_passages(spark, seed):
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r._row.doc_id: r._rest for r in substrings.without_repeated_passages(docs).collect()}
    sequences = [(t or "").split() for t in texts]
    for i, (words, mask) in enumerate(zip(sequences, gone(sequences, substrings.WINDOW))):
        assert got[i].text == " ".join(w for w, m in zip(words, mask) if not m), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(mask))


@pytest.mark.parametrize("seed", [3, 4])
def test_strings(spark, seed):
    texts = corpus(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r._row.doc_id: r._rest for r in suffixes.without_repeated_strings(docs).collect()}
    sequences = [(t or "").encode() for t in texts]
    for i, (data, mask) in enumerate(zip(sequences, gone(sequences, suffixes.WINDOW))):
        assert bytes(got[i].bytes) == bytes(b for b, m in zip(data, mask) if not m), i
        runs = sum(m and not before for m, before in zip(mask, [False, *mask]))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), sum(mask), runs)


def test_repeated_rows_and_ids(spark):
    long = " ".join(f"x{i}" for i in range(50))
    rows = [(1, long), (1, long), (2, "a b"), (2, "c d"), (None, None), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r._row.doc_id or 0, r._rest.text) for r in substrings.without_repeated_passages(docs).collect())
    assert got == [(0, ""), (0, "e"), (1, ""), (1, ""), (2, "a b"), (2, "c d")]
    assert substrings.without_repeated_passages(docs.limit(0)).count() == 0
    assert suffixes.without_repeated_strings(docs.limit(0)).count() == 0

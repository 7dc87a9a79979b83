"""Fingerprints and groups agree with a plain version over all pairs."""

import random

import numpy as np
import xxhash

from feedyard.llm import simhash
from feedyard.llm.components import components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, radius=simhash.RADIUS):
    group = {i: i for i in range(len(ids))}
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = {k: new if g == old else g for k, g in group.items()}
    return {ids[i]: min(ids[k] for k in group if group[k] == group[i]) for i in group}


def texts():
    random.seed(3)
    words = [f"w{i}" for i in range(60)] + ["É", "UP"]
    out = [None, "", " \n\t", "one", "One TWO", "one two"]
    for _ in range(40):
        text = random.choices(words, k=random.randint(3, 900))
        out.append(" ".join(text))
        for _ in range(random.randint(0, 4)):
            text[random.randrange(len(text))] = random.choice(words)
            out.append(" ".join(text))
    return out + out[-3:]


def test_groups_of_near_copies(spark):
    rows = list(enumerate(texts(), 100))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(text) for _, text in rows]
    assert [got[i].fingerprint & (1 << 64) - 1 for i, _ in rows] == prints
    expected = plain_groups([i for i, _ in rows], prints)
    assert {i: got[i].component_id for i in expected} == expected
    assert len(set(expected.values())) < len(set(prints)), "some groups must join different fingerprints"


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (3, "a b c d", 1), (3, "a b c d", 1), (None, "a b c d", 1), (9, "quite another text", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 9]
    assert simhash.one_of_each(spark, docs.limit(0), "").count() == 0


def test_tile_links_connect_without_all_pairs():
    alike = np.array([1 << i for i in range(60)], np.int64)
    links = list(simhash.tile_links(alike, alike, 2))
    assert len(links) < 2 * len(alike)
    reached = {int(alike[0])}
    for _ in links:
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    assert reached == set(alike.tolist())


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    links = spark.createDataFrame([*chain, *star, *star, (7, 7), (None, 3), (5000, 5000)], "a long, b long")
    groups = {}
    for row in components(links).collect():
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(len, groups.values())) == [1, 200, 301]
    assert components(links.limit(0)).count() == 0

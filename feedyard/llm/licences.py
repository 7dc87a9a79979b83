"""Licence notices in documents.

A logistic regression over the words, pairs and triples of words of each
paragraph tells licence families apart, with one class for licences of no known
family, one for everything else, and probabilities calibrated on paragraphs kept
out of training.  What it finds is confirmed by comparison with the family's
notices.  Names are compared in their short form and without versions, so "GPLv2"
and "GNU General Public License, version 3" are alike.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import documents

NONE, UNKNOWN = "none", "unknown"

#: Names of each family's licences; of the last, names of licences that stand for all other families.
NAMES = {
    "apache": ("Apache License", "Apache Software License", "Apache"),
    "mit": ("MIT License", "MIT"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD"),
    "isc": ("ISC License", "ISC"),
    "gpl": ("GNU General Public License", "GPL"),
    "lgpl": ("GNU Lesser General Public License", "LGPL"),
    "agpl": ("GNU Affero General Public License", "AGPL"),
    "mpl": ("Mozilla Public License", "MPL"),
    "epl": ("Eclipse Public License", "EPL"),
    "cc0": ("CC0 Universal", "CC0", "Creative Commons Zero"),
    "unlicense": ("Unlicense", "Unlicense License"),
    "cc-by": ("CC BY", "Creative Commons Attribution International License"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike International License"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial International License"),
    UNKNOWN: (
        "Artistic License", "Boost Software License", "Open Font License", "zlib License", "PostgreSQL License",
        "Academic Free License", "Microsoft Public License", "European Union Public License",
    ),
}
#: How notices name a licence.
PHRASES = (
    "License: {}", "SPDX-License-Identifier: {}", "Licensed under the {}", "Released under the {}",
    "Distributed under the terms of the {}", "This work is licensed under a {}", "Under the {}",
)
#: Usual notices in other words.
TEXTS = {
    "apache": (
        "Apache License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "mit": (
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    "bsd": (
        "BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "isc": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "gpl": (
        "GPLv2", "GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "lgpl": (
        "LGPLv3", "GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "AGPLv3", "GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "Mozilla Public License", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "epl": (
        "Eclipse Public License",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    "unlicense": ("The Unlicense", "This is free and unencumbered software released into the public domain."),
    "reserved": ("Copyright 2024 the authors. All rights reserved.", "All rights reserved."),
}
NOTICES = {
    family: (*TEXTS.get(family, ()), *(phrase.format(name) for name in NAMES.get(family, ()) for phrase in PHRASES))
    for family in dict.fromkeys([*NAMES, *TEXTS])
}
FAMILIES = (NONE, *NOTICES)
#: Documents whose paragraphs show the regression what is no licence, and paragraphs it takes of them.
SAMPLE_DOCUMENTS = 300
SAMPLE_PARAGRAPHS = 3_000
#: Examples of each family to train on, which are its notices and varied copies of them.
EXAMPLES = 150
#: Least probability, and least likeness to a notice, of a finding.
LEAST_PROBABILITY = 0.5
LEAST_LIKENESS = 0.6

#: Every notice has one of these.
MARK = re.compile(
    r"licen[cs]|rights|permi(?:ssion|tted)|copyright|public domain|free software|creative commons|\bcc\b|cc0|gpl"
    r"|\b(?:mit|bsd|isc|mpl|epl)\b|apache",
    re.IGNORECASE,
)
#: Long names of licences and what they are called in short.
SHORT_NAMES = (
    (r"licence", "license"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons zero|\bcc[- ]?0", "cczero"),
    (r"creative commons", "cc"),
    (r"attribution", "by"),
    (r"share-?alike", "sa"),
    (r"non-?commercial", "nc"),
    (r"\b(l?gpl|agpl|mpl|epl)v(?=\d)", r"\1 "),
)
SHORTEN = [(re.compile(pattern), short) for pattern, short in SHORT_NAMES]
WORD = re.compile(r"[a-z]+")
#: Words that the same notice has or lacks.
FREE = {"a", "an", "the", "gnu", "v", "version", "clause", "international", "universal"}


def notice_words(paragraph: str) -> list[str]:
    """Words of a paragraph, with licences in their short names and without versions."""
    text = paragraph.lower()
    for pattern, short in SHORTEN:
        text = pattern.sub(short, text)
    return [word for word in WORD.findall(text) if word not in FREE]


def grams(paragraph: str) -> list[str]:
    """Words, pairs and triples of a paragraph."""
    words = notice_words(paragraph)
    pairs = list(map(" ".join, zip(words, words[1:])))
    return words + pairs + list(map(" ".join, zip(pairs, words[2:])))


def likeness(paragraph: str, family: str) -> float:
    """Largest share of a notice's word triples found in the paragraph, or of the paragraph's in a notice.

    A notice of two words must stand in the paragraph, one of a single word must be all of it.
    For licences of no known family, only the words around their names count.
    """
    if family == UNKNOWN:
        return float(any(_runs(phrase.format(""), 2) <= _runs(paragraph, 2) for phrase in PHRASES))
    own, best = _runs(paragraph, 3), 0.0
    for notice in NOTICES[family]:
        theirs = _runs(notice, 3)
        size = len(next(iter(theirs)))
        shared = len(theirs & (own if size == 3 else _runs(paragraph, 2) if size == 2 else {tuple(notice_words(paragraph))}))
        best = max(best, shared / len(theirs), shared / len(own) if len(own) >= 8 else 0.0)
    return best


@functools.lru_cache(maxsize=4096)
def _runs(text: str, size: int) -> frozenset[tuple[str, ...]]:
    """Runs of ``size`` words, or all words if they are fewer."""
    words = notice_words(text)
    return frozenset(zip(*(words[i:] for i in range(size)))) or frozenset([tuple(words)])


@dataclass(frozen=True)
class Classifier:
    """Weights of the n-grams that occur in notices, by family."""

    columns: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, paragraph: str) -> np.ndarray | None:
        """Probability of each family, or None for a paragraph without any word that notices have."""
        if not MARK.search(paragraph):
            return None
        column = self.columns.get
        found = {c for gram in grams(paragraph) if (c := column(gram)) is not None}
        return _softmax(self.bias + self.weights[sorted(found)].sum(axis=0))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def varied(notice: str, others: list[str], random: np.random.Generator) -> str:
    """``notice`` with a few words left out if it is long, and sometimes within other text."""
    words = notice.split()
    if len(words) >= 12:
        words = [word for word in words if random.random() > 0.05]
    if others and random.random() < 0.4:
        around = others[random.integers(len(others))].split()
        cut = random.integers(len(around) + 1)
        words = [*around[max(0, cut - 12) : cut], *words, *around[cut : cut + 12]]
    return " ".join(words)


def train(others: list[str], seed: int = 7) -> Classifier:
    """Fit on varied notices and on ``others``, paragraphs of which nearly none is a licence.

    A fifth is kept out to calibrate: scores are divided by the temperature that
    makes the kept-out families most likely.
    """
    random = np.random.default_rng(seed)
    others = [text for text in others if not MARK.search(text) or max(likeness(text, f) for f in NOTICES) < 0.5]
    texts, families = list(others), [0] * len(others)
    for family, notices in enumerate(NOTICES.values(), 1):
        copies = EXAMPLES // len(notices)
        for notice in notices:
            texts += [notice, *(varied(notice, others, random) for _ in range(copies))]
            families += [family] * (copies + 1)
    columns = {gram: i for i, gram in enumerate(sorted({g for n in NOTICES.values() for t in n for g in grams(t)}))}
    x = np.zeros((len(texts), len(columns)), np.float32)
    for row, text in enumerate(texts):
        x[row, [columns[gram] for gram in set(grams(text)) if gram in columns]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[families]
    held = random.random(len(texts)) < 0.2
    weights, bias = np.zeros((len(columns), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    a, b = x[~held], y[~held]
    for _ in range(300):
        error = _softmax(a @ weights + bias) - b
        weights -= 1.0 * (a.T @ error / len(a) + 1e-4 * weights)
        bias -= 1.0 * error.mean(axis=0)
    scores = x[held] @ weights + bias
    loss = {t: -np.log((_softmax(scores / t) * y[held]).sum(axis=1) + 1e-9).sum() for t in (0.25, 0.5, 1.0, 2.0, 4.0)}
    temperature = min(loss, key=loss.get)
    return Classifier(columns, weights / temperature, bias / temperature)


def sample_paragraphs(docs: DataFrame) -> list[str]:
    """Paragraphs of a fixed number of documents, the same at each run."""
    place = F.xxhash64("doc_id").alias("place")
    last = docs.select(place).orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    some = docs.where(F.xxhash64("doc_id") <= F.lit(last)).limit(SAMPLE_DOCUMENTS)
    lines = some.select(F.explode(F.split("text", "\n")).alias("line")).select(F.substring("line", 1, 2_000))
    return sorted(row[0] for row in lines.limit(SAMPLE_PARAGRAPHS).collect())


def licence_notices(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """A row for each licence notice in ``docs`` (doc_id, text).

    Columns: doc_id, paragraph (place among the text's lines, from 0), family
    (``unknown`` for a licence of none that is known), probability, likeness to the
    family's nearest notice, and the notice.  Null and empty texts have none.
    """
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    kind = pa.list_(
        pa.struct(
            [("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
             ("likeness", pa.float64()), ("notice", pa.string())]
        )
    )

    @F.arrow_udf("array<struct<paragraph:int,family:string,probability:double,likeness:double,notice:string>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((find_notices(text.as_py() or "", model.value) for text in texts), kind)

    return docs.select("doc_id", F.explode(scan("text")).alias("_found")).select("doc_id", "_found.*")


def find_notices(text: str, classifier: Classifier) -> list[dict]:
    found = []
    for place, line in enumerate(text.split("\n")):
        probabilities = classifier.probabilities(line)
        if probabilities is None:
            continue
        best = int(probabilities.argmax())
        if best and probabilities[best] >= LEAST_PROBABILITY:
            like = likeness(line, FAMILIES[best])
            if like >= LEAST_LIKENESS:
                found.append(
                    {"paragraph": place, "family": FAMILIES[best], "probability": float(probabilities[best]),
                     "likeness": like, "notice": line}
                )
    return found


def corpus_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = documents(spark, data_dir)
    return licence_notices(docs.select("doc_id", "text"), train(sample_paragraphs(docs)))

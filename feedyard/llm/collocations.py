"""Phrases whose words stand together more often than by chance.

Counting takes three passes over the texts, none of which sends text that is not frequent:

1. Every word and word pair gets a Rabin-Karp fingerprint, read off the prefix
   sums of a polynomial over the words, and Spark counts the fingerprints.
2. Longer phrases are counted the same way, where all their pairs are frequent.
3. Frequent fingerprints are looked up in the texts again.  Their occurrences
   are compared word by word, and each different phrase is written out once per
   batch with its count and the document it stands in.

Frequent fingerprints reach the tasks as a bitmap of limited size.  A fingerprint
that is not frequent may pass it, and two phrases may share a fingerprint: both
cost a little work and change no count, as the last pass counts real words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.text import documents, kept

MOST_WORDS = 5
LEAST_COUNT = 100
LISTED = 2000
NO_LANGUAGE = "und"

#: Bytes of text that are worked on at once.
SLICE = 1 << 20
#: The bitmap has this many bits for each frequent fingerprint, up to a limit of 64 MB.
BITS_EACH = 64
MOST_BITS = 1 << 29
BUCKET_BITS = 1 << 15

SEPARATOR = regex.compile(r"[.,;:!?\n-\r]")
#: For each byte its lower-case form, and whether it is part of a word (0), blank (1) or ends a piece (2).
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_KIND = np.array([2 if SEPARATOR.match(chr(b)) else b in b" \t" for b in range(256)], np.uint8)

#: Base of the polynomial, odd so that it can be divided by modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """The words of some texts, in order, with the fingerprints of their phrases."""

    def __init__(self, texts: pa.Array, seeds: np.ndarray):
        """``texts`` are binary; ``seeds`` has one number per text, which sets apart languages."""
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        kind = _KIND[data]
        inside = kind == 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        begins = ends[:-1][ends[:-1] < ends[1:]]
        starts[begins] = inside[begins]
        at = np.flatnonzero(starts)
        self.text = np.searchsorted(ends, at, "right") - 1
        #: Words of one piece of one text share this number.
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[at] + self.text
        letters = np.cumsum(inside, dtype=np.int32)
        bounds = np.append(letters[at] - 1, letters[-1] if len(letters) else 0).astype(np.int32)
        packed = _LOWER[data[inside]]
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
        coded = words.dictionary_encode()
        self.known = coded.dictionary.to_pylist()
        self.ids = coded.indices.to_numpy(zero_copy_only=False)
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in self.known], np.uint64)
        self.seeds = seeds[self.text]
        powers = np.full(len(at) + 1, BASE, np.uint64)
        self.shifts = np.full(len(at) + 1, _INVERSE, np.uint64)
        powers[0] = self.shifts[0] = 1
        powers, self.shifts = np.cumprod(powers), np.cumprod(self.shifts)
        self.prefix = np.zeros(len(at) + 1, np.uint64)
        np.cumsum(hashes[self.ids] * powers[:-1], out=self.prefix[1:])

    def phrases(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words start."""
        last = length - 1
        return np.flatnonzero(self.piece[last:] == self.piece[: max(len(self.piece) - last, 0)])

    def fingerprints(self, at: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the phrases of ``length`` words that start ``at``."""
        value = (self.prefix[at + length] - self.prefix[at]) * self.shifts[at] + self.seeds[at]
        value = (value ^ (value >> np.uint64(31)) ^ np.uint64(length)) * _MIX
        return value ^ (value >> np.uint64(29))


class Frequent:
    """A set of fingerprints as a bitmap: all of its members pass, and few others."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(len(bits) * 8 - 1)

    def passes(self, prints: np.ndarray) -> np.ndarray:
        place = prints & self.mask
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @classmethod
    def of(cls, prints: DataFrame) -> Frequent:
        """From rows of ``prints`` (fingerprint); at most MOST_BITS reach the driver."""
        size = BUCKET_BITS
        while size < min(BITS_EACH * prints.count(), MOST_BITS):
            size *= 2
        place = F.col("fingerprint").bitwiseAND(size - 1)
        # Spark numbers the bits of its bitmaps from 1.
        bit, bucket = F.bitmap_bit_position(place + 1), F.bitmap_bucket_number(place + 1)
        bitmaps = prints.groupBy((bucket - 1).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
        bits = np.zeros(size // 8, np.uint8)
        for row in bitmaps.toLocalIterator():
            first = row["bucket"] * BUCKET_BITS // 8
            bits[first : first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Words]]:
    """Batches of (text, lang, ...) in slices of about SLICE bytes: their rows, each text's row, and their words.

    A text longer than that is cut at the ends of its pieces; only a single piece is never cut.
    """
    for batch in batches:
        texts = batch.column("text")
        seeds = np.array([xxhash.xxh64_intdigest(name or NO_LANGUAGE) for name in batch.column("lang").to_pylist()], np.uint64)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        first = 0
        while first < len(sizes):
            last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), SLICE, "right")))
            rows = np.arange(first, last)
            if sizes[first] <= SLICE:
                yield batch, rows, Words(texts[first:last].fill_null("").cast(pa.large_binary()), seeds[rows])
            else:
                for part in _parts(texts[first].as_py().encode()):
                    yield batch, rows, Words(pa.array([part], pa.large_binary()), seeds[rows])
            first = last


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    ends = np.flatnonzero(_KIND[np.frombuffer(text, np.uint8)] == 2)
    while start + SLICE < len(text):
        i = np.searchsorted(ends, start + SLICE)
        end = ends[i - 1] if i and ends[i - 1] > start else ends[i] if i < len(ends) else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def fingerprint_counts(texts: DataFrame, lengths: range, pairs: Frequent | None = None) -> DataFrame:
    """How often each phrase fingerprint occurs in ``texts`` (text, lang): fingerprint, count.

    With ``pairs``, only phrases whose word pairs all pass count.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        for _, _, words in _slices(batches):
            if pairs is not None:
                at = words.phrases(2)
                frequent = np.zeros(len(words.ids), bool)
                frequent[at] = pairs.passes(words.fingerprints(at, 2))
            for length in lengths:
                at = words.phrases(length)
                if pairs is not None:
                    at = at[reduce(np.logical_and, (frequent[at + i] for i in range(length - 1)))]
                prints, counts = np.unique(words.fingerprints(at, length), return_counts=True)
                yield pa.record_batch([prints.view(np.int64), counts], ["fingerprint", "n"])

    found = texts.select("text", "lang").mapInArrow(count, "fingerprint long, n long")
    return found.groupBy("fingerprint").agg(F.sum("n").alias("count"))


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """Phrases of up to ``most_words`` words that occur in ``texts`` (doc_id, text, lang), counted per language.

    Returns lang, phrase (its words, space-joined), words (how many), count, and
    the smallest doc_id it occurs in.  All that occur ``least`` times are there;
    others may be.  Each language also has a row with a null phrase that counts
    all its words.
    """
    often = F.col("count") >= least
    short = kept(fingerprint_counts(texts, range(1, 3)).where(often).select("fingerprint"), "frequent_pairs")
    pairs = Frequent.of(short)
    longer = fingerprint_counts(texts, range(3, most_words + 1), pairs).where(often).select("fingerprint")
    shared = texts.sparkSession.sparkContext.broadcast(Frequent.of(kept(short.union(longer), "frequent_phrases")))

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, words in _slices(batches):
            names = batch.column("lang").take(pa.array(rows))
            ids = batch.column("doc_id").take(pa.array(rows))
            of_text = np.bincount(words.text, minlength=len(rows))
            yield _rows(names, pa.nulls(len(rows), pa.string()), 0, of_text, ids)
            for length in range(1, most_words + 1):
                at = words.phrases(length)
                prints = words.fingerprints(at, length)
                passed = shared.value.passes(prints)
                for first, counts in same_phrases(words.ids, at[passed], prints[passed], length):
                    phrases = [b" ".join([words.known[i] for i in words.ids[a : a + length]]).decode() for a in first]
                    where = pa.array(words.text[first])
                    yield _rows(names.take(where), pa.array(phrases, pa.string()), length, counts, ids.take(where))

    found = texts.select("doc_id", "text", "lang").mapInArrow(
        write_out, "lang string, phrase string, words int, n long, doc_id long"
    )
    named = found.withColumn("lang", F.coalesce("lang", F.lit(NO_LANGUAGE)))
    return named.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("count"), F.min("doc_id").alias("doc_id"))


def _rows(lang: pa.Array, phrase: pa.Array, words: int, n: np.ndarray, doc_id: pa.Array) -> pa.RecordBatch:
    columns = {"lang": lang, "phrase": phrase, "words": pa.array(np.full(len(n), words, np.int32)), "n": pa.array(n, pa.int64()), "doc_id": doc_id}
    return pa.record_batch(columns)


def same_phrases(
    ids: np.ndarray, at: np.ndarray, prints: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One place of each different phrase among those that start ``at``, and how many are the same.

    Phrases with one fingerprint are compared with the first of them, word by
    word; those that differ from it are grouped again.
    """
    while len(at):
        _, first, group = np.unique(prints, return_index=True, return_inverse=True)
        same = reduce(np.logical_and, (ids[at + i] == ids[at[first] + i][group] for i in range(length)))
        yield at[first], np.bincount(group[same], minlength=len(first))
        at, prints = at[~same], prints[~same]


def collocations(counts: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` highest-scoring phrases of each language in ``counts``, as ``phrase_counts`` returns them.

    A phrase of ``a`` occurrences is cut in two after each of its words.  With
    ``l`` and ``r`` occurrences of the parts and ``n`` words in the language, the
    cut scores 1000 * a * n / (l * r), rounded down.  The lowest score counts, of
    equal ones that with the shortest first part.  Phrases that only occur within one
    longer phrase are left out.
    """
    total = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    frequent = counts.where(F.col("phrase").isNotNull() & (F.col("count") >= least))
    phrases = frequent.where("words > 1").withColumn("part", F.split("phrase", " ", -1))
    # What holds a phrase and occurs as often holds one that is a word longer and occurs as often.
    shorter = F.explode(F.array(*[F.array_join(F.slice("part", s, F.col("words") - 1), " ") for s in (1, 2)]))
    within = phrases.where("words > 2").select("lang", shorter.alias("phrase"), F.col("count").alias("longer"))
    covered = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < count")

    def joined(first: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice("part", first, size), " ")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "doc_id", F.col("count").alias("a"), "k",
        joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
    )
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    whole = "cast({} as decimal(19, 0))"
    score = F.expr(f"(1000 * {whole.format('a')} * {whole.format('n')}) div ({whole.format('l')} * {whole.format('r')})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n", "doc_id")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "doc_id")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents, each with a document to find it in.

    Null texts hold no words, and a null language is called ``und``.
    """
    counts = phrase_counts(documents(spark, data_dir))
    return collocations(kept(counts.where((F.col("count") >= LEAST_COUNT) | F.col("phrase").isNull()), "phrase_counts"))

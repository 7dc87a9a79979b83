"""Removal of long passages that repeat, found by short runs of words that anchor them.

Each window of words is anchored by the run in it with the smallest hash, so equal
windows have equal anchors wherever they stand.  Spark joins bring the places of
an anchor together, and all windows around it are compared at once.  Where
passages part, because a copy begins, ends or was edited, the places in the
source documents are looked up and compared window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.anchors import joined
from feedyard.llm.repeats import Reading, covered, without_repeats
from feedyard.llm.text import documents

#: Words of the shortest passage that counts as repeated.
WINDOW = 35


def word_codes(text: bytes) -> np.ndarray:
    return np.array([*map(xxhash.xxh64_intdigest, text.split())], np.uint64)


def edge_names(words: np.ndarray) -> np.ndarray:
    """Names of all runs of eight words, from those of two and four."""
    return joined(joined(joined(words, 1), 2), 4)


def cut_words(text: bytes, places: list[tuple[int, int]]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[start:end]) for start, end in places]


def count_words(cut: bytes) -> int:
    return cut.count(b" ") + 1


READING = Reading(WINDOW, 8, word_codes, edge_names, cut_words, count_words, b" ")
REST = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _rest(text: bytes, repeated: np.ndarray | None) -> dict:
    words = text.split()
    gone = covered(repeated, WINDOW, len(words))
    left = [words[i] for i in np.flatnonzero(~gone)] if repeated is not None else words
    return {"n_words": len(words), "n_removed": int(gone.sum()), "text": b" ".join(left).decode()}


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(_row, _rest): rows of ``docs`` (doc_id, text) and their text without passages found elsewhere too.

    Every word goes that lies in 35 consecutive words which also start at
    another place, in the same text or another; all copies go, the first
    included.  ``_rest`` has n_words, n_removed and text, words joined by one
    space.  Null counts as empty.
    """
    return without_repeats(docs, READING, _rest, REST)


def corpus_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the rest."""
    found = without_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "_row.doc_id", "_rest.n_words", "_rest.n_removed", F.sha2(F.col("_rest.text"), 256).alias("kept_sha256")
    )

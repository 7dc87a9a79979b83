"""Removal of long byte strings that repeat, after the difference-cover construction of suffix arrays.

That construction names triples of symbols, then triples of names, and so on; it
sorts a sample of the suffixes by their names, and places the rest by the
nearest sampled suffix after them.  The sample must hold, for any two suffixes,
places equally far into both.  Here the sample is chosen by content (the
smallest name in reach), which for equal strings holds at far fewer places than
a pattern of positions does.  Sampled names that stand beside an equal one are
followed up, and the other suffixes near them are compared as far as the length
sought.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.anchors import joined, mixed
from feedyard.llm.repeats import Reading, covered, without_repeats
from feedyard.llm.text import documents

#: Bytes of the shortest string that counts as repeated.
WINDOW = 200
#: Bytes of a sampled name: triples of triples of triples, and two of those.
NAMED = 54

_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) << np.uint64(17))


def byte_codes(text: bytes) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(text, np.uint8)]


def suffix_names(symbols: np.ndarray) -> np.ndarray:
    """Names of the first bytes of every suffix."""
    names = symbols
    for step in (1, 3, 9):
        names = joined(names, step, 2 * step)
    return joined(names, 27)


def cut_bytes(text: bytes, places: list[tuple[int, int]]) -> list[bytes]:
    return [text[start:end] for start, end in places]


READING = Reading(WINDOW, NAMED, byte_codes, suffix_names, cut_bytes, len, b"", cells=(8, 1))
REST = pa.struct(
    [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("bytes", pa.binary())]
)


def _rest(text: bytes, repeated: np.ndarray | None) -> dict:
    gone = covered(repeated, WINDOW, len(text))
    left = np.frombuffer(text, np.uint8)[~gone].tobytes() if repeated is not None else text
    starts = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
    return {"n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": int(starts), "bytes": left}


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """(_row, _rest): rows of ``docs`` (doc_id, text) and what is left of their UTF-8 bytes.

    Every byte goes that lies in a string of 200 bytes which also starts at
    another place, in the same text or another; all copies go, the first
    included.  ``_rest`` has n_bytes, n_removed, n_spans (removed runs) and
    bytes.  Cuts can fall within a character.  Null counts as empty.
    """
    return without_repeats(docs, READING, _rest, REST)


def corpus_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in repeated strings, and a digest of the rest."""
    found = without_repeated_strings(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "_row.doc_id",
        "_rest.n_bytes",
        "_rest.n_removed",
        "_rest.n_spans",
        F.sha2(F.col("_rest.bytes"), 256).alias("kept_sha256"),
    )

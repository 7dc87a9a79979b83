"""Stretches of a fixed length that occur more than once in a corpus.

Comparing every window of every text would send the corpus through a shuffle
many times over.  Instead a text is cut into blocks, each the windows that share
an anchor (see :mod:`feedyard.llm.anchors`).  Equal windows have equal anchors,
so a block whose anchor occurs once holds no repeat, and a block that occurs
twice is repeated whole.  Only blocks that share an anchor but differ elsewhere,
where a repeat begins, ends or was edited, are looked into: in cells of some
windows, then window by window.  Nothing is left out at any size, and no step
gathers the places of a stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedyard.llm.anchors import anchors, mixed
from feedyard.llm.text import kept

_BASE = 0xD6E8FEB86659FD93
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of a base and of its inverse, modulo 2 to the 64."""
    if len(_POWERS[0]) < n:
        n = 1 << n.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            _POWERS[i] = np.cumprod(powers)
    return _POWERS


class Stretches:
    """Codes of any stretches of a sequence of symbols, equal for equal stretches."""

    def __init__(self, symbols: np.ndarray):
        base, self.inverse = _powers(len(symbols) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * base[: len(symbols)])])

    def codes(self, start: np.ndarray, end: np.ndarray, *also: np.ndarray) -> np.ndarray:
        """Codes of the stretches from ``start`` to ``end``, told apart by the numbers ``also``."""
        codes = (self.sums[end] - self.sums[start]) * self.inverse[start]
        for number in (end - start, *also):
            codes = mixed(codes + number.astype(np.uint64))
        return codes


@dataclass(frozen=True)
class Reading:
    """How a text is read.

    window: symbols of the stretches sought.  run: symbols whose name can be an
    anchor.  symbols: random-looking codes of a text's symbols.  names: of all
    runs in them.  cut: the symbols from one place to another as bytes, which
    ``symbols`` reads again.  size: how many symbols such bytes have.  between:
    what joins them.  cells: windows judged together, in turn.
    """

    window: int
    run: int
    symbols: Callable[[bytes], np.ndarray]
    names: Callable[[np.ndarray], np.ndarray]
    cut: Callable[[bytes, Sequence[tuple[int, int]]], list[bytes]]
    size: Callable[[bytes], int]
    between: bytes
    cells: tuple[int, ...] = (1,)


# A block or cell is packed into one number: the first start of its windows, how
# far its anchor lies after that, and how many more windows follow the first.
def _packed(first: np.ndarray, anchor: np.ndarray, last: np.ndarray) -> np.ndarray:
    return first << 32 | (anchor - first) << 16 | (last - first)


def _unpacked(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = packed >> 32
    return first, first + (packed >> 16 & 0xFFFF), first + (packed & 0xFFFF)


def _lists(counts: Sequence[int], values: dict[str, np.ndarray]) -> pa.Array:
    """An Arrow array of lists of structs with the fields ``values``, each list as long as ``counts`` says."""
    columns = [pa.array(value.astype(np.uint64).view(np.int64)) for value in values.values()]
    structs = pa.StructArray.from_arrays(columns, names=list(values))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), structs)


_PART_TYPE = "array<struct<core:bigint,whole:bigint,at:bigint>>"


def text_blocks(text: bytes, reading: Reading) -> dict[str, np.ndarray]:
    """Blocks of a text: its anchor's name as core, and the code of all its windows reach."""
    symbols = reading.symbols(text)
    names = reading.names(symbols)
    place, first, last = anchors(names, reading.window - reading.run + 1)
    whole = Stretches(symbols).codes(first, last + reading.window, place - first)
    return {"core": names[place], "whole": whole, "at": _packed(first, place, last)}


class Surroundings(NamedTuple):
    """Blocks or cells with the stretch of text around each.

    keys: of their texts.  starts: where each stretch starts in its text.
    stretches: what ``Reading.cut`` made of them.  packed: the blocks or cells.
    """

    keys: np.ndarray
    starts: np.ndarray
    packed: np.ndarray
    stretches: Sequence[bytes]


def cells(around: Surroundings, width: int, reading: Reading) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The cells of ``width`` windows that make up blocks or cells, and how many each has.

    Cells are counted from the anchor, so that equal windows are in equal cells.
    A cell's core is what all its windows share, its whole what any of them
    reaches; a cell that the text's ends cut off has a whole of its own.
    """
    # All stretches are read as one; ``moved`` leads from places in a text to places there.
    sizes = np.array([reading.size(stretch) for stretch in around.stretches], np.int64)
    ends = np.cumsum(sizes)
    moved = ends - sizes - around.starts
    first, anchor, last = _unpacked(around.packed)
    low, high = (anchor - last) // width, (anchor - first) // width
    counts = high - low + 1
    of = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + low[of]
    final = anchor[of] - number * width
    begin = final - width + 1
    at = _packed(np.maximum(begin, first[of]), anchor[of], np.minimum(final, last[of]))
    begin, final = begin + moved[of], final + moved[of]
    lowest, highest = (ends - sizes)[of], ends[of]
    inside = (begin >= lowest) & (final + reading.window <= highest)
    stretches = Stretches(reading.symbols(reading.between.join(around.stretches)))
    core = stretches.codes(final, begin + reading.window, number)
    reach = stretches.codes(np.maximum(begin, lowest), np.minimum(final + reading.window, highest), number)
    own = mixed(mixed(core + at.astype(np.uint64)) + around.keys.view(np.uint64)[of])
    return counts, {"core": core, "whole": np.where(inside, reach, own), "at": at}


def _judged(parts: DataFrame, twice: Column) -> DataFrame:
    """(key, at, repeated, look) for the ``parts`` (key, core, whole, at) that hold or may hold a repeat.

    ``twice`` tells from a group of parts whether it lies in two places.  A part
    whose whole does is repeated.  Of each whole one part is to be looked into,
    if others share its core.

    What parts are joined with is written first: Spark can then split a core or
    whole that very many parts have over several tasks.
    """
    parts = kept(parts, "parts")
    shared = parts.groupBy("core").agg(twice.alias("_twice")).where("_twice").select("core")
    shared = kept(shared, "shared_cores")
    again = kept(parts.join(shared, "core"), "shared_parts")
    place = F.xxhash64("key", "at")
    wholes = again.groupBy("core", "whole").agg(twice.alias("repeated"), F.min(place).alias("_one"))
    ways = wholes.groupBy("core").agg(F.count("*").alias("_ways"))
    wholes = kept(wholes.join(ways.where("_ways > 1"), "core", "left"), "shared_wholes")
    judged = again.join(wholes, ["core", "whole"])
    look = (F.col("_ways") > 1) & (F.col("_one") == place)
    return kept(
        judged.select("key", "at", "repeated", F.coalesce(look, F.lit(False)).alias("look")).where("repeated or look"),
        "judged_parts",
    )


def repeated_windows(texts: DataFrame, reading: Reading) -> DataFrame:
    """(key, at): runs of windows in ``texts`` (key: bigint, text: binary) that also start elsewhere.

    ``at`` packs the first start of a run and how many follow.  Rows with an
    equal key must have an equal text; each counts as a text of its own.
    """

    @F.arrow_udf(_PART_TYPE)
    def blocks(column: pa.Array) -> pa.Array:
        found = [text_blocks(text.as_py() or b"", reading) for text in column]
        values = {name: np.concatenate([entry[name] for entry in found] or [[]]) for name in ("core", "whole", "at")}
        return _lists([len(entry["at"]) for entry in found], values)

    parts = texts.select("key", F.explode(blocks("text")).alias("_p")).select("key", "_p.*")
    judged = _judged(parts, F.count("*") > 1)
    found = judged.where("repeated").select("key", "at")

    margin = max(reading.cells) - 1

    @F.arrow_udf("array<struct<start:bigint,at:bigint,context:binary>>")
    def contexts(column: pa.Array, packed: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(column, packed):
            places = at.values.to_numpy()
            first, _, last = _unpacked(places)
            begin = np.maximum(first - margin, 0)
            cuts = reading.cut(text.as_py(), list(zip(begin.tolist(), (last + reading.window + margin).tolist())))
            out.append([{"start": s, "at": a, "context": c} for s, a, c in zip(begin.tolist(), places.tolist(), cuts)])
        kind = pa.struct([("start", pa.int64()), ("at", pa.int64()), ("context", pa.binary())])
        return pa.array(out, pa.list_(kind))

    looked = judged.where("look").groupBy("key").agg(F.collect_set("at").alias("places"))
    around = texts.join(looked, "key").select("key", F.explode(contexts("text", "places")).alias("_c"))
    around = kept(around.select("key", "_c.*"), "block_surroundings")
    for width in reading.cells:
        judged = _judged(_cells(around, width, reading), F.min(F.xxhash64("key", "at")) < F.max(F.xxhash64("key", "at")))
        found = found.union(judged.where("repeated").select("key", "at"))
        if width > 1:
            # A cell's surroundings are its block's, which has the same anchor.
            inner = judged.where("look").select("key", "at", _anchor("at").alias("_anchor"))
            outer = around.select("key", "start", "context", _anchor("at").alias("_anchor"))
            around = outer.join(inner, ["key", "_anchor"]).select("key", "start", "at", "context")
    return found


def _anchor(packed: str) -> Column:
    return F.shiftright(packed, 32) + F.shiftright(packed, 16).bitwiseAND(0xFFFF)


def _cells(around: DataFrame, width: int, reading: Reading) -> DataFrame:
    @F.arrow_udf(_PART_TYPE)
    def parts(keys: pa.Array, starts: pa.Array, at: pa.Array, context: pa.Array) -> pa.Array:
        numbers = (column.to_numpy() for column in (keys, starts, at))
        return _lists(*cells(Surroundings(*numbers, context.to_pylist()), width, reading))

    found = parts("key", "start", "at", "context")
    return around.select("key", F.explode(found).alias("_p")).select("key", "_p.*")


def covered(packed: np.ndarray | None, window: int, size: int) -> np.ndarray:
    """Which of a text's ``size`` symbols lie in one of the runs of windows."""
    edges = np.zeros(size + 1, np.int64)
    if packed is not None and len(packed):
        first, _, last = _unpacked(packed)
        np.add.at(edges, first, 1)
        np.add.at(edges, last + window, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(
    docs: DataFrame, reading: Reading, remove: Callable[[bytes, np.ndarray | None], dict], kind: pa.StructType
) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a struct ``_rest`` of type ``kind`` for what is left of each text.

    ``remove`` makes it of a text and its repeated runs of windows.
    """
    whole = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), whole.alias("text"), F.struct("*").alias("_row"))
    found = repeated_windows(rows.select("key", "text"), reading)
    places = found.groupBy("key").agg(F.collect_set("at").alias("places"))

    @F.arrow_udf(from_arrow_type(kind))
    def rest(texts: pa.Array, packed: pa.Array) -> pa.Array:
        pairs = ((text.as_py(), at.values.to_numpy() if at.is_valid else None) for text, at in zip(texts, packed))
        return pa.array([remove(text, at) for text, at in pairs], kind)

    return rows.join(places, "key", "left").select("_row", rest("text", "places").alias("_rest"))

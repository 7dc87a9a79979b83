"""Byte-level BPE encoding by prefix tables, and decoding.

Every prefix of a byte string has exactly one token that can end its BPE
encoding.  ``PrefixTable`` stores that last token for each prefix, so an
encoding is read off backwards, more bytes are appended without touching what
is there, and an edit recomputes only what follows it.

A sequence of tokens is the BPE encoding of its bytes exactly when each two
neighbours are the encoding of theirs.  So a token can follow a prefix if it
fits the prefix's last token, which is looked up once per pair.
"""

from __future__ import annotations

import base64
import functools
import gc
import itertools
import math
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import documents

#: How the rank files' vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: White space other than spaces and line breaks, and those that do not stand alone.
OTHER_SPACE = re.compile(r"[^\S \n]")
SPACE_RUNS = ("  ", "\n\n", " \n", "\n ")
#: Parts of text whose ids a task remembers.
REMEMBERED = 500_000
#: Pairs of tokens of which a task remembers whether they fit.
REMEMBERED_PAIRS = 1_000_000
#: Characters of text whose new parts are encoded together.
TOGETHER = 4_000_000
ID = np.dtype("<u4")


class Vocabulary:
    """Tokens and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {token: len(text) for token, text in self.tokens.items()}
        #: The token that each ending of a token is, or -1 if it is none itself.
        self.endings = {token[i:]: -1 for token in ranks for i in range(len(token))} | ranks
        #: For each token, which tokens are known to fit after it or not.
        self.known_after: list[dict[int, bool]] = [{} for _ in range(max(self.tokens) + 1)]
        self.known_pairs = 0
        self._edges: dict[tuple[int, int], list[tuple[bytes, int, float]]] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """From the text of a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """``data``, a token or little more, merged lowest rank first down to ``parts_left`` parts."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == math.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        if self.known_pairs >= REMEMBERED_PAIRS:
            for known in self.known_after:
                known.clear()
            self.known_pairs = 0
        self.known_pairs += 1
        fits = self.known_after[left][right] = not self._merge_across(left, right)
        return fits

    def _merge_across(self, left: int, right: int) -> bool:
        """Whether merging by rank would join the end of ``left`` with the start of ``right``.

        While a token is built, its edge is one part after another.  Two edge
        parts merge if they stand side by side at some rank and their own merge
        comes before those that build the tokens on; of equal ranks, the merge
        further left comes first.
        """
        for a, made_a, gone_a in self._edge(left, -1):
            for b, made_b, gone_b in self._edge(right, 0):
                if made_a <= gone_b and made_b < gone_a:
                    rank = self.ranks.get(a + b, math.inf)
                    if rank < gone_a and rank <= gone_b and rank < math.inf:
                        return True
        return False

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, float]]:
        """Parts at one side of a token as it is built: bytes, rank made at, rank merged away at."""
        key = (token, side)
        if key not in self._edges:
            part, gone, edge = self.tokens[token], math.inf, []
            while len(part) > 1:
                made = self.ranks[part]
                edge.append((part, made, gone))
                part, gone = self.merged(part, 2)[side], made
            self._edges[key] = [*edge, (part, -1, gone)]
        return self._edges[key]


class PrefixTable:
    """The encoding of one unsplit byte string that can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the prefixes that are there keep their tokens."""
        data = self.data = self.data + more
        last, vocabulary = self.last, self.vocabulary
        token_of, known_after, sizes = vocabulary.endings.get, vocabulary.known_after, vocabulary.sizes
        for end in range(len(last) + 1, len(data) + 1):
            # Mostly the last token grows by the new byte.
            start = end - 1 - sizes[last[-1]] if last else 0
            token = token_of(data[start:end], -1)
            if token >= 0 and (not start or known_after[last[start - 1]].get(token)):
                last.append(token)
                continue
            start = end - 1
            while (token := token_of(data[start:end])) is not None:
                if token >= 0:
                    if not start:
                        break
                    left = last[start - 1]
                    fits = known_after[left].get(token)
                    if vocabulary.fits(left, token) if fits is None else fits:
                        break
                start -= 1
            else:
                raise ValueError(f"the vocabulary has no encoding that ends at byte {end}")
            last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``; prefixes up to ``start`` stay."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(new + rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.last)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes whole texts into packed ids, each different piece of text once while it is remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT)
        self.packed = {token: np.array([token], ID).tobytes() for token in vocabulary.tokens}
        self.table = PrefixTable(vocabulary)
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        some, size = [], 0
        for text in texts:
            some.append(self._parts(text))
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_parts(some)
                some, size = [], 0
        yield from self._encode_parts(some)

    def encode(self, text: str) -> bytes:
        return next(self._encode_parts([self._parts(text)]))

    def _parts(self, text: str) -> list[str]:
        """``text`` in parts between which the split pattern divides it.

        A lone space always starts a piece and a lone line break is one, so text
        without other white space needs no pattern to be cut there.
        """
        alone = not any(run in text for run in SPACE_RUNS) and not text.endswith((" ", "\n"))
        if "\0" in text or not alone or OTHER_SPACE.search(text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _encode_parts(self, texts: list[list[str]]) -> Iterator[bytes]:
        known = self.known
        new = set().union(*texts).difference(known)
        if len(known) + len(new) > REMEMBERED:
            # The first half was remembered first; common parts soon come back.
            for part in [*itertools.islice(known, len(known) // 2)]:
                del known[part]
            new = set().union(*texts).difference(known)
        # In order, most parts share their first bytes with the one before, which the table keeps.
        for part in sorted(new):
            pieces = [part] if part[1:].isalpha() and (part[0] == " " or part[0].isalpha()) else self.split.findall(part)
            known[part] = b"".join([self.piece(piece) for piece in pieces])
        for parts in texts:
            yield b"".join(map(known.__getitem__, parts))

    def piece(self, piece: str) -> bytes:
        """Ids of text that the split pattern does not divide."""
        if (ids := self.known.get(piece)) is not None:
            return ids
        data, table, same = piece.encode(), self.table, 0
        for old, new in zip(table.data, data):
            if old != new:
                break
            same += 1
        table.replace(same, len(table.data), data[same:])
        return b"".join([self.packed[token] for token in table.ids()])

    def decode(self, ids: bytes) -> bytes:
        tokens = self.vocabulary.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, ID).tolist()])


class EncodedText:
    """A text with the ids of its pieces; an edit encodes only the pieces around it."""

    def __init__(self, encoder: Encoder, text: str):
        self.encoder, self.text = encoder, text
        self.starts, self.pieces = [], []
        for start, ids in self._from(text, 0):
            self.starts.append(start)
            self.pieces.append(ids)

    def _from(self, text: str, at: int) -> Iterator[tuple[int, bytes]]:
        return ((m.start(), self.encoder.piece(m[0])) for m in self.encoder.split.finditer(text, at))

    def ids(self) -> bytes:
        return b"".join(self.pieces)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of characters ``start`` to ``end``."""
        text = self.text[:start] + new + self.text[end:]
        # A piece depends on two characters after it at most, white space on its whole run.
        first = max(0, bisect_left(self.starts, start - 1) - 2)
        moved, edited = len(new) - (end - start), start + len(new)
        starts, pieces = self.starts[:first], self.pieces[:first]
        old = dict(zip(self.starts[first:], range(first, len(self.starts))))
        for at, ids in self._from(text, self.starts[first] if self.starts else 0):
            same = old.get(at - moved) if at > edited else None
            if same is not None:
                starts += [s + moved for s in self.starts[same:]]
                pieces += self.pieces[same:]
                break
            starts.append(at)
            pieces.append(ids)
        self.text, self.starts, self.pieces = text, starts, pieces

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)


@functools.lru_cache(maxsize=2)
def _encoder(lines: bytes) -> Encoder:
    encoder = Encoder(Vocabulary.parse(lines))
    # The tables stay for good, so the garbage collector need not go through them again and again.
    gc.freeze()
    return encoder


def with_token_ids(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the BPE ids of ``text`` as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Other columns stay, but for one already
    called ``ids``, which is replaced.  The driver reads the rank file, about a
    megabyte, so executors need no copy of it.
    """
    lines = _read_ranks(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(lines.value)
        return pa.array(encoder.encode_all(t.as_py() or "" for t in texts), pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def with_decoded_bytes(
    encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """``encoded`` with the bytes that the packed ``ids`` stand for; null ids give no bytes."""
    lines = _read_ranks(encoded.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        encoder = _encoder(lines.value)
        return pa.array((encoder.decode(p.as_py() or b"") for p in packed), pa.binary())

    return encoded.withColumn(decoded, decode(F.col(ids)))


def _read_ranks(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_count(ids: str = "ids"):
    return F.expr(f"cast(octet_length(`{ids}`) div {ID.itemsize} as bigint)")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token counts and digests of ids and of decoded bytes."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    both = with_decoded_bytes(with_token_ids(texts, default_ranks()), default_ranks())
    return both.select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents with their token ids, and whether the ids decode to the text."""
    both = with_decoded_bytes(with_token_ids(docs, default_ranks()), default_ranks())
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.withColumn("n_tokens", token_count()).withColumn("round_trip", whole).drop("decoded")

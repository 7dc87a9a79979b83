"""Personal data: patterns find it, and the corpus tells which other words give it away.

Addresses, cards and phone numbers are found by their form.  Each value so
found is an entity to protect.  A word discloses an entity as far as seeing the
word tells of the entity: their pointwise mutual information over all
different texts, as a share of the entity's own information.  In documents that hold
the entity, words above a first threshold are generalised, above a second
removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import documents, kept

#: Texts that each word is taken to stand in besides those seen, which hold an entity as often as any text does.
PRIOR_TEXTS = 0.5
#: Shares of the entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.9, 0.98
#: Characters on each side of an entity within which a word stands near it.
NEAR = 40
TERM = r"\p{L}+"


@dataclass(frozen=True)
class Kind:
    """A form of personal data: where it stands, and which matches are valid.

    Patterns start at the first character of a run that can hold a match, and
    their repeats give nothing back, so that texts of any length take linear time.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    hint: str = ""


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind(
        "email",
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        ".",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value)),
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(8, 15), "+"),
)


def _running_total(lengths: Column) -> Column:
    """Sum up to each entry, by adding entries 1, 2, 4... places before."""
    steps = F.array(*[F.lit(1 << power) for power in range(28)])

    def add(sums: Column, step: Column) -> Column:
        moved = F.concat(F.array_repeat(F.lit(0), step), F.slice(sums, 1, F.size(sums) - step))
        return F.when(F.size(sums) > step, F.zip_with(sums, moved, lambda a, b: a + b)).otherwise(sums)

    return F.aggregate(steps, lengths, add)


def _spans(text: Column, found: Column, pattern: Column, kind: str) -> Column:
    """Spans of the matches ``found`` in ``text``, in code points from 0, the end exclusive.

    What lies between matches comes from splitting the text at the same pattern.
    """
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    ends = _running_total(F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value)))
    return F.zip_with(
        ends,
        found,
        lambda end, value: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
        ),
    )


_NO_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def with_base_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(_row, _text, _base): each row of ``docs`` whole, its text, and the spans of personal data by form.

    Matches of a kind don't overlap; invalid ones are dropped.  Null counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.struct("*").alias("_row"),
        whole.alias("_text"),
        *[
            F.when(whole.contains(kind.hint), F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0))).alias(f"_{kind.name}")
            for kind in KINDS
        ],
    )
    return found.select("_row", "_text", F.concat(*map(_valid_spans, KINDS)).alias("_base"))


def _valid_spans(kind: Kind) -> Column:
    found = F.col(f"_{kind.name}")
    spans = _spans(F.col("_text"), found, F.lit(kind.pattern), kind.name)
    valid = F.filter(spans, lambda span: kind.valid(span["value"]))
    return F.when(F.size(found) > 0, valid).otherwise(F.array().cast(_NO_SPANS))


def _terms(text: Column) -> Column:
    """The different words of ``text``."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _surroundings() -> Column:
    """Each entity of ``_text`` with the whole words that stand within NEAR characters of it."""
    edge = F.lit(" " * NEAR)
    padded = F.concat(edge, F.col("_text"), edge)

    def around(span: Column) -> Column:
        window = F.substring(padded, span["start"] + 1, span["end"] - span["start"] + 2 * NEAR)
        # Words that the window may cut through are left out.
        whole = F.regexp_replace(window, r"^\p{L}+|\p{L}+\z", "")
        return F.struct(span["value"].alias("entity"), _terms(whole).alias("terms"))

    return F.transform("_base", around)


def disclosed_share(together: Column, alone: Column, seen: Column, texts: int) -> Column:
    """Share of an entity's information that a word gives, from numbers of different texts.

    ``together`` hold both, ``alone`` the word, ``seen`` the entity, out of all ``texts``.
    Null for an entity that every text holds, as there is nothing to tell.
    """
    usual = seen / F.lit(float(texts or 1))
    given = (together + PRIOR_TEXTS * usual) / (alone + PRIOR_TEXTS)
    return F.when(usual < 1, 1 - F.log2(given) / F.log2(usual))


def disclosing_terms(based: DataFrame) -> DataFrame:
    """(_code, _doc_id, _terms, _removed): words of each document that reveal an entity in it, and those to remove.

    ``based`` comes from :func:`with_base_spans`.  Words and entities are both
    counted by the different texts that hold them, and as standing together only
    where a word is near the entity: a rare word elsewhere in a long text tells
    nothing about it.  ``_code`` tells apart texts with one doc_id.
    """
    code = F.xxhash64("_text").alias("_code")
    copied = kept(based.groupBy(code).agg(F.count("*").alias("copies")).where("copies > 1"), "copied_texts")
    texts = based.count() - (copied.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    # Each copy counts as its part of one text.
    part = 1 / F.coalesce("copies", F.lit(1))
    weighed = based.select(code, "_text").join(copied, "_code", "left")
    words = weighed.select(part.alias("part"), F.explode(_terms(F.col("_text"))).alias("term"))
    counts = words.groupBy("term").agg(F.round(F.sum("part")).cast("long").alias("alone"))

    holding = kept(
        based.where(F.size("_base") > 0).select(F.col("_row.doc_id").alias("_doc_id"), code, _surroundings().alias("around")),
        "texts_with_entities",
    )
    different = holding.dropDuplicates(["_code"]).select("_code", F.explode("around").alias("_at"))
    near = different.select("_code", "_at.entity", F.explode("_at.terms").alias("term")).distinct()
    # Entities that stand in the same texts are revealed by the same words, and are counted as one.
    held = different.select("_code", "_at.entity").distinct()
    groups = held.groupBy("entity").agg(F.count("*").alias("seen"), F.bit_xor("_code").alias("group"))
    most = disclosed_share(F.least("alone", "seen"), F.col("alone"), F.col("seen"), texts)
    candidates = near.join(groups, "entity").join(counts, "term").where(most >= GENERALISE)
    pairs = kept(candidates.select("_code", "group", "seen", "term", "alone").distinct(), "terms_with_entities")
    together = pairs.groupBy("group", "seen", "term", "alone").agg(F.count("*").alias("together"))
    share = disclosed_share(*map(F.col, ("together", "alone", "seen")), texts)
    found = together.select("group", "seen", "term", share.alias("share")).where(F.col("share") >= GENERALISE)
    told = pairs.join(found, ["group", "seen", "term"]).groupBy("_code").agg(
        F.array_sort(F.collect_set("term")).alias("_terms"),
        F.array_sort(F.collect_set(F.when(F.col("share") >= REMOVE, F.col("term")))).alias("_removed"),
    )
    return holding.where("_doc_id is not null").select("_doc_id", "_code").distinct().join(told, "_code")


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(_row, _text, _base, _added): as :func:`with_base_spans`, with the spans of disclosing words.

    A word is added in documents that hold the entity it reveals, wherever it
    stands there outside the base spans.  Documents are told apart by doc_id;
    those without one get no added spans.
    """
    based = with_base_spans(docs, text)
    told = kept(disclosing_terms(based), "terms_to_hide")
    same = (F.col("_row.doc_id") == F.col("_doc_id")) & (F.xxhash64("_text") == F.col("_code"))
    joined = based.join(told, same, "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    marked = joined.withColumn("_pattern", F.when(F.col("_terms").isNotNull(), pattern))
    matched = marked.withColumn("_found", F.regexp_extract_all("_text", F.col("_pattern"), F.lit(0)))
    spans = _spans(F.col("_text"), F.col("_found"), F.col("_pattern"), "term")

    def apart(span: Column) -> Column:
        return ~F.exists("_base", lambda base: (base["start"] < span["end"]) & (span["start"] < base["end"]))

    added = F.when(F.size("_found") > 0, F.filter(spans, apart)).otherwise(F.array().cast(_NO_SPANS))
    return matched.select("_row", "_text", "_base", added.alias("_added"), "_removed")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("_base", lambda span: span["kind"] == kind)).cast("long")


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = with_spans(documents(spark, data_dir).select("doc_id", "text"))
    counts = [_count(kind.name).alias(f"n_{kind.name}") for kind in KINDS]
    return found.select(
        "_row.doc_id",
        *counts,
        F.sha2(_listed(F.col("_base")), 256).alias("base_sha256"),
        _listed(F.concat("_base", "_added")).alias("spans"),
    )


def sanitised_text() -> Column:
    """``_text`` with each span replaced by its kind in angle brackets, or by nothing for words to remove.

    Of spans that overlap, the first gives the replacement for all.
    """
    spans = F.transform(
        F.concat("_base", "_added"),
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.when(F.coalesce(F.array_contains("_removed", F.lower(span["value"])), F.lit(False)), "")
            .otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
            .alias("instead"),
        ),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        before = F.substring("_text", done["at"] + 1, span["start"] - done["at"])
        parts = F.concat(done["parts"], F.array(before, span["instead"]))
        return F.struct(
            F.greatest(span["end"], done["at"]).alias("at"),
            F.when(span["start"] < done["at"], done["parts"]).otherwise(parts).alias("parts"),
        )

    done = F.aggregate(F.array_sort(spans), nothing, replace)
    return F.concat(F.array_join(done["parts"], ""), F.substring("_text", done["at"] + 1, F.length("_text")))


def sanitised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents with personal data and disclosing words taken out of their text.

    Texts without any stay as they are, null included; ``n_chars`` follows the text.
    """
    found = with_spans(docs)
    text = F.when(F.size("_base") + F.size("_added") > 0, sanitised_text()).otherwise(F.col("_row.text"))
    rows = found.select("_row", text.alias("_text"))
    return rows.select(
        *[
            F.col("_text").alias(name) if name == "text"
            else F.length("_text").cast(kind).alias(name) if name == "n_chars"
            else F.col(f"_row.`{name}`")
            for name, kind in docs.dtypes
        ]
    )

"""Read the landed JSON-lines message feed.

Each row of the feed table is one line of a landed ``.jsonl`` file.  A line is
a SCHEMA message (``{type, stream, schema, key_properties}``), a RECORD
message (``{type, stream, record[, time_extracted]}``), a STATE message, or
junk.  ``parse_lines`` parses every line once into a Variant and derives the
message fields; every feed job starts from it.  Parsing is a narrow,
per-row projection: no shuffle, and the scan reads only the columns a job uses.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import json_values as jv
from feedyard.operators import contract as ct

MSG = "_msg"
REC = "_rec"


def once(expr, name: str):
    """Evaluate ``expr`` once per row as a one-element generator.

    A later filter cannot be pushed below a generator, so the optimizer never
    copies the expression into each predicate that uses it: the line is
    parsed once, not once per contract rule (about ten times faster on the
    feed's validity filters).
    """
    return F.inline(F.array(F.struct(expr.alias(name))))


def settled(df: DataFrame, **columns) -> DataFrame:
    """Add ``columns``, evaluated together in one projection that no later filter repeats.

    Parts that they share are computed once, which a generator alone does not do.
    """
    held = df.withColumns({f"_settled_{name}": column for name, column in columns.items()})
    return held.select(*df.columns, F.inline(F.array(F.struct(*[F.col(f"_settled_{n}").alias(n) for n in columns]))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed message and its parts to each line.

    Adds ``_msg`` (variant; NULL when the line is not JSON), ``is_object``,
    ``msg_type`` and ``stream`` (JSON strings, else NULL) and ``_rec`` (the
    ``record`` value when it is an object, else NULL).  The parts are read from
    the parsed line in place; ``_msg``, a copy of it, is made only where it is used.
    """
    sealed = lines.select(*lines.columns, once(jv.sealed("line"), "_sealed"))
    whole = jv.is_whole("_sealed", "line")

    def part(path: str):
        return F.when(whole, F.variant_get("_sealed", f"$[0]{path}", "variant"))

    parts = settled(
        sealed,
        is_object=F.coalesce(whole & F.try_variant_get("_sealed", "$[0]", "struct<>").isNotNull(), F.lit(False)),
        msg_type=jv.as_string(part(".type")),
        stream=jv.as_string(part(".stream")),
        **{REC: F.when(jv.is_object(part(".record")), part(".record"))},
    )
    return parts.select(*lines.columns, part("").alias(MSG), "is_object", "msg_type", "stream", REC)


# Text, between line breaks, that a JSON value other than a string can have.
_OTHER_VALUE = r"\n(?:-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\n|true\n|false\n|[\[\x7B])"


def _count(char: str) -> Column:
    """How often a character of one byte stands in ``line``."""
    return F.octet_length("line") - F.octet_length(F.replace("line", F.lit(char)))


def is_usual_record(text: Column, contract: ct.Contract) -> Column:
    """Whether ``line`` is surely a record message with all declared properties, each of its type, and no other key.

    ``text`` holds the line's values as text, which alone does not tell "5" from 5, nor
    that a key is repeated.  Both would change how many strings a line holds, and with
    no quote inside a string those can be counted.  False only means that it takes a closer look.
    """
    record, time = text["record"], text["time_extracted"]
    types = {p: spec["type"] for p, spec in contract.schema["properties"].items()}
    strings = [record[p] for p, t in types.items() if t == "string"]
    # Keys and string values of the message: type, stream, record, its properties, and mostly a time.
    expected = 2 * (5 + len(types) + len(strings))
    values = [part for value in [*strings, F.coalesce(time, F.lit(""))] for part in (F.lit("\n"), value)]
    numbers = [record[p].try_cast(contract.spark_type(p)) for p, t in types.items() if t != "string"]
    # All quotes belong to the message, so nothing follows it if it ends right after one; else two objects must end.
    line_end = F.col("line").endswith("\x7d")
    ends = F.when(F.col("line").endswith('"\x7d'), True).otherwise(line_end & (_count("\x7d") == 2))
    tests = [
        text["type"] == F.lit("RECORD"),
        text["stream"] == F.lit(contract.stream),
        _count('"') == F.when(time.isNull(), expected).otherwise(expected + 4),
        ~F.col("line").contains('\\"'),
        F.col("line").startswith("\x7b") & ends,
        ~F.concat(*values, F.lit("\n")).rlike(_OTHER_VALUE),
        *[number.isNotNull() for number in numbers],
    ]
    return F.coalesce(reduce(and_, tests), F.lit(False))


def typed_lines(lines: DataFrame, contract: ct.Contract, keep: tuple[str, ...] = (), check: bool = True) -> DataFrame:
    """Columns ``keep`` of each line and what it says as a record of the contract's stream.

    Adds ``is_object``, ``is_record`` (whether it is such a record), the typed
    properties and, with ``check``, the sorted ``violations``.  A line is parsed once for
    its texts and, unless these show that it is a usual record, once more for its JSON
    types.  Values and checks are made in two steps: Spark compiles each step to one
    method, and Java leaves long methods uncompiled.
    """
    parts = "type: {0}, stream: {0}, record: {1}"
    texts = F.from_json(
        "line",
        f"struct<{parts.format('string', ct.struct_of(contract, 'string'))}, time_extracted: string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    variants = f"struct<{parts.format('variant', ct.struct_of(contract, 'variant'))}>"
    text, type_, usual = F.col("_texts"), F.col("_types"), F.col("_usual")
    read = lines.select(*dict.fromkeys([*keep, "line"]), texts.alias("_texts"))
    told = read.withColumn("_usual", is_usual_record(text, contract))
    parsed = told.withColumn("_sealed", F.when(~usual, jv.sealed("line")))
    types = F.when(jv.is_whole("_sealed", "line"), F.try_variant_get("_sealed", "$[0]", variants))
    held = settled(parsed, _types=types).select(*keep, "_texts", "_usual", "_types")
    usual_kinds = [F.lit(ct.USUAL_KINDS[spec["type"]]).alias(p) for p, spec in contract.schema["properties"].items()]
    kinds = [jv.json_type(type_["record"][p]).alias(p) for p in contract.properties]
    held = settled(held, _kinds=F.when(usual, F.struct(*usual_kinds)).otherwise(F.struct(*kinds)))
    is_record = (
        (jv.as_string(type_["type"], text["type"]) == F.lit("RECORD"))
        & (jv.as_string(type_["stream"], text["stream"]) == F.lit(contract.stream))
        & type_["record"].isNotNull()
    )
    record = ct.Parts(type_["record"], text["record"], F.col("_kinds"))
    columns = {
        "is_object": usual | type_.isNotNull(),
        "is_record": F.when(usual, True).otherwise(F.coalesce(is_record, F.lit(False))),
    }
    columns |= {p: ct.typed_value(contract, record, p) for p in contract.properties}
    rows = settled(held, **columns)
    if check:
        rows = settled(rows, violations=ct.violations(contract, record))
    return rows.drop("_texts", "_usual", "_types", "_kinds")


def is_record_of(stream: str):
    """True for RECORD messages of ``stream`` whose ``record`` is an object."""
    return (F.col("msg_type") == F.lit("RECORD")) & (F.col("stream") == F.lit(stream)) & F.col(REC).isNotNull()


def records(lines: DataFrame, stream: str = "products") -> DataFrame:
    """Lines that are RECORD messages of ``stream`` with an object under ``record``."""
    return parse_lines(lines).where(is_record_of(stream))


def typed_records(
    lines: DataFrame,
    contract: ct.Contract = ct.PRODUCTS,
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """One typed row per RECORD line of the contract's stream, repeats kept."""
    return typed_lines(lines, contract, keep, check=False).where("is_record").select(*keep, *contract.properties)


def extra_keys(contract: ct.Contract):
    """Sorted record keys outside the contract."""
    declared = F.array(*[F.lit(p) for p in contract.properties])
    keys = F.map_keys(jv.as_object_map(F.col(REC)))
    return F.array_sort(F.array_except(keys, declared))


def may_hold(text: str):
    """Cheap, exact pre-filter: a line whose JSON holds the string ``text`` has it literally or uses a \\u escape."""
    return F.col("line").contains(text) | F.col("line").contains("\\u")


def schema_messages(lines: DataFrame) -> DataFrame:
    """SCHEMA messages with a string stream: file_name, stream and a canonical contract text.

    Only lines that can hold the word SCHEMA are parsed, so checking the
    contracts of a feed costs a scan and a substring search, not a full parse.
    """
    candidates = lines.select("file_name", "line").where(may_hold("SCHEMA"))
    parsed = parse_lines(candidates).where((F.col("msg_type") == F.lit("SCHEMA")) & F.col("stream").isNotNull())
    m = F.col(MSG)
    contract = F.to_json(F.struct(
        jv.canonical_json(jv.field(m, "schema")).alias("schema"),
        jv.canonical_json(jv.field(m, "key_properties")).alias("key_properties"),
    ))
    return parsed.select("file_name", "stream", contract.alias("contract"))


def contract_conflicts(lines: DataFrame) -> DataFrame:
    """Streams announced with two or more different contracts."""
    s = schema_messages(lines)
    return (
        s.groupBy("stream")
        .agg(F.count_distinct("contract").alias("contracts"), F.count_distinct("file_name").alias("files"))
        .where(F.col("contracts") >= 2)
    )


class ConflictingContracts(RuntimeError):
    pass


def require_single_contract(lines: DataFrame, stream: str) -> None:
    """Fail when ``stream`` was announced with more than one contract."""
    hit = contract_conflicts(lines).where(F.col("stream") == F.lit(stream)).limit(1).collect()
    if hit:
        raise ConflictingContracts(f"stream {stream!r} carries {hit[0]['contracts']} different SCHEMA contracts")

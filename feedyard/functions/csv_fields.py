"""Column functions for lines of landed CSV files.

Landed files arrive as one row per line (the raw text without its line
break).  These helpers split a line into fields and type score fields with
built-in expressions only, so parsing stays in the JVM and the same lines
survive whichever columns a later step reads.

Field rules: fields are separated by commas; a field wrapped in double quotes
may hold commas, and a doubled quote inside it stands for one quote.
``empty_to_null`` turns an empty field into NULL where a job wants that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"
# A field up to its comma: quoted, with doubled quotes inside, or without a quote at its start.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+)'
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def strip_line_ending(line: Column) -> Column:
    """Drop one trailing carriage return, which belongs to the line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(text: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def is_blank(line: Column) -> Column:
    """True for an empty line (after its line ending is removed)."""
    return line == F.lit("")


def fields(line: Column, count: int) -> Column:
    """The first ``count`` fields of a line, unquoted, and whether it has exactly that many.

    A struct of ``values`` (``array<string>``, NULL for an empty or missing
    field) and ``complete``.  Quotes within an unquoted field are ordinary text; one
    that opens a field and is never closed quotes the rest of the line.
    """
    names = [f"_{i}" for i in range(count)]
    schema = ", ".join(f"{name} string" for name in [*names, "_rest"])
    options = {"escape": '"', "columnNameOfCorruptRecord": "_rest"}
    # The reader fails on very many fields.  Where a line begins with more than are asked for, commas
    # and all, the rest of it adds nothing.
    first = F.regexp_extract(line, f"^(?:{_FIELD},){{{count + 1}}}", 0)
    parsed = F.from_csv(F.when(first != "", first).otherwise(line), schema, options)
    fields = F.transform(
        F.array(parsed),
        lambda row: F.struct(F.array(*[row[n] for n in names]).alias("values"), row["_rest"].isNull().alias("complete")),
    )
    return F.get(fields, 0)


def empty_to_null(text: Column) -> Column:
    """An empty field as NULL; other text unchanged."""
    return F.when(text != F.lit(""), text)


def header_names(header_line: Column) -> Column:
    """Header names: byte-order mark dropped, split on commas, trimmed and lower-cased."""
    return F.transform(F.split(strip_bom(header_line), ",", -1), lambda n: F.lower(F.trim(n)))


def is_tinyint_text(text: Column) -> Column:
    """An optionally signed run of digits whose value lies in -128..127."""
    digits = F.regexp_replace(text, r"^[+-]", "")
    significant = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    value = text.try_cast("int")
    return (
        text.rlike(_SIGNED_DIGITS)
        & (F.length(significant) <= 3)
        & value.between(-128, 127)
    )


def as_tinyint(text: Column) -> Column:
    """Score text as tinyint when it is a valid small integer, else NULL."""
    return F.when(is_tinyint_text(text), text.try_cast("int").cast("tinyint"))

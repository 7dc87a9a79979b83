"""Product records of the message feed: validation, typing and canonical forms.

A product record is a feed line that parses as a JSON object with type
``RECORD``, stream ``products`` and an object under ``record``.  All functions
are narrow projections over ``messages.parse_lines`` output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import json_values as jv
from feedyard.operators import contract as ct
from feedyard.operators import messages as msg

CONTRACT = ct.PRODUCTS


def with_violations(parsed: DataFrame) -> DataFrame:
    """Add the sorted ``violations`` of each record, computed once per row.

    A later validity filter reads the array instead of re-evaluating every rule.
    """
    return msg.settled(parsed, violations=ct.violations(CONTRACT, F.col(msg.REC)))


def is_valid_col() -> Column:
    """True when the record's ``violations`` array is empty."""
    return F.size("violations") == 0


def product_lines(lines: DataFrame) -> DataFrame:
    """Product record lines with their raw line, record variant and sorted violations."""
    return with_violations(msg.records(lines, CONTRACT.stream))


def typed(record: Column | None = None) -> list[Column]:
    """The contract's properties as typed columns of a record (default: the parsed ``record``)."""
    return ct.typed_columns(CONTRACT, F.col(msg.REC) if record is None else record)


def valid_typed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the valid product records, repeats kept."""
    checked = msg.typed_lines(lines, CONTRACT, keep)
    return checked.where(F.col("is_record") & is_valid_col()).select(*keep, *CONTRACT.properties)


def contract_record_json() -> Column:
    """A typed row as the JSON of its record: contract keys that hold a non-null value, sorted.

    NULL fields are omitted, as ``to_json`` omits them.
    """
    return F.to_json(F.struct(*sorted(CONTRACT.properties)))


def record_json(record: Column) -> Column:
    """The whole record object as canonical JSON (keys sorted)."""
    return jv.canonical_json(record)


def classify(lines: DataFrame) -> DataFrame:
    """Each line's outcome (valid, invalid, unparsable or NULL for other messages), typed values and raw text."""
    parsed = msg.typed_lines(lines, CONTRACT, ("file_name", "line_no", "line"))
    product = F.col("is_record")
    valid = product & is_valid_col()
    outcome = (
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(valid, F.lit("valid"))
        .when(product, F.lit("invalid"))
    )
    # Raw text is kept only where a quarantine needs it, not for valid records.
    line = F.when(outcome != F.lit("valid"), F.col("line")).alias("line")
    return parsed.select("file_name", "line_no", outcome.alias("outcome"), *CONTRACT.properties, line)

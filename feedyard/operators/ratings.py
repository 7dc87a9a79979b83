"""Ratings CSV files landed as lines: headers, field binding and well-formedness.

A file is all rows sharing ``file_name``; line 1 is its header.  Data lines
bind to ``brand, model, absorption_rate, comfort`` by the names in their own
file's header, so a reordered header never swaps values.  Headers are joined
to data lines on ``file_name``: there is one header row per file, so Spark's
adaptive execution broadcasts that side at run time when it is small, and a
file holding a third of all lines is split by its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import csv_fields as cf

COLUMNS = ["brand", "model", "absorption_rate", "comfort"]
SCORES = ["absorption_rate", "comfort"]
TEXT_SCHEMA = "file_name string, line_no int, brand string, model string, absorption_rate string, comfort string"
TYPED_SCHEMA = "file_name string, line_no int, brand string, model string, absorption_rate tinyint, comfort tinyint"
DECLARED_HEADER = ",".join(COLUMNS)


def _names_array() -> Column:
    return F.array(*[F.lit(c) for c in COLUMNS])


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: header text, normalised names, status and positions.

    status is ``ok`` (declared names in declared order), ``reordered`` (the
    same four names in another order) or ``invalid``.  ``pos_<name>`` is the
    0-based field position of each declared name.
    """
    h = lines.where(F.col("line_no") == 1).select("file_name", cf.strip_line_ending(F.col("line")).alias("header"))
    names = cf.header_names(F.col("header"))
    ordered = names == _names_array()
    permutation = F.array_sort(names) == F.array_sort(_names_array())
    status = F.when(ordered, F.lit("ok")).when(permutation, F.lit("reordered")).otherwise(F.lit("invalid"))
    positions = [(F.array_position(names, c) - 1).cast("int").alias(f"pos_{c}") for c in COLUMNS]
    return h.select("file_name", "header", status.alias("status"), *positions)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines (line_no above 1) with their first four fields, unquoted, and whether those are all."""
    text = cf.strip_line_ending(F.col("line"))
    return (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", text.alias("_text"))
        .where(~cf.is_blank(F.col("_text")))
        .select("file_name", "line_no", cf.fields(F.col("_text"), len(COLUMNS)).alias("_fields"))
    )


def bound_lines(lines: DataFrame, statuses: tuple[str, ...] = ("ok", "reordered")) -> DataFrame:
    """Data lines of files whose header status is in ``statuses``, fields bound by header name.

    Columns: file_name, line_no, brand, model, absorption_rate, comfort (raw
    text; NULL for an empty or missing field) and ``complete``, whether the line
    has exactly these four fields.
    """
    headers = file_headers(lines).where(F.col("status").isin(*statuses)).drop("header", "status")
    data = data_lines(lines)
    joined = data.join(headers, "file_name")
    bound = [F.get(F.col("_fields.values"), F.col(f"pos_{c}")).alias(c) for c in COLUMNS]
    return joined.select("file_name", "line_no", *bound, F.col("_fields.complete").alias("complete"))


def text_values(bound: DataFrame) -> DataFrame:
    """Bound lines with empty fields as NULL, all values text."""
    return bound.select("file_name", "line_no", *[cf.empty_to_null(F.col(c)).alias(c) for c in COLUMNS])


def is_well_formed() -> Column:
    """Exactly four fields, non-empty brand and model, each score empty or a tinyint."""
    ok = F.col("complete") & (F.col("brand") != "") & (F.col("model") != "")
    for s in SCORES:
        ok = ok & (F.col(s).isNull() | (F.col(s) == "") | cf.is_tinyint_text(F.col(s)))
    return F.coalesce(ok, F.lit(False))


def typed_values(bound: DataFrame) -> DataFrame:
    """Bound lines with text kept, empty text as NULL, and scores as tinyint (NULL unless valid)."""
    return bound.select(
        "file_name", "line_no",
        cf.empty_to_null(F.col("brand")).alias("brand"),
        cf.empty_to_null(F.col("model")).alias("model"),
        *[cf.as_tinyint(F.col(s)).alias(s) for s in SCORES],
    )


def well_formed(lines: DataFrame) -> DataFrame:
    """Typed rows of the well-formed data lines of files with a usable header."""
    return typed_values(bound_lines(lines).where(is_well_formed()))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines of files with a usable header, with ``ok`` telling whether each is well-formed."""
    return bound_lines(lines).withColumn("ok", is_well_formed())


def fill_and_label(ratings: DataFrame, fill: int = 4, threshold: int = 3) -> DataFrame:
    """Fill a missing comfort with ``fill``, then label it 'sufficient' above ``threshold``."""
    filled = ratings.fillna({"comfort": fill})
    return filled.withColumn(
        "comfort", F.when(F.col("comfort") > threshold, F.lit("sufficient")).otherwise(F.lit("insufficient"))
    )


def clean(ratings: DataFrame) -> DataFrame:
    """Fill, label, rename absorption_rate to absorbency and keep distinct rows."""
    labelled = fill_and_label(ratings)
    return labelled.select("brand", "model", F.col("absorption_rate").alias("absorbency"), "comfort").distinct()

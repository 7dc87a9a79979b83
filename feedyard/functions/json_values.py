"""Typed access to JSON values held as Spark Variants.

Raw feed lines are parsed once with ``try_parse_json``; every later check reads
the Variant, which keeps the JSON type of each value (``from_json`` would turn
the number 5 into the text "5" for a string field and drop ``35.0`` for a long
field).  All helpers return ``Column`` expressions, so they run inside the JVM
and inside whole-stage code generation.

JSON-type rules follow JSON Schema:

* a key that is absent is "missing" (the Variant path gives SQL NULL);
* an explicit JSON ``null`` is present, with type ``VOID``;
* a number is integral when its value has no fractional part (``35.0`` is).

Casting a Variant to a plain type is slow, several times a look at its JSON type.
Where the text of a value is at hand (``from_json`` reads those of an object
together), pass it as ``text``, and the value is made from that.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("FLOAT", "DOUBLE")


def sealed(text: Column | str) -> Column:
    """JSON text parsed as the first element of an array that a number made of the text closes.

    The parser stops after the first value; only if nothing else follows the text's
    value is that number the second element.  Objects that repeat a key are not valid.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_whole(v: Column | str, text: Column | str) -> Column:
    """Whether ``v``, the sealed ``text``, holds exactly one JSON value."""
    return F.try_variant_get(v, "$[1]", "bigint") == F.xxhash64(text)


def parse(text: Column | str) -> Column:
    """Parse JSON text to a Variant; NULL unless the whole text is one JSON value."""
    # The one-element array keeps the optimizer from parsing again for each use.
    whole = F.filter(F.array(sealed(text)), lambda v: is_whole(v, text))
    return F.variant_get(F.get(whole, 0), "$[0]", "variant")


def field(v: Column | str, key: str) -> Column:
    """The Variant under ``key`` of an object; NULL when missing or not an object."""
    return F.variant_get(v, f"$.{key}", "variant")


class Known(NamedTuple):
    """A JSON value whose type name is at hand; its Variant may be NULL if name and text say all about it."""

    variant: Column
    kind: Column


def json_type(v: Column | str | Known) -> Column:
    """Type name of a Variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<..>, ..."""
    return v.kind if isinstance(v, Known) else F.schema_of_variant(v)


def is_present(v: Column | Known) -> Column:
    """True unless the value is missing; an explicit JSON null is there."""
    return (v.kind if isinstance(v, Known) else v).isNotNull()


def _read(v: Column | str | Known, spark_type: str) -> Column:
    """The value cast to a plain type; NULL if it is no such value."""
    return F.try_variant_get(v.variant if isinstance(v, Known) else v, "$", spark_type)


def is_object(v: Column | str) -> Column:
    """True when the value is a JSON object (cheap: no schema walk)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column | str) -> Column:
    """True when the value is a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_string(v: Column | str | Known) -> Column:
    """True when the value is a JSON string."""
    return json_type(v) == F.lit("STRING")


def is_number(v: Column | str | Known) -> Column:
    """True when the value is a JSON number (integer, decimal or floating)."""
    t = json_type(v)
    return t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def is_integral(v: Column | str | Known) -> Column:
    """A JSON number whose value is whole (35 and 35.0 are, 3.5 is not)."""
    t = json_type(v)
    dec = _read(v, "decimal(38,18)")
    dbl = _read(v, "double")
    # Spark works out both sides of an "or" for each row, but a case only when it gets there.
    return (
        F.when(t.isin(*INTEGER_TYPES), True)
        .when(t.startswith("DECIMAL"), t.endswith(",0)") | F.coalesce(dec == F.floor(dec), F.lit(False)))
        # floor() of a double is a bigint and saturates beyond 2^63; the remainder does not.
        .when(t.isin(*FLOAT_TYPES), ~F.isnan(dbl) & ((dbl % F.lit(1.0)) == F.lit(0.0)))
        .when(t.isNotNull(), False)
    )


def as_string(v: Column | str | Known, text: Column | None = None) -> Column:
    """The JSON string value unchanged; NULL for any other type."""
    return F.when(is_string(v), _read(v, "string") if text is None else text)


def as_double(v: Column | str | Known, text: Column | None = None) -> Column:
    """A JSON number as double; NULL for text such as "6,30" or any other type."""
    number = _read(v, "double")
    if text is not None:
        # Adding 0 makes the text -0.0 the number 0.0, as in a Variant.  Numbers beyond a double have no such text.
        number = F.coalesce(text.try_cast("double") + F.lit(0.0), number)
    return F.when(is_number(v), number)


TWO_TO_63 = 9.223372036854775808e18


def as_long(v: Column | str | Known, text: Column | None = None) -> Column:
    """An integral JSON number that fits 64 bits, as bigint; else NULL.

    Floating values are range-checked first: casting 2^63 to bigint would
    saturate to the largest long instead of failing.
    """
    dbl = _read(v, "double")
    fits = ~json_type(v).isin(*FLOAT_TYPES) | ((dbl >= F.lit(-TWO_TO_63)) & (dbl < F.lit(TWO_TO_63)))
    value = F.when(is_integral(v) & fits, _read(v, "bigint"))
    return value if text is None else F.when(json_type(v).isin(*INTEGER_TYPES), text.try_cast("bigint")).otherwise(value)


def as_text(v: Column | str) -> Column:
    """Any scalar as text: strings unchanged, numbers and booleans as JSON text.

    Objects and arrays become their JSON text; JSON null and missing give NULL.
    """
    return (
        F.when(is_string(v), F.try_variant_get(v, "$", "string"))
        .when(json_type(v) != F.lit("VOID"), F.to_json(v))
    )


def real_date(s: Column) -> Column:
    """Text exactly of the form YYYY-MM-DD that names a real calendar date, as date; else NULL."""
    # There is no year 0.
    return F.when(s.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), s.try_cast("date"))


def is_real_date_text(s: Column) -> Column:
    """Text exactly of the form YYYY-MM-DD that names a real calendar date."""
    return real_date(s).isNotNull()


def as_date(v: Column | str | Known, text: Column | None = None) -> Column:
    """A JSON string naming a real YYYY-MM-DD date, as date; else NULL."""
    return real_date(as_string(v, text))


def as_object_map(v: Column | str) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for non-objects."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column | str) -> Column:
    """A JSON array as ``array<variant>``; NULL for non-arrays."""
    return F.try_variant_get(v, "$", "array<variant>")


# A JSON string or number within JSON text.
_SCALAR = r'"(?:[^"\\]|\\.)*+"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
# Numbers that can be written in a shorter or plainer way.
_LONG_NUMBER = r"[0-9](?:\.[0-9]*0(?![0-9])|\.[0-9]{19}|[eE])"


def canonical_json(v: Column | str) -> Column:
    """JSON text with object keys sorted and numbers written plainly, so equal parsed values give equal text.

    Numbers that need more than 38 digits, or 18 after the point, are written as Spark writes doubles.
    """
    return plain_numbers(F.to_json(v))


def plain_numbers(text: Column) -> Column:
    """JSON text with its numbers written plainly."""
    gaps = F.split(text, _SCALAR, -1)
    scalars = F.transform(F.regexp_extract_all(text, F.lit(_SCALAR), F.lit(0)), _plain_number)
    plain = F.array_join(F.zip_with(gaps, scalars, lambda gap, s: F.concat(gap, F.coalesce(s, F.lit("")))), "")
    return F.when(text.rlike(_LONG_NUMBER), plain).otherwise(text)


def _plain_number(scalar: Column) -> Column:
    value = scalar.try_cast("double")
    exact, whole = scalar.try_cast("decimal(38,18)"), scalar.try_cast("decimal(38,0)")
    short = F.regexp_replace(F.regexp_replace(exact.cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    # A cast rounds what has more places, so plain digits must still stand for the same number.
    plain = F.when(exact.cast("double") == value, short).when(whole.cast("double") == value, whole.cast("string"))
    return F.when(scalar.startswith('"'), scalar).otherwise(F.coalesce(plain, value.cast("string")))

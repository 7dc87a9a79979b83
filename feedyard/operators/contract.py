"""Record contracts (JSON Schema subsets) compiled to Spark column predicates.

A contract lists properties with a JSON ``type`` and optional ``minimum``,
``format: date`` and ``pattern``.  It has no ``required`` list and allows extra
keys, so a missing key breaks nothing while an explicit JSON null breaks its
type rule.  ``violations`` evaluates every rule in one projection and returns
the sorted labels a record breaks, ``F:rule`` for property ``F``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions import json_values as jv

# The contract of stream ``products``, as announced in its SCHEMA message.
PRODUCT_SCHEMA = {
    "properties": {
        "brand": {"type": "string"},
        "model": {"type": "string"},
        "price": {"type": "number"},
        "currency": {"type": "string"},
        "quantity": {"type": "integer", "minimum": 1},
        "date": {"type": "string", "format": "date"},
        "countrycode": {"type": "string", "pattern": "^[A-Z]{2}$"},
        "store_name": {"type": "string"},
    }
}

# The contract of stream ``shops``.
SHOPS_SCHEMA = {
    "properties": {
        "store_name": {"type": "string"},
        "countrycode": {"type": "string"},
        "opened": {"type": "string", "format": "date"},
    }
}

SUPPORTED_KEYWORDS = {"type", "minimum", "format", "pattern"}
SPARK_TYPES = {"string": "string", "number": "double", "integer": "bigint"}
# What a Variant would call a value of such a type.
USUAL_KINDS = {"string": "STRING", "number": "DOUBLE", "integer": "BIGINT"}


class UnsupportedContract(ValueError):
    pass


@dataclass(frozen=True)
class Contract:
    """A stream's record contract: its name, JSON Schema properties and key properties."""
    stream: str
    schema: dict
    key_properties: tuple[str, ...] = ()

    @property
    def properties(self) -> list[str]:
        return list(self.schema["properties"])

    def spark_type(self, name: str) -> str:
        spec = self.schema["properties"][name]
        if spec.get("format") == "date":
            return "date"
        return SPARK_TYPES[spec["type"]]

    def ddl(self) -> str:
        """Spark DDL of the typed table, in contract order."""
        return ", ".join(f"`{p}` {self.spark_type(p)}" for p in self.properties)

    def schema_message(self) -> str:
        return json.dumps(
            {"type": "SCHEMA", "stream": self.stream, "schema": self.schema,
             "key_properties": list(self.key_properties)}
        )

    def check(self) -> None:
        for name, spec in self.schema["properties"].items():
            unknown = set(spec) - SUPPORTED_KEYWORDS
            if unknown:
                raise UnsupportedContract(f"{name}: keywords {sorted(unknown)} are not supported")
            if spec.get("type") not in SPARK_TYPES:
                raise UnsupportedContract(f"{name}: type {spec.get('type')!r} is not supported")
            if "format" in spec and spec["format"] != "date":
                raise UnsupportedContract(f"{name}: format {spec['format']!r} is not supported")


PRODUCTS = Contract("products", PRODUCT_SCHEMA)
SHOPS = Contract("shops", SHOPS_SCHEMA, ("store_name",))


def _java_pattern(pattern: str) -> str:
    """JSON Schema patterns are searches; a closing ``$`` must not match before a newline."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") and not pattern.endswith(r"\$") else pattern


@dataclass(frozen=True)
class Parts:
    """A record's declared properties, already taken from it: as Variants, as text and by the name of their JSON type."""
    variants: Column
    texts: Column
    kinds: Column


def struct_of(contract: Contract, kind: str) -> str:
    """The Spark type of a struct with all declared properties as ``kind``."""
    return f"struct<{', '.join(f'`{p}`: {kind}' for p in contract.properties)}>"


def value(contract: Contract, record: Column | Parts, name: str) -> tuple[Column | jv.Known, Column | None]:
    """The Variant of a declared property and its text, if at hand; all are taken from the record in one pass."""
    if isinstance(record, Parts):
        return jv.Known(record.variants[name], record.kinds[name]), record.texts[name]
    return F.try_variant_get(record, "$", struct_of(contract, "variant"))[name], None


def rules(contract: Contract, record: Column | Parts) -> list[tuple[str, Column]]:
    """(label, broken) pairs; ``broken`` is true when the record breaks the rule."""
    contract.check()
    out: list[tuple[str, Column]] = []
    for name, spec in contract.schema["properties"].items():
        v, text = value(contract, record, name)
        present = jv.is_present(v)
        t = spec["type"]
        if t == "string":
            type_ok = jv.is_string(v)
        elif t == "number":
            type_ok = jv.is_number(v)
        else:
            type_ok = jv.is_integral(v)
        out.append((f"{name}:type", present & ~type_ok))
        if "minimum" in spec:
            num = jv.as_double(v, text)
            out.append((f"{name}:minimum", present & type_ok & (num < F.lit(float(spec["minimum"])))))
        if spec.get("format") == "date":
            s = jv.as_string(v, text)
            out.append((f"{name}:format", present & jv.is_string(v) & ~jv.is_real_date_text(s)))
        if "pattern" in spec:
            s = jv.as_string(v, text)
            out.append((f"{name}:pattern", present & jv.is_string(v) & ~s.rlike(_java_pattern(spec["pattern"]))))
    return out


def violations(contract: Contract, record: Column | Parts) -> Column:
    """Sorted labels of the rules the record breaks; empty when it is valid."""
    by_label = sorted(rules(contract, record), key=lambda rule: rule[0])
    labels = [F.when(broken, F.lit(label)) for label, broken in by_label]
    return F.array_except(F.array(*labels), F.array(F.lit(None).cast("string")))


def is_valid(contract: Contract, record: Column | Parts) -> Column:
    """True when the record breaks no rule."""
    broken = [b for _, b in rules(contract, record)]
    return ~F.greatest(*[F.coalesce(b, F.lit(False)) for b in broken]) if len(broken) > 1 else ~broken[0]


def typed_value(contract: Contract, record: Column | Parts, name: str) -> Column:
    """A property's value in its Spark type; NULL when missing or of another JSON type."""
    spec = contract.schema["properties"][name]
    v, text = value(contract, record, name)
    if spec.get("format") == "date":
        return jv.as_date(v, text)
    if spec["type"] == "string":
        return jv.as_string(v, text)
    if spec["type"] == "number":
        return jv.as_double(v, text)
    return jv.as_long(v, text)


def typed_columns(contract: Contract, record: Column | Parts) -> list[Column]:
    """All properties as typed columns, in contract order."""
    return [typed_value(contract, record, p).alias(p) for p in contract.properties]


def text_columns(contract: Contract, record: Column) -> list[Column]:
    """All properties as text (strings unchanged, numbers as JSON text), in contract order."""
    return [jv.as_text(jv.field(record, p)).alias(p) for p in contract.properties]

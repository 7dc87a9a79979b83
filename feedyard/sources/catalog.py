"""A catalog maps logical dataset names such as ``landing/demographics`` to storage.

Jobs load and store datasets by name, so the same job runs against any lake
layout; only the catalog changes.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    format: str = "parquet"
    schema: str | None = None
    options: dict[str, str] = field(default_factory=dict)


class Catalog:
    """Lookup from ``zone/name`` to an ``Entry``."""

    def __init__(self, entries: dict[str, Entry] | None = None):
        self._entries: dict[str, Entry] = dict(entries or {})

    def __getitem__(self, name: str) -> Entry:
        try:
            return self._entries[name]
        except KeyError:
            raise KeyError(f"dataset {name!r} is not in the catalog") from None

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def with_entry(self, name: str, entry: Entry) -> Catalog:
        return Catalog({**self._entries, name: entry})

    def names(self) -> list[str]:
        return sorted(self._entries)

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a dataset by logical name with its declared format, schema and options."""
        e = self[name]
        reader = spark.read.format(e.format).options(**e.options)
        if e.schema:
            reader = reader.schema(e.schema)
        return reader.load(e.path)


# The landed raw tables of the baby-product lake, by logical name.
LANDING_TABLES = (
    "product_messages",
    "shop_responses",
    "shop_listings",
    "rating_lines",
    "demographics",
    "purchases",
    "campaigns",
    "markets",
)


def lake_catalog(landing_dir: str, business_dir: str) -> Catalog:
    """Catalog of the landed tables in ``landing_dir`` and published ones in ``business_dir``."""
    entries = {
        f"landing/{t}": Entry(posixpath.join(landing_dir, f"{t}.parquet")) for t in LANDING_TABLES
    }
    entries["business/chinese_demographics"] = Entry(posixpath.join(business_dir, "chinese_demographics"))
    return Catalog(entries)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))

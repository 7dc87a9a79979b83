"""Reusable DataFrame transforms: contracts, message parsing, versions, aggregates, comparisons."""

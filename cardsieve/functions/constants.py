"""Helpers for converting small Python collections to literal columns."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, from_json, lit


def literal_array(values: list, element_type: str) -> Column:
    """Build an array from one JSON string, which the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_map(entries: Mapping) -> Column:
    return create_map(*[lit(part) for entry in entries.items() for part in entry])

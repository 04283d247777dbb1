"""Fields and types that occur in JSON lines, to settle a schema before a load."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, functions as F

_TYPES = {dict: "object", list: "list", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


# Only the kind of a number matters, so its digits are not converted.
_decoder = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)


def fields_of(line: str | None) -> set[tuple[str, str]]:
    """Each path and type within a line; none if the line is not a JSON object or is nested too deeply to be read.

    An inner field has the outer path, a dot and its name; elements of a list have the list's path and ``[]``.
    """
    try:
        whole = _decoder.decode((line or "").removeprefix("\ufeff"))
    except (ValueError, RecursionError):  # the latter from objects nested thousands of levels deep
        return set()
    found, open_values = set(), list(whole.items()) if isinstance(whole, dict) else []
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def schema_profile(lines: DataFrame, column: str = "line") -> DataFrame:
    """Number of lines per ``path`` and ``json_type``; each task counts its own lines before the shuffle."""

    def count(batches):
        for batch in batches:
            found = Counter(field for line in batch[column] for field in fields_of(line))
            yield pd.DataFrame([(*field, n) for field, n in found.items()], columns=["path", "json_type", "lines"])

    return (lines.select(column).mapInPandas(count, "path string, json_type string, lines long")
            .groupBy("path", "json_type").agg(F.sum("lines").alias("lines")))

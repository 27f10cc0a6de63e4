"""Which fields the landing files really hold, and their types.

Names a field by its path from the document down, joined by dots; [] after a name stands for the
elements of that array, as in line_items[].sku. Comparing these with the document schema shows a
renamed, added or retyped field before a load drops it or breaks on it.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse import schema as S
from tillhouse.session import local_rows
from tillhouse.sources.landing import eligible

FOUND = "path string, type string, occurrences long, documents long"
JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> float:
    raise ValueError(f"{constant} is not JSON")


def documents_in(content: str) -> list[dict]:
    """The objects at top level, or directly in a top-level array; none if the text is not JSON.

    Of a name repeated in one object the last value counts. Text nested too deeply to be parsed
    counts as not being JSON.
    """
    try:
        value = json.loads(content, parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    return [v for v in (value if isinstance(value, list) else [value]) if isinstance(v, dict)]


def fields_of(document: dict) -> Counter[tuple[str, str]]:
    """How many values of each (path, type) a document holds."""
    found: Counter[tuple[str, str]] = Counter()
    left = [("", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        left += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def schema_fields(schema: T.StructType) -> list[tuple[str, str]]:
    """(path, type) of every field that the schema reads."""
    fields = []
    left: list[tuple[str, T.DataType]] = [(f.name, f.dataType) for f in schema]
    while left:
        path, kind = left.pop()
        if isinstance(kind, T.StructType):
            name = "object"
            left += [(f"{path}.{f.name}", f.dataType) for f in kind]
        elif isinstance(kind, T.ArrayType):
            name = "array"
            left.append((f"{path}[]", kind.elementType))
        elif isinstance(kind, T.NumericType):
            name = "number"
        else:
            name = kind.typeName()
        fields.append((path, name))
    return fields


def _count_fields(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        occurrences: Counter[tuple[str, str]] = Counter()
        documents: Counter[tuple[str, str]] = Counter()
        for content in frame["content"]:
            for document in documents_in(content):
                found = fields_of(document)
                occurrences.update(found)
                documents.update(found.keys())
        # A name may hold half of a surrogate pair, which UTF-8 cannot.
        rows = [(p.encode("utf-8", "replace").decode(), t, n, documents[p, t]) for (p, t), n in occurrences.items()]
        yield pd.DataFrame(rows, columns=["path", "type", "occurrences", "documents"])


def profile_fields(files: DataFrame, schema: T.StructType = S.DOCUMENT) -> DataFrame:
    """Per path and type found in the eligible files: how many values and documents, and whether expected.

    Null is expected wherever the schema has the path. A path of the schema that no document holds
    gives one row of type `missing`. Files are read once, and each task passes on counts alone.
    """
    known = local_rows(files.sparkSession, schema_fields(schema), "path string, known string")
    counts = eligible(files).select("content").mapInPandas(_count_fields, FOUND).groupBy("path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )
    fits = (F.col("type") == F.col("known")) | ((F.col("type") == "null") & F.col("known").isNotNull())
    return counts.join(known, "path", "full_outer").select(
        "path",
        F.coalesce("type", F.lit("missing")).alias("type"),
        F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce(fits, F.lit(False)).alias("expected"),
    )

"""Strictly typed access to fields of a parsed JSON document.

Documents are parsed once into Spark's ``variant`` type. A field is read only
when its JSON type matches: a number is never accepted as text and text is
never accepted as a number, so an absent, null or wrongly typed field is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_kind(node: Column) -> Column:
    """The JSON type of a variant node, e.g. ``STRING``, ``BIGINT``, ``DECIMAL(6,3)``, ``ARRAY<...>``."""
    return F.schema_of_variant(node)


def json_field(doc: Column, path: str, kind: str) -> Column:
    """Read ``path`` of ``doc`` as ``kind`` (string, double, int, bigint, boolean) if its JSON type fits."""
    node = F.variant_get(doc, path, "variant")
    t = json_kind(node)
    if kind == "string":
        ok = t == F.lit("STRING")
    elif kind in ("double", "float"):
        ok = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    elif kind in ("int", "bigint", "smallint"):
        ok = t.isin(*_INTEGRAL)
    elif kind == "boolean":
        ok = t == F.lit("BOOLEAN")
    else:
        raise ValueError(f"unsupported JSON field kind: {kind}")
    return F.when(ok, F.try_variant_get(node, "$", kind))


def json_pair(doc: Column, path: str) -> tuple[Column, Column]:
    """The first two numbers of an array field such as ``location: [lat, lon]``.

    A missing, null, non-array or shorter array gives two nulls.
    """
    items = F.try_variant_get(doc, path, "array<variant>")
    whole = F.size(items) >= 2
    first = F.when(whole, json_field(doc, f"{path}[0]", "double"))
    second = F.when(whole, json_field(doc, f"{path}[1]", "double"))
    return first, second

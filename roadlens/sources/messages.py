"""Broker records: validation, decoding into typed feeds, quarantine reasons.

A record is valid when its value is UTF-8 text holding a JSON object whose
``id``, ``vehicle_id`` and ``timestamp`` are strings and whose timestamp is a
zoneless ISO date-time. The value is parsed once into a ``variant``; every
field is then read with a strict JSON type check (see ``functions.jsonfields``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.jsonfields import json_field, json_pair
from roadlens.functions.timefmt import parse_event_time
from roadlens.schemas import MESSAGE_DEFAULTS, MESSAGE_FIELDS
from roadlens.sources.tables import evaluate_once

# A JSON object: braces around the whole text, whitespace aside. Long texts are matched without recursion.
_OBJECT_SHAPE = r"(?s)\A\s*\{.*\}\s*\z"

# Text that may close an array around the object.
_ENDS_ARRAY = r"\}\s*\]"

REASONS = ["null_value", "not_utf8", "not_json", "missing_field", "bad_timestamp"]


def parse_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, null otherwise.

    The parser ignores what follows a complete value. Text after the object therefore shows only when
    the object is set into an array, where it must be the sole element. Only a text that could end that
    array early is parsed a second time, inside an object.
    """
    parsed = F.when(text.rlike(_OBJECT_SHAPE), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    whole = ~text.rlike(_ENDS_ARRAY) | F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()

    def sole(array: Column) -> Column:
        return F.when(F.variant_get(array, "$[1]", "variant").isNull() & whole, F.variant_get(array, "$[0]", "variant"))

    # The lambda's argument is computed once, however often its body uses it.
    return F.transform(F.array(parsed), sole)[0]


def with_document(messages: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed value) and ``_reason`` (null when the record is valid)."""
    value = F.col("value")
    utf8 = F.is_valid_utf8(value)
    text = value.cast("string")
    # An object may repeat a field name; the last one counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.when(utf8, parse_object(text))
    out = evaluate_once(messages, doc, "_doc")
    d = F.col("_doc")
    ident_ok = (
        json_field(d, "$.id", "string").isNotNull()
        & json_field(d, "$.vehicle_id", "string").isNotNull()
        & json_field(d, "$.timestamp", "string").isNotNull()
    )
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~utf8, F.lit("not_utf8"))
        .when(d.isNull(), F.lit("not_json"))
        .when(~ident_ok, F.lit("missing_field"))
        .when(parse_event_time(json_field(d, "$.timestamp", "string")).isNull(), F.lit("bad_timestamp"))
    )
    return out.withColumn("_reason", reason)


def malformed(messages: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first failing reason."""
    return (
        with_document(messages.select("topic", "partition", "offset", "value"))
        .where(F.col("_reason").isNotNull())
        .select("topic", "partition", "offset", F.col("_reason").alias("reason"))
    )


def typed_fields(topic: str) -> dict[str, Column]:
    """Engine column name -> typed expression over ``_doc`` for one topic's layout."""
    d = F.col("_doc")
    cols: dict[str, Column] = {}
    for wire, name, kind in MESSAGE_FIELDS[topic]:
        if kind == "location":
            cols["latitude"], cols["longitude"] = json_pair(d, f"$.{wire}")
        elif kind == "timestamp":
            cols[name] = parse_event_time(json_field(d, f"$.{wire}", "string"))
        else:
            c = json_field(d, f"$.{wire}", kind)
            default = MESSAGE_DEFAULTS.get(topic, {}).get(name)
            if default is not None:
                # Only a missing value is filled: the field absent or JSON null.
                node = F.variant_get(d, f"$.{wire}", "variant")
                c = F.when(node.isNull() | F.is_variant_null(node), F.lit(default)).otherwise(c)
            cols[name] = c
    return cols


def _typed_columns(topic: str) -> list[Column]:
    return [c.alias(name) for name, c in typed_fields(topic).items()]


def decode_valid(messages: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of ``topic`` as typed rows (redeliveries kept), plus columns ``keep``."""
    parsed = with_document(messages.where(F.col("topic") == topic).select("value", *keep))
    return parsed.where(F.col("_reason").isNull()).select(*_typed_columns(topic), *keep)


def decode_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Typed feed of ``topic``: one row per distinct record id among valid records."""
    return decode_valid(messages, topic).dropDuplicates(["id"])


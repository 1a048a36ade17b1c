"""Repeatable, UUID-shaped record identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_uint(text) -> Column:
    """The first 8 hex digits of ``md5(text)`` read as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _uuid_shape(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def uuid_from_text(text) -> Column:
    """UUID-shaped text (8-4-4-4-12 lower-case hex) derived from ``md5(text)``."""
    return _uuid_shape(F.md5(text))


def content_uuid(*cols: str) -> Column:
    """UUID-shaped id of a row's content over ``cols``.

    Rows equal in every column (nulls equal to nulls) get the same id; the
    canonical JSON text keeps null apart from empty text and NaN.
    """
    whole = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": f"{whole}XXX", "timestampNTZFormat": whole}
    canon = F.to_json(F.struct(*[F.col(c) for c in cols]), options)
    return _uuid_shape(F.substring(F.sha2(canon, 256), 1, 32))

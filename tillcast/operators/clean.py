"""Brings tables that were exported in different layouts to one declared schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_name(name: str) -> str:
    """A column name in lower case, trimmed, with ``_`` for what isn't a letter or digit and before a leading digit."""
    name = re.sub(r"\W", "_", name.strip("﻿ \t\r\n").lower())
    return name if re.match(r"[^\W\d]|_", name) else f"_{name}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its order and types, found by name.

    Case, white space and marks in names don't matter.  Missing columns and
    values that can't be read as their type are null; other columns are left
    out.  Two columns with the same plain name are an error.
    """
    own: dict[str, str] = {}
    for name in df.columns:
        if own.setdefault(plain_name(name), name) != name:
            raise ValueError(f"columns {own[plain_name(name)]!r} and {name!r} have the same name")
    return df.select(*((F.col(f"`{own[plain_name(f.name)]}`").try_cast(f.dataType) if plain_name(f.name) in own
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema))

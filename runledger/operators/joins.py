"""Joins that spread hot keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    rows: DataFrame, keyed: DataFrame, keys: list[str], salt_from: str, how: str = "inner", salts: int = 16
) -> DataFrame:
    """Join ``rows`` to ``keyed`` (at most one row per key), each key spread over ``salts`` tasks.

    ``salt_from`` is a column of ``rows`` that differs within a key. ``keyed`` is repeated
    once per salt, so it should be much smaller than ``rows``.
    """
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.lit(salts)).cast("int"))
    right = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")

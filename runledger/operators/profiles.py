"""Column profiles of many tables, each from one pass over the table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.operators.counts import resolve_table

SCHEMA = "table_name string, position int, column_name string, rows bigint, nulls bigint, distinct_approx bigint, min_value double, max_value double"
_NESTED = (T.ArrayType, T.StructType, T.MapType, T.VariantType)


def _measures(table: DataFrame, precision: int) -> list[Column]:
    """Nulls, distinct values, smallest and largest value of each column, as one struct per column."""
    found = []
    for i, field in enumerate(table.schema):
        column = F.col(f"c{i}")
        # the sketch takes numbers; lists and the like are told apart by their JSON text, nulls included
        value = F.to_json(F.struct(column), {"ignoreNullFields": "false"}) if isinstance(field.dataType, _NESTED) else column
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(value)), F.lit(precision)))
        low = high = F.lit(None).cast("double")
        if isinstance(field.dataType, T.NumericType):
            number = F.when(~F.isnan(column), column) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else column
            low, high = F.min(number).cast("double"), F.max(number).cast("double")
        found.append(F.struct(F.count_if(column.isNull()), F.coalesce(distinct, F.lit(0)), low, high).alias(f"m{i}"))
    return found


def profile_tables(spark: SparkSession, names: list[str], precision: int = 14, max_workers: int = 6) -> DataFrame:
    """One row per column of each named table: rows, nulls, distinct values and numeric range.

    ``distinct_approx`` comes from a sketch of two to the power of ``precision`` cells, with a standard
    error of 0.8 % for 14; the other figures are exact. Tables are read once
    each, several at a time, and only one row per table comes back. A name that can't be read as a table
    gives one row with 0 rows and no column.
    """

    def profile(name: str) -> list[tuple]:
        try:
            table, _ = resolve_table(spark, name)
            if table is None:
                raise LookupError(name)
            numbered = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
            rows, *measures = numbered.agg(F.count(F.lit(1)).alias("rows"), *_measures(table, precision)).first()
        except Exception:  # a missing or damaged table must not stop the others
            return [(name, None, None, 0, None, None, None, None)]
        return [(name, i, column, rows, *measure) for i, (column, measure) in enumerate(zip(table.columns, measures, strict=True))]

    with ThreadPoolExecutor(max_workers) as pool:
        return spark.createDataFrame([row for rows in pool.map(profile, names) for row in rows], SCHEMA)

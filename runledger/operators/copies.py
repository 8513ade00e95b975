"""Whether copies of tables hold the same rows as their originals."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.operators.counts import resolve_table

SCHEMA = "table_name string, rows bigint, copy_rows bigint, missing bigint, extra bigint"


def _with_nulls(value: Column, kind: T.DataType) -> Column:
    """The value with a mark for every null in it, which a hash would pass over."""
    if isinstance(kind, T.ArrayType):
        value = F.transform(value, lambda x: _with_nulls(x, kind.elementType))
        return F.struct(F.coalesce(F.size(value), F.lit(-1)), value)
    if isinstance(kind, T.MapType):
        entries = T.ArrayType(T.StructType().add("key", kind.keyType).add("value", kind.valueType))
        return _with_nulls(F.array_sort(F.map_entries(value)), entries)
    if isinstance(kind, T.StructType):
        return F.struct(value.isNull(), *(_with_nulls(value.getField(f.name), f.dataType) for f in kind))
    return F.struct(value.isNull(), value)


def _keyed(table: DataFrame) -> DataFrame:
    """``table`` with 128 bits that stand for each whole row."""
    whole = [_with_nulls(F.col(f"`{f.name}`"), f.dataType) for f in table.schema]
    return table.withColumns({"_key": F.xxhash64(*whole), "_more": F.xxhash64(F.lit("more"), *whole)})


def row_differences(table: DataFrame, copy: DataFrame) -> DataFrame:
    """(_key, _more, m, n) for every different row: found m times in ``table`` and n times in ``copy``.

    Only row hashes are shuffled, added up in each task first.
    """
    sides = [_keyed(df).select("_key", "_more", F.lit(m).alias("m"), F.lit(1 - m).alias("n")) for df, m in ((table, 1), (copy, 0))]
    return sides[0].unionByName(sides[1]).groupBy("_key", "_more").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))


def compare_copies(spark: SparkSession, pairs: Sequence[tuple[str, str]], out_path: str, max_workers: int = 6) -> DataFrame:
    """One row for each pair of a table and its copy: both row counts, and how many rows are missing and extra.

    Order doesn't matter, repeats do: a row that the copy holds less often counts as missing each time. Rows
    are equal if all columns are; null equals null and NaN equals NaN. The rows that differ are written to
    ``<out_path>/<table>``, each once with its number as ``missing`` and ``extra``. A table or copy that can't be
    read counts as empty.
    """

    def compare(pair: tuple[str, str]) -> tuple:
        found = [resolve_table(spark, name)[0] for name in pair]
        sizes = [0, 0]
        for i, df in enumerate(found):
            try:
                if df is not None:
                    sizes[i] = df.count()
            except Exception:  # damaged files: as if it were missing
                found[i] = None
        table, copy = found
        if table is None and copy is None:
            return pair[0], 0, 0, 0, 0
        table = copy.limit(0) if table is None else table
        copy = table.limit(0) if copy is None else copy.select(*[f"`{c}`" for c in table.columns])
        path = f"{out_path.rstrip('/')}/{pair[0]}"
        # only rows that differ are kept, so that they can be sent to the tables instead of the reverse
        row_differences(table, copy).where("m != n").write.parquet(f"{path}-keys")
        keys = spark.read.parquet(f"{path}-keys")
        missing, extra = F.greatest(F.col("m") - F.col("n"), F.lit(0)), F.greatest(F.col("n") - F.col("m"), F.lit(0))
        totals = keys.agg(F.sum(missing), F.sum(extra)).first()
        other = keys.select("_key", "_more", missing.alias("missing"), extra.alias("extra"))
        # missing rows are taken from the table, all others from the copy; each once
        rows = [_keyed(df).join(other.where(f"{name} > 0"), ["_key", "_more"]) for df, name in ((table, "missing"), (copy, "extra"))]
        rows[0].unionByName(rows[1]).dropDuplicates(["_key", "_more"]).drop("_key", "_more").write.parquet(path)
        return pair[0], *sizes, *(total or 0 for total in totals)

    with ThreadPoolExecutor(max_workers) as pool:
        return spark.createDataFrame(list(pool.map(compare, pairs)), SCHEMA)

"""Key and width audits.  They report violations and never block a write."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import format_ts


def key_text(df: DataFrame, key: str) -> Column:
    """A key value as text; timestamps as 'yyyy-MM-dd HH:mm:ss.SSS'."""
    dt = df.schema[key].dataType
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return format_ts(F.col(key))
    return F.col(key).cast("string")


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values occurring in two or more rows (a NULL key included)."""
    return (df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("rows_with_key"))
              .where(F.col("rows_with_key") > 1)
              .select(F.lit(table_name).alias("table_name"),
                      key_text(df, key).alias("key_value"), "rows_with_key"))


def orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, id_col: str) -> DataFrame:
    """Fact rows whose key has no equal value in the dimension (left anti join)."""
    keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = fact.join(keys, fact[fact_key] == keys["_k"], "left_anti")
    return missing.select(F.col(id_col), F.lit(fact_key).alias("key_name"),
                          key_text(fact, fact_key).alias("key_value"))


def width_violations(df: DataFrame, table_name: str, limits: list[tuple[str, int]],
                     only_where: dict[tuple[str, int], Column] | None = None) -> DataFrame:
    """Per (column, limit) with at least one value wider than ``limit`` UTF-8 bytes:
    the number of such rows and the widest value.  All checks of a table are one
    aggregation pass, unpivoted afterwards."""
    aggs, rows = [], []
    for i, (col, limit) in enumerate(limits):
        cond = (only_where or {}).get((col, limit), F.lit(True))
        width = F.when(cond, F.octet_length(F.col(col)))
        aggs += [F.sum(F.when(width > limit, 1).otherwise(0)).alias(f"v{i}"), F.max(width).alias(f"m{i}")]
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                             F.lit(limit).alias("limit_bytes"),
                             F.col(f"v{i}").cast("bigint").alias("violations"),
                             F.col(f"m{i}").cast("int").alias("max_bytes")))
    return df.agg(*aggs).select(F.inline(F.array(*rows))).where(F.col("violations") > 0)

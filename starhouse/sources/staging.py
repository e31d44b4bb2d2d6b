"""Typed staging conversion of parsed records (stg_events, stg_songs).

Values are converted to the staging types of a :class:`TableSpec`: integers from
numbers or numeric text, decimals rounded half away from zero to five places, epoch
milliseconds to zone-less UTC timestamps, and text checked against its byte width.
A strict conversion fails the whole job on the first value that does not fit, so an
append of its rows leaves the target table unchanged.  A checked conversion instead
returns flags per row, for loads that set bad rows aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import convert, fit_width, strict, too_wide
from starhouse.schemas import STG_EVENTS, STG_SONGS, TableSpec


def _source(df: DataFrame, name: str) -> tuple[Column, T.DataType]:
    if name in df.columns:
        return F.col(name), df.schema[name].dataType
    return F.lit(None).cast(T.StringType()), T.StringType()


def stage_strict(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``records`` converted to ``spec``; any bad or overlong value fails the job."""
    cols = []
    for f in spec.schema.fields:
        c, source = _source(records, f.name)
        value, bad = convert(c, source, f.dataType)
        value = strict(value, bad, f"{spec.name}.{f.name}")
        width = spec.width(f.name)
        if width is not None:
            value = fit_width(value, width, f"{spec.name}.{f.name}")
        cols.append(value.cast(f.dataType).alias(f.name))
    return records.select(*cols)


def stage_checked(records: DataFrame, spec: TableSpec, keep: tuple[str, ...] = (),
                  widths: dict[str, int] | None = None) -> DataFrame:
    """Rows of ``records`` converted to ``spec`` with two flags per row:
    ``_bad_value`` (some value did not convert) and ``_too_long`` (some text is wider
    than allowed).  ``keep`` columns are carried in front unchanged."""
    cols, bads, longs = [F.col(k) for k in keep], [], []
    for f in spec.schema.fields:
        c, source = _source(records, f.name)
        value, bad = convert(c, source, f.dataType)
        bads.append(bad)
        width = (widths or {}).get(f.name, spec.width(f.name))
        if width is not None:
            longs.append(F.coalesce(too_wide(value, width), F.lit(False)))
        cols.append(value.cast(f.dataType).alias(f.name))
    any_bad = F.greatest(*bads) if len(bads) > 1 else bads[0]
    any_long = F.greatest(*longs) if longs else F.lit(False)
    return records.select(*cols, any_bad.alias("_bad_value"), any_long.alias("_too_long"))


def stage_events(activity: DataFrame) -> DataFrame:
    """stg_events rows from parsed app-log records (all or nothing)."""
    return stage_strict(activity, STG_EVENTS)


def stage_songs(catalog: DataFrame) -> DataFrame:
    """stg_songs rows from song metadata records (all or nothing)."""
    return stage_strict(catalog, STG_SONGS)

"""Loading raw JSON: app-log lines through an ordered path list, song documents by
key name, strict (all or nothing) or assessed per line / per file.

Each text is parsed once into a VARIANT (``try_parse_json``) and every column is
extracted from it with ``try_variant_get``; conversions then follow the staging rules
of :mod:`starhouse.sources.staging`.  A text counts as JSON only when it parses to a
single object and holds nothing after it.  Keys are case-sensitive, a missing key gives
NULL, extra keys are ignored and ``\\u`` escapes equal the raw letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import convert, epoch_millis, fit_width, strict, valid_millis
from starhouse.schemas import STG_EVENTS, STG_SONGS, TableSpec
from starhouse.sources.staging import stage_checked


def is_blank(text: Column) -> Column:
    """Empty after removing leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "") == ""


def parsed(text: Column) -> Column:
    """The text as a VARIANT when it is one JSON object, else NULL.

    The parser stops after the first value it reads.  So the text is parsed inside an array,
    which then must have one element, and inside an object, whose last key must be reached."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')))
    value = F.try_variant_get(held, "$.value", "variant")
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone & (F.try_variant_get(held, "$.end", "int") == 1) & F.schema_of_variant(value).startswith("OBJECT"), value)


def key_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


class LoadRejected(ValueError):
    """Input that a load refuses as a whole."""


def path_list(spark_or_df, paths, expected: int = len(STG_EVENTS.columns)) -> list[str]:
    """The ordered path list as Python strings (from a list or a table with
    ``ordinal`` and ``path``).  Fails before any data is read when its length does
    not equal the number of staging columns."""
    if isinstance(paths, DataFrame):
        paths = [r["path"] for r in paths.orderBy("ordinal").select("path").collect()]
    paths = list(paths)
    if len(paths) != expected:
        raise LoadRejected(f"path list has {len(paths)} entries, staging needs {expected}")
    return paths


def extract(v: Column, spec: TableSpec, paths: list[str] | None = None) -> list[Column]:
    """Text value of every staging column: by position in ``paths`` or by key name."""
    names = spec.columns
    paths = paths or [key_path(n) for n in names]
    return [F.try_variant_get(v, p, "string").alias(n) for n, p in zip(names, paths)]


def _strict_rows(texts: DataFrame, text_col: str, spec: TableSpec, paths: list[str] | None) -> DataFrame:
    rows = texts.where(~is_blank(F.col(text_col)))
    v = parsed(F.col(text_col))
    checked = F.when(v.isNull(), F.raise_error(F.lit(f"{spec.name}: text is not one JSON object"))).otherwise(v)
    raw = rows.select(checked.alias("_v")).select(*extract(F.col("_v"), spec, paths))
    cols = []
    for f in spec.schema.fields:
        value, bad = convert(F.col(f.name), T.StringType(), f.dataType)
        value = strict(value, bad, f"{spec.name}.{f.name}")
        width = spec.width(f.name)
        if width is not None:
            value = fit_width(value, width, f"{spec.name}.{f.name}")
        cols.append(value.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def load_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """stg_events rows from raw app-log lines (column ``line``), mapped by path
    position; fails on the first line that is not an object or does not convert."""
    return _strict_rows(lines, "line", STG_EVENTS, path_list(None, paths))


def load_song_docs(docs: DataFrame) -> DataFrame:
    """stg_songs rows from raw song documents (column ``body``), matched by key name;
    fails on the first document that is not an object or does not convert."""
    return _strict_rows(docs, "body", STG_SONGS, None)


def read_text_folder(spark: SparkSession, folder: str, whole_files: bool = False) -> DataFrame:
    """All text under ``folder`` (nested folders included): one row per line, or one
    row per file with ``whole_files``; columns ``src_file`` and ``line``."""
    df = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=whole_files)
    return df.select(F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line"))


def load_log_folder(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """stg_events rows from every JSON-lines file under ``folder`` (all or nothing)."""
    return load_log_lines(read_text_folder(spark, folder), paths)


def load_song_folder(spark: SparkSession, folder: str) -> DataFrame:
    """stg_songs rows from every song document under ``folder``, one document per file,
    on one line or several (all or nothing)."""
    docs = read_text_folder(spark, folder, whole_files=True).withColumnRenamed("line", "body")
    return load_song_docs(docs)


def assess_log_lines(lines: DataFrame, paths: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-blank log line with its staging values and ``reason``: NULL when
    accepted, else the first rule it breaks (not_json, missing_ts, bad_value, too_long).
    Columns of ``lines`` named in ``keep`` are carried along."""
    paths = path_list(None, paths)
    kept = ("src_file", "line_no", "line", *keep)
    rows = lines.where(~is_blank(F.col("line"))).select(*kept, parsed(F.col("line")).alias("_v"))
    raw = rows.select(*kept, F.col("_v").isNull().alias("_not_json"), *extract(F.col("_v"), STG_EVENTS, paths))
    raw = raw.withColumn("_no_ts", F.col("ts").isNull() | (F.col("ts") == ""))
    staged = stage_checked(raw, STG_EVENTS, keep=(*kept, "_not_json", "_no_ts"))
    reason = (F.when(F.col("_not_json"), "not_json").when(F.col("_no_ts"), "missing_ts")
               .when(F.col("_bad_value"), "bad_value").when(F.col("_too_long"), "too_long"))
    # The raw text is kept only where it is needed: on rejected lines.
    return staged.withColumn("reason", reason).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def assess_song_docs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-empty song document with its staging values and ``reason``, and the columns named in ``keep``."""
    kept = ("src_file", "body", *keep)
    rows = docs.where(~is_blank(F.col("body"))).select(*kept, parsed(F.col("body")).alias("_v"))
    raw = rows.select(*kept, F.col("_v").isNull().alias("_not_json"), *extract(F.col("_v"), STG_SONGS))
    staged = stage_checked(raw, STG_SONGS, keep=(*kept, "_not_json"))
    reason = (F.when(F.col("_not_json"), "not_json").when(F.col("song_id").isNull(), "missing_song_id")
               .when(F.col("_bad_value"), "bad_value").when(F.col("_too_long"), "too_long"))
    return staged.withColumn("reason", reason).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))


def accepted_lines(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNull()).select("src_file", "line_no", *STG_EVENTS.columns)


def rejected_lines(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "line")


def accepted_docs(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNull()).select("src_file", *STG_SONGS.columns)


def rejected_docs(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNotNull()).select("src_file", "reason", "body")


def event_delays(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object with a numeric ``ts``: event time (``t``), and
    delay in seconds between the event and the arrival of its file."""
    v = parsed(F.col("line"))
    ts_text = F.try_variant_get(v, "$['ts']", "string")
    ms = valid_millis(ts_text.try_cast(T.DecimalType(38, 6)).try_cast(T.LongType()))
    d = lines.select(F.col("arrived"), ms.alias("ts_ms")).where(F.col("ts_ms").isNotNull())
    delay = (F.unix_micros(F.col("arrived")) - F.col("ts_ms") * 1000) / F.lit(1_000_000.0)
    return d.select(epoch_millis(F.col("ts_ms")).alias("t"), delay.alias("delay_seconds"))


def top_level_keys(docs: DataFrame) -> DataFrame:
    """(src_file, key_name, is_null) for every top-level key of every document that is
    one JSON object."""
    objs = docs.select("src_file", parsed(F.col("body")).alias("_v")).where(F.col("_v").isNotNull())
    exploded = objs.lateralJoin(objs.sparkSession.tvf.variant_explode(F.col("_v").outer()))
    return exploded.select("src_file", F.col("key").alias("key_name"), F.is_variant_null("value").alias("is_null"))


__all__ = [
    "LoadRejected", "is_blank", "parsed", "path_list", "load_log_lines", "load_song_docs", "read_text_folder",
    "load_log_folder", "load_song_folder",
    "assess_log_lines", "assess_song_docs", "accepted_lines", "rejected_lines", "accepted_docs",
    "rejected_docs", "event_delays", "top_level_keys",
]

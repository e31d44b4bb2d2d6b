"""Conversion rules against Python's own arithmetic on random values: decimal rounding
half away from zero, narrowing, epoch milliseconds and calendar parts."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starhouse.plans.star import time_parts
from starhouse.sources.staging import stage_events


def test_rounding_and_calendar_match_python(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        places = rnd.randint(0, 8)
        length = round(rnd.uniform(-1000, 1000), places)
        if i % 7 == 0:                                     # exact halves at the sixth place
            length = float(f"{rnd.randint(-99999, 99999) / 100000:.5f}5")
        ts = rnd.randint(0, 4_102_444_800_000)            # 1970 to 2100
        rows.append((i, length, ts))
    df = spark.createDataFrame(rows, "i int, length double, ts bigint")
    staged = stage_events(df.select("length", "ts", F.col("i").cast("long").alias("sessionId")))
    parts = time_parts(F.col("ts"))
    got = {r.sessionId: r for r in staged.select(
        "sessionId", "length", F.col("length").cast("decimal(18,0)").alias("narrow"),
        *[c.alias(n) for n, c in parts.items() if n != "start_time"], "ts").collect()}
    for i, length, ts in rows:
        r = got[i]
        want5 = Decimal(repr(length)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
        assert r.length == want5, (length, r.length, want5)
        assert r.narrow == want5.quantize(Decimal("1"), rounding=ROUND_HALF_UP)
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
        assert r.ts == when
        assert (r.hour, r.day, r.month, r.year) == (when.hour, when.day, when.month, when.year)
        assert r.week == when.isocalendar()[1]
        assert r.weekday == when.isoweekday() % 7

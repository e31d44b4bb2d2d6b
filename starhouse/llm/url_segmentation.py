"""URL filters: rules first, then a naive Bayes classifier over the words of a URL.

Host names run words together, as in ``cheappills``.  How many hosts use each URL part tells
how to split them: Viterbi picks the split with the most likely words, and may leave stretches
between them unknown.  A multinomial
naive Bayes model then scores the words of host and path.  It is trained on the same URLs,
where those that hold one of a few telling words serve as examples of unwanted ones.

All tables here grow with the number of distinct URL parts, and are joined, not broadcast,
unless Spark finds them small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Longest word looked for in a part.
LONGEST_WORD = 24
#: What each letter of an unknown word takes from its score.
UNKNOWN_LETTER = math.log(10)
#: Words that mark a URL as unwanted when the classifier is trained.
UNWANTED = ("adult", "bets", "casino", "gambling", "pills", "porn", "sex", "spam", "viagra", "xxx")


class Rule(NamedTuple):
    """``action`` is allow or block; ``pattern`` is a host, a slash and the start of a path."""

    action: str
    pattern: str


SITE_RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
              Rule("block", "net/es/"), Rule("block", "net/fr/"))


#: Host and path of a URL, from the first ``://`` on.
HOST_AND_PATH = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (action, pattern); NULL if none does.  The first of equals wins."""
    chosen = F.lit(None).cast("struct<action:string,pattern:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.pattern)):
        name, slash, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(rule.action).alias("action"), F.lit(rule.pattern).alias("pattern"))).otherwise(chosen)
    return chosen


def url_parts(host: Column, path: Column) -> Column:
    """Runs of letters in host and path, in lower case."""
    return F.regexp_extract_all(F.lower(F.concat(host, F.lit("/"), path)), F.lit(r"\p{L}+"), 0)


def segmented(parts: DataFrame) -> DataFrame:
    """For rows of (part, n), how many hosts use each URL part: (part, words), its most likely split.

    What only one host uses may be a name without words of its own, so it counts as unknown,
    the less likely the longer it is.  So do stretches that are no part anywhere."""
    total = max(parts.agg(F.sum("n")).first()[0] or 1, 10)
    unknown = math.log(10 / total)
    inside = F.flatten(F.transform(F.sequence(F.lit(0), F.length("part") - 1), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("part") - i)),
        lambda n: F.struct(i.alias("at"), F.substring("part", i + 1, n).alias("word")))))
    words = parts.select(F.col("part").alias("word"), F.when(F.col("n") > 1, F.log(F.col("n") / total)).otherwise(
        unknown - F.length("part") * UNKNOWN_LETTER).alias("score"))
    found = (parts.select("part", F.explode(inside).alias("x")).select("part", "x.*").join(words, "word")
             .groupBy("part").agg(F.collect_list(F.struct("at", "word", "score")).alias("found")))

    @F.arrow_udf("array<string>")
    def best_split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for parts, found in batches:
            yield pa.array([viterbi(p, f, unknown) for p, f in zip(parts.to_pylist(), found.to_pylist())], pa.list_(pa.string()))

    return parts.select("part").join(found, "part").select("part", best_split("part", "found").alias("words"))


def viterbi(part: str, found: list[dict], unknown: float) -> list[str]:
    """The split of ``part`` into known words and unknown stretches with the highest sum of scores.

    An unknown stretch scores ``unknown``, less UNKNOWN_LETTER for each letter."""
    known: dict[int, list[tuple[int, float]]] = {}
    for x in found:
        known.setdefault(x["at"], []).append((x["at"] + len(x["word"]), x["score"]))
    best, begins = [0.0] + [-math.inf] * len(part), [0] * (len(part) + 1)
    stretch, begin = -math.inf, 0
    for at in range(len(part)):
        if best[at] + unknown > stretch:
            stretch, begin = best[at] + unknown, at
        stretch -= UNKNOWN_LETTER
        if stretch > best[at + 1]:
            best[at + 1], begins[at + 1] = stretch, begin
        for end, score in known.get(at, ()):
            if best[at] + score > best[end]:
                best[end], begins[end] = best[at] + score, at
    words, end = [], len(part)
    while end:
        words.append(part[begins[end]:end])
        end = begins[end]
    return words[::-1]


def part_scores(urls: DataFrame, unwanted: Sequence[str] = UNWANTED) -> tuple[DataFrame, float]:
    """Naive Bayes over URLs of (key, host, parts): (part, score), the log odds of unwanted to wanted that a part adds,
    and the log odds before any part is seen."""
    exploded = urls.select("key", F.explode("parts").alias("part"))
    used = urls.select("host", F.explode("parts").alias("part")).distinct()
    words = stored(segmented(used.groupBy("part").agg(F.count(F.lit(1)).alias("n"))), "url-words")
    telling = words.select("part", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))).alias("told"))
    marked = exploded.join(telling, "part").groupBy("key").agg(F.max("told").alias("bad"), F.collect_list("part").alias("parts"))
    by_class = stored(marked.select(F.explode("parts").alias("part"), "bad").groupBy("part").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")), "url-classes")
    counts = by_class.join(words, "part").select(F.explode("words").alias("word"), "bad", "good").groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    n = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("words")).first()
    docs = marked.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()
    odds = (F.log((F.col("bad") + 1) / ((n["bad"] or 0) + n["words"] + 1)) - F.log((F.col("good") + 1) / ((n["good"] or 0) + n["words"] + 1)))
    scored = words.select("part", F.explode("words").alias("word")).join(counts.select("word", odds.alias("odds")), "word")
    return scored.groupBy("part").agg(F.sum("odds").alias("score")), math.log((docs["bad"] + 1) / (docs["good"] + 1))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: key, host, path, ``rule``, ``score`` of the classifier and ``verdict``.

    A rule decides if one fits, else the classifier, which blocks at even odds.  URLs without
    letters, and NULL ones, score by the share of unwanted URLs alone.  Keys must be unique."""
    host, path = url_host(F.col(url)), url_path(F.col(url))
    urls = stored(pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
                  .withColumn("parts", url_parts(F.col("host"), F.col("path"))), "urls")
    scores, prior = part_scores(urls)
    sums = (urls.select("key", F.explode("parts").alias("part")).join(scores, "part")
            .groupBy("key").agg(F.sum("score").alias("score")))
    rule = first_rule(F.col("host"), F.col("path"), rules)
    score = F.coalesce("score", F.lit(0.0)) + prior
    return urls.join(sums, "key", "left").withColumn("fit", rule).select(
        F.col("key").alias(key), "host", "path", F.col("fit.pattern").alias("rule"), score.alias("score"),
        F.coalesce("fit.action", F.when(score > 0, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with host, path, the rule that fits its URL, and the verdict."""
    return judge_urls(corpus_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")

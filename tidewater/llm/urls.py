"""URL filter: host and path rules, and character language models where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

#: Host, start of the path and verdict.  A rule holds for subdomains; the longest one decides.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Longest context in characters.
ORDER = 5
#: Characters that a URL may hold, for those that no context has shown.
ALPHABET = 128
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _by_rule(rules: list[tuple[str, str, str]], value) -> Column:
    """What ``value`` gives for the longest rule that fits the columns host and path; else null."""
    found = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(value(host, path, verdict))).otherwise(found)
    return found


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``line``: the character behind its ORDER predecessors."""
    padded = F.concat(F.lit("\x02" * ORDER), F.col("line"), F.lit("\x03"))
    at = texts.select(*keep, padded.alias("padded"), F.explode(F.expr("sequence(1, length(line) + 1)")).alias("at"))
    return at.select(*keep, F.expr(f"substring(padded, at, {ORDER + 1})").alias("gram"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Log2 ratio of a character's probability after its context, accepted over rejected.

    ``grams`` is a stored table of ``gram``, ``accept`` and ``reject`` (counts).  In each model a context of n
    characters with t different followers gives a follower its count out of n + t and hands
    the share t to the next shorter context, down to an even chance for every character, so
    the length of the context in use varies with what each model has seen.
    """
    models = ("accept", "reject")
    below = None
    for order in range(ORDER + 1):
        table = grams.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(*(F.sum(m).alias(m) for m in models))
        context = Window.partitionBy(F.expr(f"left(gram, {order})") if order else F.lit(0))
        for m in models:
            table = table.withColumn(f"{m}_n", F.sum(m).over(context)).withColumn(f"{m}_t", F.sum((F.col(m) > 0).cast("long")).over(context))
        if below is None:
            table = table.withColumns({f"{m}_below": F.lit(1 / ALPHABET) for m in models})
        else:
            table = table.withColumn("suffix", F.expr(f"right(gram, {order})")).join(below, "suffix")
        chance = {
            m: F.when(F.col(f"{m}_n") == 0, F.col(f"{m}_below")).otherwise(
                (F.col(m) + F.col(f"{m}_t") * F.col(f"{m}_below")) / (F.col(f"{m}_n") + F.col(f"{m}_t")))
            for m in models
        }
        below = table.select(F.col("gram").alias("suffix"), *(chance[m].alias(f"{m}_below") for m in models))
    return below.select(F.col("suffix").alias("gram"), F.log2(F.col("accept_below") / F.col("reject_below")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every row of (page_id, url).

    Where a rule fits, it decides.  The URLs that rules allow and block train one character
    model each (four fifths of them; digits count as one character), and every other URL is
    judged by the difference of its log-likelihoods per character.  The limit is calibrated on
    the fifth left out: it lies between the two classes' means, as many deviations from one as
    from the other.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``ratio``, the
    difference.  A null URL has an empty host and path and is judged like any that no rule
    fits; repeated rows stay.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    line = F.translate(F.concat("host", F.translate("path", _UPPER, _LOWER)), "123456789", "000000000")
    judged = saved(parts.select(
        "*", _by_rule(rules, lambda h, p, v: h + p).alias("rule"), _by_rule(rules, lambda h, p, v: v).alias("given"),
        line.alias("line"), (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("apart")), "urls")
    learning = {
        name: F.when((F.col("given") == verdict) & ~F.col("apart"), F.col("n")).otherwise(0)
        for name, verdict in (("accept", "allow"), ("reject", "block"))
    }
    lines = judged.groupBy("line", "given", "apart").agg(F.count("*").alias("n")).withColumns(learning)
    counts = saved(
        _grams(lines, "accept", "reject").groupBy("gram").agg(F.sum("accept").alias("accept"), F.sum("reject").alias("reject")), "grams")
    scored = saved(
        _grams(judged.select("line").distinct(), "line").groupBy("line", "gram").agg(F.count("*").alias("n"))
        .join(log_ratios(counts), "gram")
        .groupBy("line").agg((F.sum(F.col("n") * F.col("ratio")) / F.sum("n")).alias("ratio")), "ratios")
    rated = judged.join(scored, "line")
    classes = {r["given"]: r for r in rated.where("given is not null and apart").groupBy("given").agg(
        F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("spread")).collect()}
    limit = 0.0
    if len(classes) == 2:
        allow, block = classes["allow"], classes["block"]
        spread = allow["spread"] + block["spread"]
        share = allow["spread"] / spread if spread else 0.5
        limit = allow["mean"] - share * (allow["mean"] - block["mean"])
    verdict = F.coalesce("given", F.when(F.col("ratio") >= limit, "allow").otherwise("block"))
    return rated.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "ratio")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))

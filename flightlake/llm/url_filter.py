"""Judge page addresses by rules, then by the words in them.

Names in addresses run words together. Each name is split into the most
likely words under the word frequencies of the pages themselves; a naive
Bayes model over the words of host and path then tells unwanted pages from
others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.storage import stored
from flightlake.sources.tables import read_table


class Rule(NamedTuple):
    """Verdict for a host with its subdomains and all paths that start alike, as ``host/path``."""

    address: str
    verdict: str


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))

#: Words that mark a host as unwanted when the model is trained: gambling, adult content, drugs and link farms.
UNWANTED_WORDS = ("adult", "ads", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
LONGEST_WORD = 20
#: Words added to each class's count, spread as in all addresses, so that a rare word speaks for neither class by its rarity.
SMOOTHING = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is NULL or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest) + 1), r"^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``verdict``; else NULL. For rule lists of a configuration's size."""
    fits = []
    for rule in rules:
        name, _, start = rule.address.partition("/")
        own = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fits.append(F.when(own, F.struct(F.lit(len(rule.address)).alias("length"), F.lit(rule.address).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _names(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def _most_likely_words(total: int):
    """Viterbi over a name's characters; a string that is no word counts as rarer with every character."""

    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        out = []
        for name, entries in zip(names, known, strict=True):
            count = {} if entries is None else {e["word"]: e["n"] for e in entries}
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                choices = []
                for start in range(max(0, end - LONGEST_WORD), end):
                    word = name[start:end]
                    cost = math.log(count[word] / total) if word in count else -math.log(total) - (end - start) * math.log(10)
                    choices.append((best[start][0] + cost, start))
                best.append(max(choices))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1] : end])
                end = best[end][1]
            out.append(words[::-1])
        return pd.Series(out)

    return F.pandas_udf(split, "array<string>")


def segmented(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into ``words``, given the table ``words`` of ``word`` and its count ``n``."""
    total = words.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    names = names.select("name").distinct()
    at = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    at = at.select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    parts = at.select("name", F.substring("name", F.col("start"), F.col("size")).alias("word")).distinct()
    known = parts.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return names.join(known, "name", "left").select("name", _most_likely_words(total)("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. The longest matching rule decides; without one, the model does:
    multinomial naive Bayes over the segmented words of host and path, trained
    on all addresses, with those as unwanted whose host has one of
    ``UNWANTED_WORDS``. Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL
    if none fits), ``verdict`` and ``score``, the model's log odds of ``block``.

    Addresses that are NULL or have no ``://`` have an empty host and path; the
    share of unwanted pages alone then decides.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = judged.groupBy("host", "path").agg(F.count("*").alias("n"))
    named = addresses.select("host", "path", "n", F.explode(F.array(F.struct(F.lit("host").alias("place"), _names(F.col("host")).alias("names")), F.struct(F.lit("path").alias("place"), _names(F.col("path")).alias("names")))).alias("of"))
    named = stored(named.select("host", "path", "n", "of.place", F.explode("of.names").alias("name")), "url-names")

    text = F.regexp_replace(F.coalesce(F.col("html").cast("string"), F.lit("")), r"<[^>]*+>", " ")
    words = pages.select(F.explode(_names(text)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    listed = pages.sparkSession.createDataFrame([(w, 1) for w in UNWANTED_WORDS], "word string, n bigint")
    words = stored(words.where(F.length("word") <= LONGEST_WORD).union(listed).groupBy("word").agg(F.sum("n").alias("n")), "url-words")

    split = segmented(named, words)
    tokens = stored(named.join(split, "name").select("host", "path", "n", "place", F.explode("words").alias("word")), "url-tokens")
    unwanted = tokens.where((F.col("place") == "host") & F.col("word").isin(*UNWANTED_WORDS)).select("host").distinct().withColumn("unwanted", F.lit(True))

    labelled = tokens.join(unwanted, "host", "left")
    per_class = [F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(c) for c, own in (("block", F.col("unwanted")), ("allow", F.col("unwanted").isNull()))]
    counts = stored(labelled.groupBy("place", "word").agg(*per_class), "word-classes")
    block, allow = counts.agg(F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0))).first()
    usual = SMOOTHING * (F.col("block") + F.col("allow")) / max(block + allow, 1)
    odds = F.log((F.col("block") + usual) / (block + SMOOTHING)) - F.log((F.col("allow") + usual) / (allow + SMOOTHING))
    n_block, n_all = addresses.join(unwanted, "host", "left").agg(F.coalesce(F.sum(F.when(F.col("unwanted"), F.col("n"))), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    prior = math.log((n_block + 1) / (n_all - n_block + 1))

    scores = tokens.join(counts.select("place", "word", odds.alias("odds")), ["place", "word"]).groupBy("host", "path").agg(F.sum("odds").alias("odds"))
    score = F.coalesce("odds", F.lit(0.0)) + prior
    rule = matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return judged.join(scores, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        rule.rule.alias("rule"),
        F.coalesce(rule.verdict, F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the addresses of all pages; see ``judge_urls``."""
    return judge_urls(read_table(spark, data_dir, "pages"))

"""Blocking web addresses by rules and by the reputation of their hosts.

A host's reputation is its share of bad pages, shrunk towards that of its registered
domain, which is shrunk towards its suffix, and that towards all pages. How strongly each
level is shrunk is estimated from the data (an empirical-Bayes beta-binomial model), so a
host with few pages is judged mostly by its neighbours. A host is blocked when its pages
leave little doubt that its bad share is high. Whether a page is bad is read from its text
alone, never from its address.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.scratch import materialize

#: Verdicts for hosts (with their subdomains) and paths; the longest fitting rule wins.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "net.au", "org.au", "org.uk")
#: Symbols per character of visible text from which a page counts as bad.
NOISY_SHARE = 0.03
BLOCKED_SHARE = 0.3
#: How sure it must be that a host's bad share is above ``BLOCKED_SHARE``. In other words,
#: the share is read at the 5 % quantile of its posterior beta distribution.
CERTAINTY = 0.95
_STEPS = 80


def url_part(url: Column, part: int) -> Column:
    """Host (1, A-Z lower-cased) or path (2) of a url; empty without ``://`` or for null."""
    found = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase) if part == 1 else found


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, both null if none does; blocking wins a tie."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block")):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def page_outcome(html: Column) -> Column:
    """1 for a bad page, whose visible text is full of symbols, else 0."""
    text = F.regexp_replace(F.coalesce(html.cast("string"), F.lit("")), r"(?s)<script.*?(?:</script>|\z)|<style.*?(?:</style>|\z)|<[^>]*>", "")
    return (F.regexp_count(text, F.lit(r"[#*$%|]")) > NOISY_SHARE * F.length(text)).cast("long")


def chance_above(share: float, a: Column, b: Column) -> Column:
    """The probability that a value of the beta distribution (a, b) is above ``share``.

    The density is summed over the value's log odds, where it has one smooth peak. Steps
    are fine around the peak and reach far into both tails.
    """
    wide = F.sqrt(1 / a + 1 / b) / 4
    low, high = (wide + 0.5 / a) / 2, (wide + 0.5 / b) / 2
    split = math.log(share / (1 - share))
    log_density = lambda odds: -a * F.greatest(-odds, F.lit(0.0)) - b * F.greatest(odds, F.lit(0.0)) - (a + b) * F.log1p(F.exp(-F.abs(odds)))
    peak = F.log(a / b)

    def add(sums: Column, k: Column) -> Column:
        width = F.when(k < 0, low).when(k > 0, high).otherwise((low + high) / 2)
        odds = peak + k * width
        mass = width * F.exp(log_density(odds) - log_density(peak))
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (odds - split) / width + 0.5))
        return F.struct((sums["all"] + mass).alias("all"), (sums["above"] + mass * part).alias("above"))

    start = F.struct(F.lit(0.0).alias("all"), F.lit(0.0).alias("above"))
    return F.aggregate(F.sequence(F.lit(-_STEPS), F.lit(_STEPS)), start, add, lambda sums: sums["above"] / sums["all"])


def _strength(units: DataFrame) -> float:
    """How many pages the prior of one level weighs, from how much rates vary beyond chance."""
    row = units.agg(F.count("*").alias("g"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                    F.sum(F.col("n").cast("double") ** 2).alias("n2"), F.sum(F.col("bad").cast("double") ** 2 / F.col("n")).alias("b2")).first()
    if not row.n or not 0 < row.bad < row.n or row.g < 2:
        return 100.0
    rate = row.bad / row.n
    spread = (row.b2 - row.n * rate**2) / (rate * (1 - rate))
    likeness = (spread - (row.g - 1)) / max(1.0, row.n - row.n2 / row.n - (row.g - 1))
    return 1 / min(0.5, max(0.001, likeness)) - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, bad_share, bad_chance) from one row (host, bad 0/1) per labelled page.

    ``bad_chance`` is the probability that the host's bad share is above ``BLOCKED_SHARE``.
    Rows with a null host or outcome are ignored. Only the few sums that describe a level
    as a whole reach the driver.
    """
    hosts = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    labels = F.split("host", r"\.")
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - (k - 1)), k), ".")
    hosts = materialize(hosts.withColumn("domain", F.when(last(2).isin(*TWO_LABEL_SUFFIXES), last(3)).otherwise(last(2)))
                        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    overall = (total[1] + 0.5) / (total[0] + 1) if total[0] else 0.5

    def shrunk(prior: Column, weight: float) -> Column:
        return (F.col("bad") + weight * prior) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", shrunk(F.lit(overall), _strength(suffixes)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_share"), _strength(domains)).alias("domain_share"))
    weight = _strength(hosts)
    prior = F.col("domain_share")
    posteriors = hosts.join(domains, "domain").select("host", "n", "bad", shrunk(prior, weight).alias("bad_share"), (F.col("bad") + weight * prior).alias("a"),
                                                      (F.col("n") - F.col("bad") + weight * (1 - prior)).alias("b"))
    return posteriors.withColumn("bad_chance", chance_above(BLOCKED_SHARE, F.col("a"), F.col("b"))).drop("a", "b")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of ``pages`` (page_id, url, html).

    A fitting rule decides; otherwise the host's reputation over all pages does. A null url,
    or one without ``://``, has an empty host, which is judged like any other host. A null
    html is an empty page. Repeated rows count, and are judged, repeatedly.
    """
    rows = pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"), "html")
    known = host_reputation(rows.select("host", page_outcome(F.col("html")).alias("bad")))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_chance") > CERTAINTY, "block").otherwise("allow")
    return (rows.drop("html").join(known, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "bad_share"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the addresses of all stored pages."""
    return judged_urls(spark.read.parquet(f"{tables}/pages.parquet"))

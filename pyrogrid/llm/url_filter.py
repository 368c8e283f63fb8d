"""URL filter: fixed rules first, and a statistical reputation of hosts for the rest.

A host with three bad pages of four tells little by itself. So the share of bad pages is estimated
with beta-binomial priors: a suffix starts from the whole corpus, a registered domain from its
suffix, a host from its domain. How strongly each level holds to the one above is estimated from
how much its members differ. A host is blocked if even the lower bound of its share is well above
the whole corpus's, as how often pages count as bad depends on what the outcomes can see.
All of it is grouping and joining; only counts per host are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrogrid.llm.expressions import lower_ascii

#: Host and path prefixes with their verdicts. A rule fits its host and all subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Hosts are blocked whose odds of bad pages surely exceed the corpus's so many times; ``SURE`` is the bound in standard deviations.
MOST_ODDS, SURE = 2.0, 1.645
#: Words that spam puts in its addresses, for search engines to find.
SPAM_WORDS = """ads adult bet bets betting casino casinos escort escorts gambling jackpot pills poker porn porno replica sex slots
    spam viagra warez xxx""".split()

#: Second-level names below two-letter endings that belong to the suffix, as in co.uk.
_SHARED_SECOND = "(?:ac|co|com|edu|gov|net|org)"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, _AFTER_SCHEME, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Verdict (``value`` 0) or text (1) of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule[1].partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def junk_page(html: Column) -> Column:
    """Whether a page's visible text is junk: most words carry symbols, shout, or are table cells."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    spaces = F.length(text) - F.length(F.translate(text, " \n", ""))
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|!", ""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return F.coalesce((marks * 2 > spaces) | (capitals * 2 > F.length(text)), F.lit(False))


def spam_address(url: Column) -> Column:
    """Whether one of ``SPAM_WORDS`` stands in the host or path, between anything but letters."""
    address = F.concat_ws("/", url_host(url), lower_ascii(url_path(url)))
    return address.rlike(rf"(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")


def host_reputation(outcomes: DataFrame, sure: float = SURE) -> DataFrame:
    """(host, bad_share, bad_share_low, corpus_share) from ``outcomes`` (host, bad): one row for each labelled page.

    Ports and user names don't count as part of a host here. Pages without an outcome are left out.
    """
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    suffix = F.regexp_extract("name", rf"(?:^|\.)({_SHARED_SECOND}\.[a-z]{{2}}|[^.]*)$", 1)
    hosts = outcomes.filter("bad is not null").groupBy("host").agg(
        F.sum(F.col("bad").cast("double")).alias("bad"), F.count("*").cast("double").alias("n"))
    hosts = hosts.withColumn("name", name).withColumn("suffix", suffix)
    beside = F.expr("substr(name, 1, greatest(length(name) - length(suffix) - 1, 0))")
    hosts = hosts.withColumn("domain", F.concat_ws(".", F.substring_index(beside, ".", -1), "suffix"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    whole = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("corpus_share"))

    def shrink(level: DataFrame, above: DataFrame, on: list[str]) -> DataFrame:
        """Add ``strength``, the weight of the prior in pages, and ``share``, the posterior mean."""
        level = level.join(above, on) if on else level.join(F.broadcast(above))  # one row
        # Method of moments: what the shares vary beyond chance is the prior's own variance.
        square, chance = F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2), F.col("prior") * (1 - F.col("prior"))
        moments = level.agg(square.alias("square"), F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("weighted"))
        excess = F.greatest((F.col("square") - F.col("chance")) / F.greatest(F.col("weighted") - F.col("chance"), F.lit(1e-9)), F.lit(0.0))
        strength = F.least(F.greatest(1 / F.greatest(excess, F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1000.0))
        level = level.join(F.broadcast(moments.select(strength.alias("strength"))))
        return level.withColumn("share", (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength")))

    suffixes = shrink(suffixes, whole.withColumnRenamed("corpus_share", "prior"), []).select("suffix", F.col("share").alias("prior"))
    domains = shrink(domains, suffixes, ["suffix"]).select("domain", F.col("share").alias("prior"))
    hosts = shrink(hosts, domains, ["domain"])
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    low = F.greatest(F.col("share") - sure * spread, F.lit(0.0))
    return hosts.join(F.broadcast(whole)).select("host", F.col("share").alias("bad_share"), low.alias("bad_share_low"), "corpus_share")


def filter_urls(pages: DataFrame, bad: Column, rules: Sequence[tuple[str, str]] = RULES, most_odds: float = MOST_ODDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share_low) for each row of ``pages`` (page_id, url).

    ``bad`` is an expression over ``pages`` for a page's outcome, or null for none. The longest fitting
    rule decides; without one, a page is blocked if the odds of a bad page on its host are surely over
    ``most_odds`` times those in the corpus. A null url, or one without ``://``, has an empty host and path.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), bad.alias("bad"))
    judged = judged.join(host_reputation(judged), "host", "left")
    host, path = F.col("host"), F.col("path")
    low, usual = F.col("bad_share_low"), F.col("corpus_share")
    learned = F.when(low * (1 - usual) > most_odds * usual * (1 - low), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", matching_rule(host, path, rules, 1).alias("rule"),
                         F.coalesce(matching_rule(host, path, rules, 0), learned).alias("verdict"), "bad_share_low")

"""URL filter: fixed allow and block rules, then host reputations by empirical Bayes.

A page's outcome is the quality label of the document it holds, whose id is the last number of the
path. The fixed rules are no evidence about pages and give no outcomes.

Outcomes are summed per host. A host with few of them says little, so its share of good pages is
shrunk towards that of its registered domain, which is shrunk towards its suffix, and that towards
all pages. How strongly is estimated at each level from how much the
shares differ there (beta-binomial, by moments). A prior counts for no more pages than its own
level has evidence for, so a host under an unseen suffix stays uncertain. A host is blocked only
when even the upper bound of its posterior share is below ``min_good``.

A NULL url, or one without ``://``, has an empty host and path; such pages share one reputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host and path prefix). A rule covers its host and all subdomains; the longest wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Suffixes of more than one label under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case, port and user kept) and path without query and fragment."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(after, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the page, or NULL."""
    fits = []
    for verdict, rule in rules:
        name, prefix = rule.split("/", 1)
        covers = (F.concat(F.lit("."), host).endswith("." + name)) & path.startswith("/" + prefix)
        fits.append(F.when(covers, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _levels(host: Column) -> dict[str, Column]:
    """Suffix and registered domain of a host."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    long = F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES)
    return {
        "suffix": F.when(long, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1)),
        "domain": F.when(long, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)),
    }


def _strength(units: DataFrame) -> float:
    """Prior strength in pages: units that differ more than chance lean less on their parent."""
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.col("pages") * F.pow(F.col("good") / F.col("pages") - F.col("prior"), 2) / spread - 1
    row = units.filter("pages > 1 and prior > 0 and prior < 1").agg(F.sum(excess).alias("excess"), F.sum(F.col("pages") - 1).alias("pairs")).first()
    alike = min(0.95, max(0.002, row["excess"] / row["pairs"])) if row["pairs"] else 0.1
    return 1 / alike - 1


def host_reputations(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Per host: posterior mean share of good pages and its upper bound.

    ``outcomes`` has ``host`` and ``good`` (1, 0, or NULL for a page without a label), so hosts
    without labels are rated too, by their domain.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("pages"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    hosts = hosts.withColumns(_levels(F.col("host")))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    prior = ((total["good"] or 0) + 1) / ((total["pages"] or 0) + 2)
    rated = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        units = hosts.groupBy(level, *([parent] if parent else [])).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        if parent:
            above = rated.select(parent, F.col("mean").alias("prior"), F.col("weight").alias("evidence"))
            units = units.join(above, parent)
        else:
            units = units.withColumns({"prior": F.lit(prior), "evidence": F.lit(float((total["pages"] or 0) + 2))})
        strength = _strength(units)
        leaning = 1 / (1 / F.lit(strength) + 1 / F.col("evidence"))
        rated = units.withColumn("weight", F.col("pages") + leaning).withColumn(
            "mean", (F.col("good") + leaning * F.col("prior")) / F.col("weight"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return rated.select("host", "pages", "mean", F.least(F.lit(1.0), F.col("mean") + z * deviation).alias("upper"))


def page_outcomes(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per page ``host`` and ``good``, the label of the document it holds, NULL without one.

    If a document has several labels, the highest holds.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("held")).agg(F.max("quality").cast("int").alias("good"))
    held = F.regexp_extract("path", r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")
    return parsed.select("host", held.alias("held")).join(known, "held", "left").select("host", "good")


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES, min_good: float = 0.5) -> DataFrame:
    """Per page: host, path, the rule that decides it (else NULL) and the verdict.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The reputations that labelled pages
    give their hosts, domains and suffixes decide the pages without a rule.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputations(page_outcomes(parsed, labels))
    by_host = F.when(F.col("upper") < min_good, "block").otherwise("allow")
    return ruled.join(known, "host").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), by_host).alias("verdict"), F.col("mean").alias("reputation"), "upper",
    )

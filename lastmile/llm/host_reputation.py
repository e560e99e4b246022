"""URL filtering by rules and by the reputation of hosts, learnt from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule that fits; rules are (verdict, host and path start)."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(action)).otherwise(verdict)
    return name, verdict


def site_levels(host: Column, double_suffixes: Sequence[str]) -> dict[str, Column]:
    """A host, its registered domain and its public suffix.

    The suffix is the last label, or the last two where these are in ``double_suffixes``.
    """
    two = F.substring_index(host, ".", -2)
    double = two.isin(*double_suffixes) if double_suffixes else F.lit(False)
    return {
        "suffix": F.when(double, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(double, F.substring_index(host, ".", -3)).otherwise(two),
        "host": host,
    }


def host_reputation(outcomes: DataFrame, double_suffixes: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Expected share of bad pages of hosts, and its deviation, by all that labelled pages tell.

    ``outcomes`` has ``host`` and ``bad`` (boolean) for each labelled page. Shares follow a beta
    distribution at each level. The expected share of a suffix is drawn towards that of all
    pages, a domain's towards its suffix's and a host's towards its domain's, by a weight in
    pages that the corpus itself gives: the less the shares at a level differ beyond chance,
    the more they are drawn together. ``mean`` and ``deviation`` are those of the posterior.

    Returns a frame for each of ``LEVELS``, keyed by its name: for labelled hosts, for other hosts
    of a domain with labelled pages, and for hosts of other domains of a suffix with such pages.
    The deviation of the last two includes how much shares differ at the levels below.
    """
    levels = site_levels(F.col("host"), double_suffixes)
    counts = (
        outcomes.where(F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
        .withColumns({k: v for k, v in levels.items() if k != "host"})
    )
    counts = stage(counts, "llm/host-outcomes")
    total = counts.agg(((F.sum("bad") + 1) / (F.sum("pages") + 2)).alias("mean_all"))
    prior, above = total, "mean_all"
    keys: list[str] = []
    found: dict[str, DataFrame] = {}
    for level in LEVELS:
        keys.append(level)
        own = counts.groupBy(*keys).agg(F.sum("pages").alias("n"), F.sum("bad").alias("k"))
        own = own.join(F.broadcast(prior)) if len(keys) == 1 else own.join(prior, keys[:-1])
        mean = F.col(above)
        # Spread of the shares beyond that of chance, as a share of the largest possible spread.
        chance = mean * (1 - mean)
        excess = F.sum(F.pow(F.col("k") - F.col("n") * mean, 2) - F.col("n") * chance)
        spread = own.agg((excess / F.sum(F.col("n") * (F.col("n") - 1) * chance)).alias("rho"))
        rho = F.least(F.greatest(F.coalesce("rho", F.lit(0.0)), F.lit(0.001)), F.lit(0.5))
        spread = F.broadcast(spread.select(rho.alias("rho")))
        # Hosts without pages at this level: their own share is spread around that of the level above.
        share, variance = F.col("mean"), F.col("variance")
        wider = variance + F.col("rho") * (share * (1 - share) - variance)
        found = {k: v.join(spread).select(k, "mean", wider.alias("variance")) for k, v in found.items()}
        weight = (1 - F.col("rho")) / F.col("rho")
        bad, good = F.col("k") + weight * mean, F.col("n") - F.col("k") + weight * (1 - mean)
        pages, here = bad + good, f"mean_{level}"
        own = own.join(spread).select(*keys, (bad / pages).alias(here), (bad * good / (pages * pages * (pages + 1))).alias("variance"))
        found[level] = own.select(level, F.col(here).alias("mean"), "variance")
        prior, above = own.drop("variance"), here
    return {k: v.select(k, "mean", F.sqrt("variance").alias("deviation")) for k, v in found.items()}


def bad_hosts(hosts: DataFrame, reputation: dict[str, DataFrame], worst: float, deviations: float, double_suffixes: Sequence[str]) -> DataFrame:
    """Those of the distinct ``hosts`` whose share of bad pages is surely over ``worst``.

    The closest level with labelled pages decides: the host, else its domain, else its suffix.
    """
    judged = hosts.select(*[v.alias(k) for k, v in site_levels(F.col("host"), double_suffixes).items()])
    for level, known in reputation.items():
        bad = F.col("mean") - deviations * F.col("deviation") > worst
        known = known.select(level, bad.alias(f"_{level}"))
        judged = judged.join(F.broadcast(known) if level == "suffix" else known, level, "left")
    return judged.where(F.coalesce(*[f"_{level}" for level in reversed(LEVELS)])).select("host")


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    worst: float = 0.5,
    deviations: float = 1.645,
    double_suffixes: Sequence[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Whether to use each page, by its URL.

    The longest of ``rules`` that fits decides. Otherwise a page is blocked when its host's share
    of bad pages is surely over ``worst``: the posterior mean less ``deviations`` standard
    deviations. A host without labelled pages is judged by its registered domain, or else by its
    public suffix, and allowed if these have none either. Returns the id, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` for every row. Null URLs and those without
    ``://`` have an empty host and path. Other columns are ignored.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).cast("string").alias("_url"))
    urls = urls.select(id_col, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
    surely = bad_hosts(urls.select("host").distinct(), host_reputation(outcomes, double_suffixes), worst, deviations, double_suffixes)
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("_bad"), F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(surely.select("host", F.lit(True).alias("_bad")), "host", "left").select(
        id_col, "host", "path", name.alias("rule"), F.coalesce(verdict, by_host).alias("verdict")
    )


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages: those whose article is the text of a labelled document.

    Text and article are compared by their letters. A page is bad if a document with its text
    is toxic or of low quality. Returns ``host`` and ``bad``.
    """
    def letters(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, r"\P{L}+", ""))

    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    known = (
        documents.select("doc_id", letters(F.col("text")).alias("letters"))
        .join(marks, "doc_id")
        .groupBy("letters")
        .agg(F.max("bad").alias("bad"))
    )
    article = F.regexp_extract("html", r"(?s)<article>(.*?)</article>", 1)
    shown = F.regexp_replace(article, r"(?s)<h1>.*?</h1>|<[^>]*>|&[#\w]+;", "")
    return (
        pages.where(article != "")
        .select(host_of(F.col("url")).alias("host"), letters(shown).alias("letters"))
        .join(known, "letters")
        .select("host", "bad")
    )

"""URL filtering by rules and by an empirical-Bayes reputation of hosts.

Rules come first: the longest that fits a page decides.  Every other page is
judged by its host's share of bad pages.  Few pages of a host are labelled, so
that share is shrunk: the suffix (`com`) is drawn towards the whole web, the
registered domain towards its suffix and the host towards its domain, each by
a beta-binomial prior whose strength follows from how much the groups of that
level differ.  A host is blocked when even the lower bound of its posterior
share of bad pages passes the limit, so a few unlucky pages block nobody.

Defined results: a null URL or one without `://` has an empty host and path,
fits no rule and is judged by the overall prior.  Without any labels every
page that no rule fits is allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.tables import ascii_lower, read_corpus, save

#: The house list: (host, path prefix, verdict).
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Labels under which countries register domains, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gob", "gov", "govt", "mil", "ne", "net", "or", "org", "sch")
#: Labelled pages that the weakest and the strongest prior are worth.
PRIOR_PAGES = (2.0, 10_000.0)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    pick = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return ascii_lower(pick(1)), pick(2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct(rule, verdict), else null."""
    tests = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
             for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*tests)


def _shrink(groups: DataFrame, key: str, parents: DataFrame, parent: str | None) -> DataFrame:
    """Posterior share of bad pages per group, given its parent's share as prior mean.

    groups: key, parent, n, bad.  parents: parent, share.
    """
    total = F.sum("n")
    mean = F.sum("bad") / total
    rate = F.col("bad") / F.col("n")
    spread = F.sum(F.col("n") * rate * rate) / total - mean * mean
    noise = mean * (1 - mean) * F.count_if(F.col("n") > 0) / total
    # Variance between groups beyond what chance alone gives them.
    between = F.greatest(spread - noise, F.lit(1e-9))
    strength = groups.where("n > 0").agg(
        F.coalesce(F.least(F.greatest(mean * (1 - mean) / between - 1, F.lit(PRIOR_PAGES[0])),
                           F.lit(PRIOR_PAGES[1])), F.lit(PRIOR_PAGES[0])).alias("weight"))
    joined = groups.join(parents, parent) if parent else groups.crossJoin(F.broadcast(parents))
    pages = F.col("n") + F.col("weight")
    # The aggregates above have exactly one row each.
    return joined.crossJoin(F.broadcast(strength)).select(
        key, ((F.col("bad") + F.col("weight") * F.col("share")) / pages).alias("share"),
        pages.alias("pages"))


def last_labels(n: int) -> Column:
    """The last n labels of `host`, where a country's suffix such as co.uk counts as one."""
    shared = F.col("host").rlike(rf"(?:^|\.)(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")
    return F.when(shared, F.substring_index("host", ".", -n - 1)).otherwise(F.substring_index("host", ".", -n))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of bad pages: host, share, pages (its weight).

    hosts: one column `host`.  outcomes: host, n (labelled pages), bad.
    """
    seen = (outcomes.select("host", "n", "bad")
            .unionByName(hosts.select("host", F.lit(0).alias("n"), F.lit(0).alias("bad")))
            .groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
            .withColumn("domain", last_labels(2)).withColumn("suffix", last_labels(1)))
    seen = save(seen, "host-outcomes")
    add_up = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = add_up(seen, "domain", "suffix")
    suffixes = add_up(domains, "suffix")
    web = suffixes.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias("share"))
    of_suffix = _shrink(suffixes, "suffix", web, None).select("suffix", "share")
    of_domain = _shrink(domains, "domain", of_suffix, "suffix").select("domain", "share")
    return _shrink(seen, "host", of_domain, "domain")


def filter_urls(pages: DataFrame, outcomes: DataFrame,
                rules: Sequence[tuple[str, str, str]] = RULES,
                max_bad_share: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Judge each page: page_id, host, path, rule, verdict, bad_share.

    outcomes: host, n (labelled pages), bad.  A host is blocked when its
    posterior mean less `deviations` standard deviations exceeds `max_bad_share`.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputation(parts.select("host").distinct(), outcomes)
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + 1))
    known = save(known.select("host", F.col("share").alias("bad_share"),
                              (F.col("share") - deviations * deviation > max_bad_share).alias("bad_host")),
                 "host-reputation")
    return (parts.join(known, "host", "left")
            .withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("bad_host"), "block").otherwise("allow"))
                    .alias("verdict"), "bad_share"))


def labelled_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of hosts from pages whose article is a labelled document: host, n, bad.

    A page is bad when the document was marked as poor or toxic.  Articles and
    documents are compared by a hash of their characters without white space.
    """
    def bare(text: Column) -> Column:
        text = F.regexp_replace(text, r"\s+", "")
        return F.when(text != "", F.xxhash64(text))

    marks = (labels.groupBy("doc_id")
             .agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
             .where("doc_id IS NOT NULL AND bad IS NOT NULL"))
    marked = (documents.select("doc_id", bare(F.col("text")).alias("content")).join(marks, "doc_id")
              .groupBy("content").agg(F.max("bad").alias("bad")))
    article = F.regexp_extract("html", r"(?s)<article[^>]*>(?:\s*<h1[^>]*>.*?</h1>)?(.*?)</article>", 1)
    plain = F.regexp_replace(article, r"<[^>]*>", "")
    for mark, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"),
                       ("&amp;", "&")):
        plain = F.replace(plain, F.lit(mark), F.lit(char))
    host, _ = url_parts(F.col("url"))
    shown = (pages.select(host.alias("host"), bare(plain).alias("content"))
             .groupBy("content", "host").agg(F.count(F.lit(1)).alias("n")))
    return (shown.join(marked, "content").groupBy("host")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("bad")).alias("bad")))


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by the house rules and its host's reputation."""
    pages, documents, labels = (read_corpus(spark, base_dir, t) for t in ("pages", "documents", "labels"))
    return filter_urls(pages, labelled_outcomes(pages, documents, labels))

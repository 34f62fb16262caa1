"""Allow or block pages by their URL: explicit rules first, then the reputation of the host.

Reputation is empirical Bayes. The share of bad pages in a suffix, a registered domain and a host each
get a beta prior that is centred on the estimate one level up. How strong that prior is at each level
is estimated from how much the level's groups differ. Everything is in built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from faretide.llm.stages import salted_join, store
from faretide.operators.joins import join_lookup

# Common public suffixes of two labels. Any other host's suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
# The range of a prior's strength, in labelled pages. The weakest is that of a uniform prior.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; empty if there is none."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate alpha + beta of the beta prior from how far groups with the same `parent` differ in `bad` / `labelled`.

    This is the analysis-of-variance estimator of the correlation within groups, 1 / (strength + 1).
    Where the groups say nothing about it, the prior is the weakest.
    """
    bad = col("bad").cast("double")
    labelled = col("labelled").cast("double")
    families = (
        groups.filter(labelled > 0)
        .groupBy("parent")
        .agg(
            count("*").alias("groups"),
            F.sum(bad * bad / labelled).alias("explained"),
            F.sum(labelled * labelled).alias("squares"),
            F.sum(bad).alias("bad"),
            F.sum(labelled).alias("labelled"),
        )
    )
    between, between_freedom, within, within_freedom, weight = families.agg(
        F.sum(col("explained") - bad * bad / labelled),
        F.sum(col("groups") - 1),
        F.sum(bad - col("explained")),
        F.sum(labelled - col("groups")),
        F.sum(labelled - col("squares") / labelled),
    ).first()
    if not between_freedom or not within_freedom:
        return WEAKEST_PRIOR
    noise = within / within_freedom
    spread = (between - noise * between_freedom) / weight
    return (
        min(max(noise / spread, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if spread > 0
        else STRONGEST_PRIOR
    )


def _posterior(prior_rate: Column, strength: Column) -> list[Column]:
    evidence = strength + col("labelled")
    return [
        ((strength * prior_rate + col("bad")) / evidence).alias("bad_rate"),
        evidence.alias("evidence"),
    ]


def _roll_up(groups: DataFrame, parent: Column) -> DataFrame:
    """The next level up. Its `group_size` is the number of its children."""
    counts = (
        F.sum("bad").alias("bad"),
        F.sum("labelled").alias("labelled"),
        count("*").alias("group_size"),
    )
    return store(
        groups.groupBy(col("parent").alias("name"))
        .agg(*counts)
        .withColumn("parent", parent)
    )


def _shrink_to_parent(groups: DataFrame, parents: DataFrame) -> DataFrame:
    """Add each group's posterior. A prior is never more certain than the parent's estimate that it is centred on."""
    priors = parents.select(
        col("name").alias("parent"), "bad_rate", "evidence", "group_size"
    )
    strength = 1 / (1 / estimate_prior_strength(groups) + 1 / col("evidence"))
    joined = salted_join(
        groups.withColumnRenamed("group_size", "children"), priors, ["parent"], "name"
    )
    own = "name", "parent", "bad", "labelled", col("children").alias("group_size")
    return store(joined.select(*own, *_posterior(col("bad_rate"), strength)))


@dataclass(frozen=True)
class UrlFilter:
    """Blocks a host when its share of bad pages is above `max_bad_rate` with the given `confidence`.

    The bound is that of a normal distribution with the posterior's mean and variance. A host without
    labelled pages has the reputation of its domain, and without any labels nothing is blocked.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES

    def judge(
        self, pages: DataFrame, rules: DataFrame, outcomes: DataFrame
    ) -> DataFrame:
        """One row per page: page_id, host, path, rule, verdict, domain, bad_rate and bad_rate_bound.

        `rules` has the columns verdict, host and path. A rule fits its host and all subdomains, if the
        URL's path starts with its own. The longest rule wins, and `block` wins a tie. Pages that no rule
        fits are judged by `reputations`. A null or malformed URL has the empty host, which is judged
        like any other. Repeated pages are each returned, and further columns are not read.
        """
        url = col("url")
        located = store(
            pages.select(
                "page_id", url_host(url).alias("host"), url_path(url).alias("path")
            )
        )
        reputations = self.reputations(located, outcomes)
        hosts = reputations.join(_rules_by_host(reputations, rules), "host", "left")
        judged = salted_join(
            located, hosts, ["host"], struct("page_id", "path"), sizes=reputations
        )

        best = array_max(
            F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
        )
        by_reputation = when(
            col("bad_rate_bound") > self.max_bad_rate, "block"
        ).otherwise("allow")
        return judged.withColumn("best", best).select(
            "page_id",
            "host",
            "path",
            col("best.name").alias("rule"),
            coalesce("best.verdict", by_reputation).alias("verdict"),
            "domain",
            "bad_rate",
            "bad_rate_bound",
        )

    def reputations(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """One row for each `host` of `pages` or of `outcomes`, with its posterior `bad_rate` and lower bound.

        `outcomes` has a row per labelled page, with its `url` and a boolean `bad`; null is no label.
        `group_size` is the host's number of rows in `pages`.
        """
        seen = pages.select(
            "host", lit(None).cast("boolean").alias("bad"), lit(1).alias("pages")
        )
        labelled = outcomes.select(
            url_host(col("url")).alias("host"), "bad", lit(0).alias("pages")
        )
        hosts = store(
            seen.unionByName(labelled)
            .groupBy(col("host").alias("name"))
            .agg(
                count_if("bad").alias("bad"),
                count("bad").alias("labelled"),
                F.sum("pages").alias("group_size"),
            )
            .withColumn("parent", self.registered_domain(col("name")))
        )
        domains = _roll_up(hosts, self.suffix(col("name")))
        suffixes = _roll_up(domains, lit(""))
        estimates = _roll_up(suffixes, lit("")).select(
            "*", *_posterior(lit(0.5), lit(WEAKEST_PRIOR))
        )
        for level in (suffixes, domains, hosts):
            estimates = _shrink_to_parent(level, estimates)

        rate = col("bad_rate")
        margin = NormalDist().inv_cdf(self.confidence) * sqrt(
            rate * (1 - rate) / (col("evidence") + 1)
        )
        named = estimates.withColumnsRenamed({"name": "host", "parent": "domain"})
        return named.withColumn("bad_rate_bound", greatest(rate - margin, lit(0.0)))

    def registered_domain(self, host: Column) -> Column:
        """The public suffix and one more label, without user or port. An IP address is its own domain."""
        bare = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
        has_long_suffix = substring_index(bare, ".", -2).isin(*self.two_label_suffixes)
        return (
            when(_is_ip_address(bare), bare)
            .when(has_long_suffix, substring_index(bare, ".", -3))
            .otherwise(substring_index(bare, ".", -2))
        )

    @staticmethod
    def suffix(domain: Column) -> Column:
        """A registered domain without its first label. All IP addresses share the empty suffix."""
        return when(_is_ip_address(domain), "").otherwise(
            regexp_replace(domain, r"\A[^.]*\.", "")
        )


def _is_ip_address(host: Column) -> Column:
    return host.rlike(r"\A(?:\[|[0-9.]+\z)")


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host, the `rules` of itself and of the domains above it, as structs that sort by precedence."""
    rules = (
        rules.select("verdict", col("host").alias("ending"), "path").dropna().distinct()
    )
    most_labels = rules.agg(F.max(size(split("ending", r"\.")))).first()[0] or 1
    endings = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, most_labels + 1)))
    )
    name = concat("ending", "path")
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"), "path")
    by_ending = store(rules.groupBy("ending").agg(collect_list(rule).alias("rules")))
    # Most hosts share a few endings, such as `com`, and a block list may be too long to broadcast.
    fitting = join_lookup(
        hosts.select("host", explode(endings).alias("ending")),
        by_ending,
        ["ending"],
        "inner",
    )
    return fitting.groupBy("host").agg(flatten(collect_list("rules")).alias("rules"))

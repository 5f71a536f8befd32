"""URL filtering by rules, and by path templates learned from the pages that the rules judge.

The paths of a host form a tree. A segment that few of the host's pages share, and few pages of
all hosts, is variable and becomes a wildcard, so /en/8476 turns into the template /en/*. Then
branches are merged from the last place of the paths up to the first: those that differ at this
place only, and whose shares of blocked pages do not differ from what they have together, become
one branch with a wildcard there. A template is blocked when nearly all its judged pages are, where the share is drawn
towards that of the same template on all hosts while the host has few judged pages.

Everything is grouping and equi-joins over distinct paths; no page is seen by Python.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import corpus_table, stored

#: A segment stays as it is when this share of a host's pages has it at its place, and this many.
COMMON_SHARE, COMMON_PAGES = 0.05, 5
#: Branches are alike when their shares differ by less than so many standard errors.
ALIKE_ERRORS = 2.0
#: Judged pages that the share among all hosts counts as.
PRIOR_PAGES = 5.0
#: A template is blocked from this share of blocked pages.
BLOCKED_SHARE = 0.8


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Rules of the corpus: which parts of which domains are wanted.
CORPUS_RULES = (
    UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
)


def url_host(url: str = "url") -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.locate("://", F.col(url))
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise(F.lit(""))


def first_rule(rules: Sequence[UrlRule]) -> Column:
    """The rule with the longest host and path that fits (host, path), as a struct, or null.
    The rules are a short list written by hand; they become one expression."""
    def fits(rule: UrlRule) -> Column:
        return (F.concat(F.lit("."), F.col("host")).endswith("." + rule.host) & F.col("path").startswith(rule.path))

    ordered = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)))
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return reduce(lambda rest, rule: F.when(fits(rule), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
                  .otherwise(rest), ordered, none)


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to ``paths`` (host, path, pages; one row per host and path)."""
    parts = paths.select("host", "path", "pages", F.posexplode(F.split("path", "/")).alias("place", "segment"))
    def common(*where: str) -> DataFrame:
        counts = parts.groupBy(*where, "place", "segment").agg(F.sum("pages").alias("_n"))
        level = parts.groupBy(*where, "place").agg(F.sum("pages").alias("_all"))
        return (counts.join(level, [*where, "place"]).where((F.col("_n") >= COMMON_PAGES) & (F.col("_n") >= COMMON_SHARE * F.col("_all")))
                .select(*where, "place", "segment", F.lit(True).alias("_common" if where else "_common_anywhere")))

    kept = F.coalesce("_common", "_common_anywhere", F.col("segment") == "")
    marked = (parts.join(common("host"), ["host", "place", "segment"], "left").join(common(), ["place", "segment"], "left")
              .select("host", "path", "place", F.when(kept, F.col("segment")).otherwise(F.lit("*")).alias("segment")))
    joined = marked.groupBy("host", "path").agg(F.sort_array(F.collect_list(F.struct("place", "segment"))).alias("_parts"))
    return paths.join(joined.select("host", "path", F.array_join("_parts.segment", "/").alias("template")), ["host", "path"])


def merge_branches(templates: DataFrame) -> DataFrame:
    """Add ``branch``, ``branch_judged`` and ``branch_bad`` to ``templates`` (host, template, judged,
    bad): the template after merging, and the pages of all templates merged into it.

    One round per place that ``COMMON_PAGES`` judged pages reach, so a few endless paths cost no
    rounds; over one row per template. A branch without judged pages shows no
    likeness and is not merged."""
    rows = stored(templates.withColumn("parts", F.split("template", "/")), "url-templates")
    opened = lambda place: F.transform("parts", lambda x, k: F.when(k == place, F.lit("*")).otherwise(x))
    depths = {r.depth: r.judged for r in rows.groupBy(F.size("parts").alias("depth")).agg(F.sum("judged").alias("judged")).collect()}
    reached = lambda place: sum(n for depth, n in depths.items() if depth > place) >= COMMON_PAGES
    for place in reversed([p for p in range(1, max(depths, default=0)) if reached(p)]):
        nodes = (rows.where((F.size("parts") > place) & (F.col("judged") > 0)).groupBy("host", "parts")
                 .agg(F.sum("judged").alias("_judged"), F.sum("bad").alias("_bad")).withColumn("_opened", opened(place)))
        together = nodes.groupBy("host", "_opened").agg((F.sum("_bad") / F.sum("_judged")).alias("_share"))
        error = F.sqrt(F.col("_share") * (1 - F.col("_share")) / F.col("_judged"))
        alike = (nodes.join(together, ["host", "_opened"]).where(F.abs(F.col("_bad") / F.col("_judged") - F.col("_share")) <= ALIKE_ERRORS * error)
                 .select("host", "parts", "_opened"))
        changed = F.when(F.col("judged") > 0, F.col("_opened"))
        rows = stored(rows.join(alike, ["host", "parts"], "left").withColumn("parts", F.coalesce(changed, "parts")).drop("_opened"), "url-templates")
    sums = rows.groupBy("host", "parts").agg(F.sum("judged").alias("_judged"), F.sum("bad").alias("_bad"))
    return (rows.join(sums, ["host", "parts"])
            .select("host", "template", "judged", "bad", F.array_join("parts", "/").alias("branch"),
                    *(F.when(F.col("judged") > 0, F.col(f"_{c}")).otherwise(0).alias(f"branch_{c}") for c in ("judged", "bad"))))


def template_verdicts(paths: DataFrame) -> DataFrame:
    """Per host and template of ``paths`` (host, path, pages, verdict; verdict null where no
    rule fits): ``blocked_share``, smoothed, and whether the template is blocked."""
    judged = F.when(F.col("verdict").isNotNull(), F.col("pages")).otherwise(F.lit(0))
    bad = F.when(F.col("verdict") == "block", F.col("pages")).otherwise(F.lit(0))
    branches = stored(merge_branches(paths.groupBy("host", "template").agg(F.sum(judged).alias("judged"), F.sum(bad).alias("bad"))), "url-templates")
    anywhere = branches.groupBy("template").agg(F.sum("judged").alias("_judged"), F.sum("bad").alias("_bad"))
    overall = branches.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("judged")), F.lit(0.0)).alias("_overall"))
    prior = (F.col("_bad") + PRIOR_PAGES * F.col("_overall")) / (F.col("_judged") + PRIOR_PAGES)
    share = (F.col("branch_bad") + PRIOR_PAGES * prior) / (F.col("branch_judged") + PRIOR_PAGES)
    return (branches.join(anywhere, "template").join(F.broadcast(overall)).withColumn("blocked_share", share)
            .select("host", "template", "blocked_share", (F.col("blocked_share") >= BLOCKED_SHARE).alias("blocked")))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = CORPUS_RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the ``rule`` that fits (or null), the
    ``verdict`` (allow or block) and, for pages without a rule, the ``template`` that decided.

    A url that is null or has no :// has an empty host and path, which no rule fits and whose
    template is judged like any other. Other columns are ignored.
    """
    judged = stored(pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
                    .withColumn("_found", first_rule(rules)).select("page_id", "host", "path", "_found.rule", "_found.verdict"), "url-templates")
    paths = stored(path_templates(judged.groupBy("host", "path", "verdict").agg(F.count(F.lit(1)).alias("pages"))), "url-templates")
    learned = (paths.where("verdict IS NULL").select("host", "path", "template")
               .join(template_verdicts(paths), ["host", "template"]))
    return (judged.join(learned, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "template", "blocked_share"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the urls of all pages."""
    return judge_urls(corpus_table(spark, root, "pages"))

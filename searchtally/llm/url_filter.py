"""Allowing or blocking pages by rules for their urls, and by who links to whom.

Rules decide the urls they fit.  For all others the host's standing decides:
trust flows along links from hosts that the rules mostly allow, distrust flows
back along links from hosts that they mostly block, both as personalised
PageRank over the graph of hosts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.shared import cut_lineage
from searchtally.sources.tables import read_table

# (verdict, host, path): a rule fits the host and its subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
# Share of all standing that may still change when the rounds end.
TOLERANCE = 1e-4
# A host is blocked if its distrust exceeds its trust this many times.
DISTRUST_RATIO = 1.0
LINK_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as written (``net/es/``), and its verdict; else null."""
    rule = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, counted: (source, target, links).  ``pages``
    has the columns host and html."""
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), 1)).alias("to"))
    return (linked.select(F.col("host").alias("source"), _lower(F.col("to")).alias("target"))
            .filter("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def host_standing(links: DataFrame, seeds: DataFrame, damping: float = DAMPING,
                  max_rounds: int | None = None) -> DataFrame:
    """Trust and distrust of hosts: (host, trust, distrust).

    ``links`` are those of :func:`host_links`; ``seeds`` has (kind, host), where
    kind is ``trust`` or ``distrust``.  Every seed starts a flow of 1, of which
    ``damping`` passes on at each link: forward for trust, backward for
    distrust.  Rounds go on until flows have reached every host they can and are
    settled, or for ``max_rounds``.  Hosts that no flow reaches do not occur.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source"), "links"))
    totals = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    flows = cut_lineage(both.join(totals, ["kind", "host"])
                        .select("kind", "host", "to", (damping * F.col("links") / F.col("all_links")).alias("share")))
    start = seeds.select("kind", "host", F.lit(1 - damping).alias("score"))
    scores = cut_lineage(start)
    size = F.struct(F.count("*").alias("reached"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"))
    before = scores.agg(size).first()[0]
    for _ in count() if max_rounds is None else range(max_rounds):
        passed = scores.join(flows, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = cut_lineage(start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        # Scores only ever grow from the start, so their sum tells when they are settled.
        now = scores.agg(size).first()[0]
        if now.reached == before.reached and now.total - before.total <= TOLERANCE * now.total:
            break
        before = now
    of_kind = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)) for k in ("trust", "distrust")}
    return scores.groupBy("host").agg(*[column.alias(k) for k, column in of_kind.items()])


def judge_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                rules: tuple = RULES, distrust_ratio: float = DISTRUST_RATIO) -> DataFrame:
    """Verdict on every page: (page_id, host, path, rule, verdict).

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or
    else the host's, which is blocked when its distrust is more than
    ``distrust_ratio`` times its trust.  A host no flow reaches is allowed, as
    is a url without a host.  A host seeds trust or distrust if rules allow or
    block more than half of its pages.  Null html has no links.  Repeated rows
    are judged one by one, other columns left out, and no pages give no rows.
    """
    host, path = url_host_and_path(pages[url_col])
    named = pages.select(pages[id_col].alias("page_id"), host.alias("host"), path.alias("path"), pages[html_col].alias("html"))
    rule, by_rule = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = named.select("page_id", "host", "path", rule.alias("rule"), by_rule.alias("by_rule"))
    share = {v: F.sum(F.when(F.col("by_rule") == v, 1).otherwise(0)) / F.count("*") for v in ("allow", "block")}
    seeds = cut_lineage(ruled.groupBy("host").agg(share["allow"].alias("allowed"), share["block"].alias("blocked"))
                        .filter("host <> '' and greatest(allowed, blocked) > 0.5")
                        .select(F.when(F.col("allowed") > 0.5, "trust").otherwise("distrust").alias("kind"), "host"))
    blocked = (host_standing(cut_lineage(host_links(named)), seeds)
               .filter(F.col("distrust") > distrust_ratio * F.col("trust")).select("host", F.lit("block").alias("by_host")))
    return (ruled.join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("by_rule", "by_host", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_pages(read_table(spark, base, "pages"))

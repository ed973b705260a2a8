"""Which URLs to leave out, by rules and by trees of path templates learned from labelled URLs.

Each host gets a tree of the paths seen on it. Segments that vary, such as
numbers and titles, become wildcards, so that pages of one kind share a
template. Branches whose labels do not differ significantly are merged, and a
template is rejected if nearly all of its labelled URLs are to be blocked, where
templates with few labels lean on the branch above them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brushwork.session import stored

#: A segment stays in a template if it stands at its place in this share of the host's URLs, and in this many.
CONSTANT_SHARE, CONSTANT_LEAST = 1 / 16, 5
#: Segments of a template; what follows is one more wildcard. With the share above, no tree has more than about 5,000 templates.
DEPTH = 3
WILDCARD, REST = "*", "**"
#: Branches are alike if their shares of blocked URLs are within this many standard errors.
ALIKE = 1.96
#: The branch above counts as so many labelled URLs, and a template is rejected from this share of blocked ones.
SMOOTHING, REJECTED = 2.0, 0.8
#: The URLs of one host are dealt over so many parts.
PARTS = 64

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first "://" and the path, lower-cased, and the path; both empty without "://"."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host, path = F.regexp_extract(rest, "^[^/?#]*", 0), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules (host, path, verdict) that fit, as a struct of rule and verdict; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _with_host(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add each host's columns to its URLs; the parts of a large host meet them in different tasks."""
    present = urls.select("host", "part").distinct()
    return urls.join(present.join(hosts, "host"), ["host", "part"], "left")


def _constant_segments(urls: DataFrame) -> DataFrame:
    """Per host, the segments that stay in templates, each behind its place."""
    seen = urls.select("host", F.posexplode(F.slice("segments", 1, DEPTH)).alias("place", "segment"))
    seen = seen.select("host", F.concat_ws(":", "place", "segment").alias("segment")).groupBy("host", "segment").agg(F.count("*").alias("n"))
    seen = seen.where(F.col("n") >= CONSTANT_LEAST).withColumn("part", F.pmod(F.xxhash64("segment"), F.lit(PARTS)))
    sizes = urls.groupBy("host").agg(F.count("*").alias("urls"))
    frequent = _with_host(seen, sizes).where(F.col("n") >= CONSTANT_SHARE * F.col("urls"))
    return frequent.groupBy("host").agg(F.collect_list("segment").alias("constant"))


def _template(segments: Column, constant: Column) -> Column:
    def kept(segment: Column, place: Column) -> Column:
        known = F.array_contains(constant, F.concat_ws(":", place.cast("string"), segment))
        return F.when(known, segment).otherwise(WILDCARD)

    rest = F.when(F.size(segments) > DEPTH, F.array(F.lit(REST))).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(F.transform(F.slice(segments, 1, DEPTH), kept), rest), "/")


class Branch:
    """A node of a host's tree: its labelled URLs and the branches below it, by segment."""

    def __init__(self):
        self.blocked = self.labelled = 0
        self.below: dict[str, Branch] = {}
        self.ends: list[str] = []

    def add(self, template: str, blocked: int, labelled: int) -> None:
        way = [self]
        for segment in template.split("/") if template else []:
            way.append(way[-1].below.setdefault(segment, Branch()))
        for branch in way:
            branch.blocked += blocked
            branch.labelled += labelled
        way[-1].ends.append(template)

    def alike(self, other: Branch) -> bool:
        """Whether two shares of blocked URLs may well be the same, by a two-sample test."""
        n, m = self.labelled, other.labelled
        share = (self.blocked + other.blocked + 1) / (n + m + 2)
        error = math.sqrt(share * (1 - share) * (1 / n + 1 / m))
        return abs(self.blocked / n - other.blocked / m) <= ALIKE * error

    def merge(self, other: Branch) -> None:
        self.blocked += other.blocked
        self.labelled += other.labelled
        self.ends += other.ends
        for segment, branch in other.below.items():
            if segment in self.below:
                self.below[segment].merge(branch)
            else:
                self.below[segment] = branch

    def rejected(self, above: float) -> list[str]:
        """The templates to block in this branch, given the share of blocked URLs above it."""
        share = (self.blocked + SMOOTHING * above) / (self.labelled + SMOOTHING)
        out = list(self.ends) if share >= REJECTED else []
        merged: list[Branch] = []
        with_labels = sorted((b for b in self.below.values() if b.labelled), key=lambda b: b.blocked / b.labelled)
        for branch in with_labels:
            if merged and merged[-1].alike(branch):
                merged[-1].merge(branch)
            else:
                merged.append(branch)
        for branch in merged + [b for b in self.below.values() if not b.labelled]:
            out += branch.rejected(share)
        return out


def _rejected_templates(prior: float):
    """Build one host's tree from its templates, and list those to block."""

    def judge(templates: pd.DataFrame) -> pd.DataFrame:
        root = Branch()
        for row in templates.sort_values("template").itertuples():
            root.add(row.template, row.blocked, row.labelled)
        return pd.DataFrame({"host": [templates["host"].iloc[0]], "rejected": [root.rejected(prior)]})

    return judge


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule (that decided, or null) and verdict (allow or block).

    URLs that a rule fits are judged by it, and they are the labelled ones that
    the trees of their hosts learn from. A null url has an empty host and path
    and is judged like any other. Hosts without labels lean on the share of
    blocked URLs among all labelled ones. `rules` become one expression, so they
    should be a few hundred at most.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    part = F.pmod(F.xxhash64("page_id", "path"), F.lit(PARTS))
    urls = urls.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("by"), segments.alias("segments"), part.alias("part"))
    urls = stored(urls, "urls")

    urls = _with_host(urls, _constant_segments(urls))
    urls = urls.select("page_id", "host", "path", "by", "part", _template(F.col("segments"), F.coalesce("constant", F.array().cast("array<string>"))).alias("template"))
    urls = stored(urls, "templates")

    blocked, labelled = F.count_if(F.col("by.verdict") == "block"), F.count("by")
    templates = urls.groupBy("host", "template").agg(blocked.alias("blocked"), labelled.alias("labelled"))
    totals = templates.agg(F.sum("blocked"), F.sum("labelled")).first()
    prior = (totals[0] or 0) / (totals[1] or 1)
    trees = templates.groupBy("host").applyInPandas(_rejected_templates(prior), "host string, rejected array<string>")
    judged = _with_host(urls, trees.where(F.size("rejected") > 0))
    learned = F.when(F.array_contains("rejected", F.col("template")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", learned).alias("verdict"))

"""Allow and block rules for addresses, which also reach pages under other addresses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import slices, stored
from sensorium.llm.components import connected_components

TAG = re.compile(r"<(?:link|meta)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
REFRESH = re.compile(r"\s*[\d.]*\s*[;,]\s*url\s*=\s*['\"]?([^'\"]+)", re.IGNORECASE)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages (page_id, url, html)``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its
    host and all subdomains, for paths that start with its own.  The longest one decides, and
    of equally long ones one that allows.  Pages without a rule share the verdict of their
    aliases: addresses connected by ``redirects (url, target)`` and by the canonical links and
    refresh tags of the pages.  If a rule allows one of these, all are allowed; otherwise one
    that is blocked blocks them all.  Everything else is allowed.

    A url that is null or has no ``://`` has an empty host and path, and no aliases.  Addresses
    that differ in their fragment or in the case of the host are the same.  Null and empty
    html has no links, and redirects with a null are ignored.  Each row counts, also where ids
    or urls repeat.  Other columns are ignored.
    """
    links = redirects.select("url", "target").unionByName(page_links(pages))
    aliases = stored(alias_verdicts(links, rules))
    judged = stored(apply_rules(pages.select("page_id", "url"), rules))
    known = F.col("verdict").isNotNull() | F.col("address").isNull()
    columns = ["page_id", "host", "path", "rule"]
    open_pages = judged.where(~known).drop("verdict").join(aliases, "address", "left")
    return judged.where(known).unionByName(open_pages.select(judged.columns)).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with ``host, path, address``, and the ``rule`` that fits best with its ``verdict``, or null."""
    parts = urls.withColumn("host", _part("url", 1)).withColumn("path", _part("url", 2)).withColumn("address", address(F.col("url")))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    text = F.concat("of_host", "of_path")
    each = F.struct(F.length(text).alias("length"), (F.col("of_verdict") == "allow").alias("allows"), text.alias("rule"), "of_path", "of_verdict")
    known = rules.select(*[F.col(c).alias(f"of_{c}") for c in ("host", "path", "verdict")])
    hosts = parts.select("host").distinct().select("host", F.explode(domains).alias("of_host"))
    by_host = stored(hosts.join(known, "of_host").groupBy("host").agg(F.collect_list(each).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["of_path"])))
    found = parts.join(by_host, "host", "left").withColumn("best", best)
    return found.select(*urls.columns, "host", "path", "address", F.col("best.rule").alias("rule"), F.col("best.of_verdict").alias("verdict"))


def alias_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``address, verdict`` for the addresses in ``links (url, target)`` whose aliases a rule judges."""
    ends = stored(links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")).where("a <> b").distinct())
    urls = ends.select(F.explode(F.array("a", "b")).alias("url")).distinct()
    nodes = stored(apply_rules(urls, rules).select("address", "verdict", F.monotonically_increasing_id().alias("node")))
    named = [nodes.select(F.col("address").alias(c), F.col("node").alias(f"{c}_node")) for c in ("a", "b")]
    edges = ends.join(named[0], "a").join(named[1], "b").select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    members = stored(nodes.join(connected_components(edges), "node"))
    # Of the two words, the smaller one allows.
    verdicts = members.groupBy("root").agg(F.min("verdict").alias("verdict")).where("verdict is not null")
    return members.select("address", "root").join(verdicts, "root").select("address", "verdict")


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target``: where the pages' canonical links and refresh tags lead."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(u, t) for u, h in zip(batch["url"].to_pylist(), batch["html"].to_pylist()) for t in link_targets(u, h)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] or [pa.array([], pa.string())] * 2, ["url", "target"])

    return pages.select("url", "html").where("url is not null and html is not null").mapInArrow(found, "url string, target string")


def link_targets(url: str, html: str) -> list[str]:
    """The whole addresses in the canonical links and refresh tags of a page."""
    found = []
    for tag in TAG.findall(html):
        values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(tag)}
        target = None
        if tag[1:5].lower() == "link" and "canonical" in values.get("rel", "").lower().split():
            target = values.get("href")
        elif tag[1:5].lower() == "meta" and values.get("http-equiv", "").lower() == "refresh":
            moved = REFRESH.match(values.get("content", ""))
            target = moved and moved[1]
        if target:
            try:
                found.append(urljoin(url, target.strip()))
            except ValueError:  # such as a host with one bracket
                pass
    return found


def address(url: Column) -> Column:
    """``url`` without its fragment and with a lower-case host; null without ``://``."""
    start = F.regexp_extract(url, r"^[^#]*?://[^/?#]*", 0)
    whole = F.regexp_extract(url, r"^[^#]*", 0)
    return F.when(start != "", F.concat(_lower(start), F.substr(whole, F.length(start) + 1)))


def _part(url: str, nth: int) -> Column:
    """Host or path of a url; empty if it has none."""
    found = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", nth), F.lit(""))
    return _lower(found) if nth == 1 else found


def _lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())

"""Allowing and blocking web pages by the address, under all of its aliases.

A blocked page often has further addresses: some redirect to it, others name it
as their canonical address. Such links join addresses into groups, and a decision
about one address holds for its whole group.

Rules name a host and the beginning of a path, such as ``example.org/shop/``. A
rule fits its host and all subdomains; of several that fit, the longest decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import stored
from reelscope.operators.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_REFRESH = re.compile(r"\s*[\d.]*\s*[;,]?\s*url\s*=\s*(['\"]?)(.*?)\1\s*$", re.IGNORECASE | re.DOTALL)


def host_of(url: Column) -> Column:
    """The host: between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path: from the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """``url`` without its fragment, scheme and host in lower case: one name for one page."""
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    rest = F.regexp_replace(F.substr(url, F.length(start) + 1), r"(?s)#.*$", "")
    return F.concat(F.translate(start, UPPER, LOWER), F.when((start != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


class _Links(HTMLParser):
    """Collects where a page redirects to and which address it calls its canonical one."""

    def __init__(self, url: str) -> None:
        super().__init__(convert_charrefs=True)
        self.base, self.found = url, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = {key: value or "" for key, value in reversed(attrs)}
        target = None
        if tag == "base" and "href" in named:
            self.base = self._joined(named["href"]) or self.base
        elif tag == "link" and "canonical" in named.get("rel", "").lower().split():
            target = named.get("href")
        elif tag == "meta" and named.get("http-equiv", "").strip().lower() == "refresh":
            refresh = _REFRESH.match(named.get("content", ""))
            target = refresh and refresh[2]
        if target and (joined := self._joined(target)):
            self.found.append(joined)

    def _joined(self, target: str) -> str | None:
        try:
            return urljoin(self.base, target.strip())
        except ValueError:  # not an address, such as an unclosed IPv6 host
            return None


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target``: redirects and canonical addresses that the pages' ``html`` states.

    Relative addresses are completed. Only pages that hold such an element are parsed.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, targets = [], []
            for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True):
                links = _Links(url)
                links.feed(html)
                links.close()
                urls += [url] * len(links.found)
                targets += links.found
            yield pa.RecordBatch.from_pydict({"url": pa.array(urls, pa.string()), "target": pa.array(targets, pa.string())})

    named = F.col("html").rlike(r"(?i)<link\b[^>]*canonical|<meta\b[^>]*refresh")
    return (pages.filter(F.col("url").isNotNull() & named).select("url", F.col("html").cast("string"))
                 .mapInArrow(read, "url string, target string"))


def _with_rules(urls: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``urls`` with ``host``, ``path`` and the ``rule`` that fits best: its name and verdict, else null.

    Rules are looked up once for each distinct host, and then only their paths
    are compared for each row, so long lists of rules cost no more than short ones.
    """
    spark = urls.sparkSession
    listed = spark.createDataFrame(list(rules), "verdict string, name string").distinct()
    host = F.substring_index("name", "/", 1)
    listed = listed.select(F.translate(host, UPPER, LOWER).alias("suffix"), "verdict",
                           F.substr("name", F.length(host) + 1).alias("start")).filter("suffix != ''")
    parsed = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    longest_first = F.struct((-F.length("suffix") - F.length("start")).alias("order"),
                             (F.col("verdict") != "allow").alias("blocks"), F.concat("suffix", "start").alias("name"),
                             "start", "verdict")
    # Written first, so that the join knows its size and can split hosts with many pages.
    by_host = stored(parsed.select("host").distinct().withColumn("suffix", F.explode(suffixes)).join(listed, "suffix")
                           .groupBy("host").agg(F.sort_array(F.collect_list(longest_first)).alias("rules")), "host-rules")
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["start"]))
    return (parsed.join(by_host, "host", "left").withColumn("rule", F.get(fitting, F.lit(0)))
                  .select(*urls.columns, "host", "path", F.col("rule.name").alias("rule"),
                          F.col("rule.verdict").alias("rule_verdict")))


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str]], links: DataFrame | None = None) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` are pairs of ``allow`` or ``block`` and a rule such as ``org/fr/``.
    ``links`` holds ``url, target``; without it, the pages' own redirects and
    canonical addresses are taken. A crawler's log of redirects can be added.

    A page with a fitting rule follows it. Any other page follows its aliases,
    whether or not they are pages of the table: it is allowed if a rule allows one
    of them, else blocked if a rule blocks one, else allowed. A url that is null
    or has no ``://`` has an empty host and path and fits no rule. Of two
    equal rules with different verdicts, ``allow`` counts. Repeated rows are each returned.
    """
    rules = list(rules)
    links = page_links(pages) if links is None else links
    known = stored(links.select(address(F.col("url")).alias("url"), address(F.col("target")).alias("target"))
                        .filter("url != target").distinct(), "address-links")
    # Each target makes a group of itself and all addresses that point to it.
    members = (known.select(F.col("target").alias("group"), F.col("url").alias("node"))
                    .unionByName(known.select(F.col("target").alias("group"), F.col("target").alias("node"))))
    aliases = connected_components(members).withColumnRenamed("node", "url")
    decided = _with_rules(aliases, rules)
    groups = decided.groupBy("component").agg(F.max(F.col("rule_verdict") == "allow").alias("allowed"),
                                              F.max(F.col("rule_verdict") == "block").alias("blocked"))
    inherited = (aliases.join(groups, "component").filter("blocked AND NOT coalesce(allowed, false)")
                        .select(F.col("url").alias("address"), F.lit("block").alias("alias_verdict")))
    judged = _with_rules(pages.select("page_id", F.col("url").cast("string")), rules)
    return (judged.withColumn("address", address(F.col("url"))).join(inherited, "address", "left")
                  .select("page_id", "url", "host", "path", "rule",
                          F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict")))

"""Catalog parsing against a brute-force reading with Python's own HTML parser."""

import os
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pytest


class _Page(HTMLParser):
    """Collects selects' option texts and anchors outside scripts (comments are skipped)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.selects, self.anchors = [], []
        self._in_option = self._in_anchor = False
        self._script = 0

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self._script += 1
        if self._script:
            return
        if tag == "select":
            self.selects.append([])
        elif tag == "option" and self.selects:
            self.selects[-1].append("")
            self._in_option = True
        elif tag == "a":
            self.anchors.append([dict(attrs).get("href") if "href" in dict(attrs) else None, ""])
            self._in_anchor = True

    def handle_endtag(self, tag):
        if tag == "script":
            self._script = max(0, self._script - 1)
        elif tag == "option":
            self._in_option = False
        elif tag == "a":
            self._in_anchor = False
        elif tag == "select":
            self._in_option = False

    def handle_data(self, data):
        if self._script:
            return
        if self._in_option and self.selects:
            self.selects[-1][-1] += data
        if self._in_anchor:
            self.anchors[-1][1] += data


def _brute(pages: pd.DataFrame):
    years, links = [], []
    for pid, url, html in zip(pages.page_id, pages.url, pages.html):
        p = _Page()
        p.feed(html)
        if p.selects:
            pieces = []
            for opt in p.selects[-1]:
                pieces += [x.strip() for x in opt.replace("\n", ",").split(",")]
            years += [(pid, i, y) for i, y in enumerate([x for x in pieces if x])]
        base = url.split("#")[0].split("?")[0]
        for i, (href, text) in enumerate(p.anchors):
            links.append((pid, i, text.strip("\t\n\f\r "), urljoin(base, href) if href is not None else None))
    return years, links


def test_catalog_steps(spark, data_root):
    from portflow.plans import steps

    d = os.path.join(data_root, "sf0.01")
    pages_df = spark.read.parquet(os.path.join(d, "catalog_pages.parquet"))
    years, links = _brute(pages_df.toPandas())
    by_page = {}
    for pid, _, y in sorted(years):
        by_page.setdefault(pid, []).append(y)
    tokens = {r.page_id: r.tokens for r in steps.split_tokens(spark, d).collect()}
    assert {k: v for k, v in tokens.items() if v} == by_page
    matched = {(r.page_id, r.position): r.year for r in steps.link_match(spark, d).collect()}
    for pid, pos, text, href in links:
        expect = None
        if href is not None and text.lower() == "clique aqui." and "txt/" in href and href.endswith(".zip"):
            expect = href.rsplit("txt/", 1)[1][: -len(".zip")]
        assert matched[(pid, pos)] == expect
    first = [r.year for r in steps.first_n_years(spark, d).collect()]
    seen = []
    for pid, pos, y in sorted(years):
        if y not in seen:
            seen.append(y)
    assert first == seen[:2]

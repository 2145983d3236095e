"""Sharding, URL filtering and the web archive; all URLs and pages are made up."""

from __future__ import annotations

import glob
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txrisk.llm import hilbert_sharding, url_filter, warc_archive


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2)])
def test_curve_visits_neighbouring_cells(spark, dims, bits):
    side = 2**bits
    grid = spark.range(side**dims).select(*(F.expr(f"CAST(id DIV {side**k} % {side} AS INT)").alias(f"c{k}") for k in range(dims)))
    place = hilbert_sharding.hilbert_index([F.col(f"c{k}") for k in range(dims)], bits).alias("place")
    rows = sorted(grid.select("*", place).collect(), key=lambda r: r.place)
    assert [r.place for r in rows] == list(range(side**dims))
    assert {sum(abs(a[k] - b[k]) for k in range(dims)) for a, b in zip(rows, rows[1:], strict=False)} == {1}


def test_shards_have_equal_counts_and_gapless_slots(documents, no_documents):
    rows = hilbert_sharding.document_shards(documents, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert hilbert_sharding.document_shards(no_documents).count() == 0


def test_written_shards_read_back(documents, scratch):
    sharded = hilbert_sharding.assign_shards(documents, ["lang", "doc_id"], 5, ["doc_id", "text"])
    hilbert_sharding.write_shards(sharded, f"{scratch}/shards")
    assert documents.sparkSession.read.parquet(f"{scratch}/shards").count() == documents.count()


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow"), ("bad.net/", "block")]


def test_longest_rule_decides(spark):
    urls = [
        ("http://A.Example.ORG/es/1?x=/", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en", "example.org", "/en", "org/", "allow"),
        ("https://notexample.org#/es/", "notexample.org", "", None, "allow"),
        ("x://b.com/fr/é", "b.com", "/fr/é", "com/fr/", "allow"),
        ("no scheme/fr/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i % 5, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages, RULES).collect()
    assert Counter((r.host, r.path, r.rule, r.verdict) for r in rows) == Counter(u[1:] for u in urls)
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_templates_spread_a_verdict_to_unlabelled_pages(spark):
    rows = [("shop.com", f"/item/{i}", 1, int(i < 40), int(i < 40)) for i in range(60)]
    rows += [("shop.com", f"/help/{i}", 1, int(i < 40), 0) for i in range(60)]
    urls = spark.createDataFrame(rows, "host string, path string, n long, n_labelled int, n_blocked int")
    verdicts = url_filter.template_verdicts(url_filter.path_templates(urls)).collect()
    assert {r.template: r.template_verdict for r in verdicts} == {"/item/*": "block", "/help/*": "allow"}


def test_archive_restores_every_record(spark, scratch):
    long_page, short_page = "<p>\r\n\r\nWARC/1.1\r\n" + "é" * 900, "<p>short</p>"
    pages = [(1, "http://a/\n1", long_page), (2, "http://a/2", long_page), (3, None, long_page), (4, "http://b", short_page), (5, "http://b", short_page)]
    pages += [(6, "http://c", None), (7, "http://c", ""), (8, "http://d", "x" * 1000), (8, "http://d", "x" * 1000)]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 4
    archive = warc_archive.read_archive(spark, f"{scratch}/archive")
    rows = archive.collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert all(r.intact and bytes(r.payload) == html[r.page_id] and r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest() for r in rows)
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in rows) == Counter(
        [(1, "revisit", 3), (2, "revisit", 3), *((i, "response", None) for i in (3, 4, 5, 6, 7, 8, 8))]
    )
    warc_archive.export_warc(archive, f"{scratch}/warc")
    written = b"".join(open(path, "rb").read() for path in glob.glob(f"{scratch}/warc/part-*"))
    assert len(written) == sum(len(r.record) for r in rows) and all(bytes(r.record) in written for r in rows)


def test_empty_archive(spark, scratch):
    warc_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")
    assert warc_archive.read_archive(spark, f"{scratch}/empty").count() == 0


def test_urls_are_judged_by_the_nearest_labelled_node(spark):
    """Against a plain tree in Python: sums up the tree, then the deepest node above a URL that has labels."""
    rows = [("a.com", f"/shop/{kind}/{i}/view", 1, int(i < 20), int(i < 20 and kind == "x")) for i in range(40) for kind in "xy"]
    rows += [("a.com", "/shop/x", 1, 0, 0), ("a.com", "/shop/new/1", 1, 0, 0), ("a.com", "/other", 1, 0, 0), ("a.com", "", 1, 0, 0), ("a.com", "/", 1, 0, 0)]
    rows += [("b.com", f"/{i}", 1, 0, 0) for i in range(20)] + [("c.com", "/" + "d/" * 60 + str(i), 1, 1, 1) for i in range(9)]
    urls = spark.createDataFrame(rows, "host string, path string, n long, n_labelled int, n_blocked int")
    templates = url_filter.path_templates(urls)
    found = {(r.host, r.template): (r.blocked_share, r.template_verdict) for r in url_filter.template_verdicts(templates).collect()}
    assert {r.path: r.template for r in templates.where("host = 'a.com' AND n_labelled = 0 AND path NOT LIKE '%view'").collect()} == {
        "/shop/x": "/shop/x", "/shop/new/1": "/shop/new/1", "/other": "/other", "": "", "/": "/"
    }
    assert found[("a.com", "/shop/x/*/view")] == (22 / 24, "block") and found[("a.com", "/shop/y/*/view")] == (2 / 24, "allow")
    assert found[("a.com", "/shop/x")] == (22 / 24, "block")
    for path in ("/shop/new/1", "/other", "", "/"):
        assert found[("a.com", path)] == (22 / 44, "allow")
    assert found[("b.com", "/*")] == (0.5, "allow")
    assert found[("c.com", "/" + "d/" * 60 + "*")] == (11 / 13, "block")


def test_urls_cannot_forge_fields(spark, scratch):
    """Made-up URLs with other line ends of Unicode and field names in them."""
    urls = [f"http://a/{end}WARC-Refers-To: <urn:page:5>{end}WARC-Payload-Digest: sha1:0" for end in (" ", "\u0085", " ", "\x0b", "\x0c")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, html string")
    warc_archive.write_archive(pages, f"{scratch}/archive")
    rows = warc_archive.read_archive(spark, f"{scratch}/archive").orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.refers_to, r.intact) for r in rows] == [(i, u, None, True) for i, u in enumerate(urls)]

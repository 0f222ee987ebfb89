"""Documented page quirks on made-up pages (all markup here is invented for the tests)."""

import datetime as dt

import pyarrow as pa
import pytest

from darna.functions import html
from darna.functions.html import tokenise
from darna.operators import extract as E

TS = dt.datetime(2024, 3, 1, 12, 0)


def _avito(spark, pages):
    rows = [(i, f"https://www.avito.example/fr/x/p_{i}.htm", "Avito", TS, html) for i, html in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, source string, fetched_at timestamp_ntz, html string")
    return {r.page_id: r for r in E.price_cascade(E.avito_fields(df)).collect()}


def _ld(*blocks):
    scripts = "".join(f'<script type="application/ld+json">{b}</script>' for b in blocks)
    return f"<html><head>{scripts}</head><body><h1>T</h1></body></html>"


@pytest.mark.parametrize("blocks,want", [
    (['{"offers": {"price": 0, "lowPrice": "1 250 000"}}'], 1250000.0),
    (['{"offers": [{"price": 900000}], "price": 800000}', '{"price": 700000}'], 700000.0),
    (['{"offers": {"price": 9000}, "price": 600000}'], None),
    (['{"offers": {"price": "', '{"price": 650000.5}'], 650000.5),
    (['[{"@type": "BreadcrumbList"}, {"offers": {"price": "944000"}}]'], 944000.0),
    (['["x", {"price": 500000}]', '{"price": 510000}'], 510000.0),
    (['{"offers": null, "price": 520000}', '{"price": 530000}'], 530000.0),
    (['{"offers": {"price": true}, "price": 540000}'], None),
    (['{"offers": {}, "price": 0}', '{"offers": {"lowPrice": 555000}}'], 555000.0),
])
def test_jsonld_walk(spark, blocks, want):
    got = _avito(spark, [_ld(*blocks)])[0]
    assert got.jsonld_prix == want


def test_other_strategies(spark):
    pages = [
        '<html><head><meta property="og:title" content="Villa F3 950 000 DH"></head><body><h1>a</h1></body></html>',
        '<html><head><meta property="og:title" content="Villa - 1 400 000 DH"></head><body><h1>a</h1></body></html>',
        '<html><body><h1>a</h1><div class="x panel-body"><span>1 200 000 DH</span></div></body></html>',
        '<html><body><h1>a</h1><div class="panel-body"><span><b>1 200 000 DH</b></span></div>'
        '<p>Prix au m²: 11 485 DH/m²</p><div><span>Prix</span> <em>870 000 DH</em></div></body></html>',
        '<html><body><h1>a</h1><p>Prix &agrave; consulter</p></body></html>',
    ]
    got = _avito(spark, pages)
    assert got[0].prix == 3950000.0 and got[0].strategy == "og_title"
    assert got[1].prix == 1400000.0
    assert got[2].prix == 1200000.0 and got[2].strategy == "panel"
    assert got[3].panel_text is None and got[3].prix == 1200000.0 and got[3].strategy == "text_node"
    assert got[4].prix is None and got[4].strategy is None


def test_repeated_labels_last_wins_and_surface_choice(spark):
    blocks = "".join(f'<div class="sc-cd1c365e-1"><div class="sc-cd1c365e-2"><span>{v}</span><span>{k}</span></div></div>'
                     for k, v in [("Chambres", "2"), ("Surface habitable", "90 m²"), ("Chambres", "3"),
                                  ("Surface totale", "120 m²")])
    html = f'<html><body><h1>a</h1><div>{blocks}<div class="sc-cd1c365e-1"><div class="sc-cd1c365e-2"><span>x</span></div></div></div></body></html>'
    row = _avito(spark, [html])[0]
    assert dict(row.attributes) == {"Chambres": "3", "Surface habitable": "90 m²", "Surface totale": "120 m²"}


def test_text_after_an_unknown_section_is_read():
    found = tokenise("<p>a</p><![unknown x]]><h1>b</h1><![CDATA[c]]><p>d</p><![if")
    assert [(e["tag"], e["text"]) for e in found] == [("p", "a"), ("h1", "b"), ("p", "d")]


def test_a_page_that_fails_is_named(spark, monkeypatch):
    pages = spark.createDataFrame([(17, "<p>a</p>")], "page_id long, html string")
    monkeypatch.setattr(html, "normalise_text", None)  # makes reading fail; the function is sent to the workers by value
    with pytest.raises(Exception, match="page_id 17"):
        html.with_elements(pages).collect()


@pytest.mark.parametrize("href,link", [
    ("../x", "http://a.example/b/x"), ("../../../x?q=../y", "http://a.example/x?q=../y"), ("./x/./y/..", "http://a.example/b/c/x/"),
    ("/p/../q#r/../s", "http://a.example/q#r/../s"), ("x..y/.z", "http://a.example/b/c/x..y/.z"), ("http://c.example/d/../e", "http://c.example/e")])
def test_dots_in_links_are_worked_off(spark, href, link):
    row = spark.createDataFrame([("http://a.example/b/c/d", href)], "base string, href string")
    assert row.select(E.resolve_link(row["base"], row["href"])).first()[0] == link


def test_few_pages_are_held_as_elements_at_a_time():
    page = "<p>" + "x" * (html.PORTION // 4 - 3)
    batch = pa.RecordBatch.from_arrays([pa.array(range(12)), pa.array([page] * 10 + [None, page * 9])], ["page_id", "html"])
    assert [p.column("page_id").to_pylist() for p in html.portions(batch, "html")] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10], [11]]

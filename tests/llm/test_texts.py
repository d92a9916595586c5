"""Page texts, URL filters and mixes on made-up rows."""

import math

import pytest

from cohortkit.llm import html_text, mixing, url_filters


def test_article_text_without_boilerplate(spark):
    page = """<!DOCTYPE html><html><head><title>Title</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav>
    <main><div class="cookie-notice">We use cookies to make this site better for all of its readers.</div>
    <article><h2>One &amp; two</h2><p>First   part
    with <b>bold</b> words.<p>Second&nbsp;part.<br>Third part.<form><label>Your name</label></form>
    <div id="comments"><p>A reader wrote this long comment below the article, which is not part of it.</p></div></article></main>
    <footer>&copy; Site"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>unclosed <a href='x"), (5, "u", "<" * 50_000)]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[1].text == "One & two\nFirst part with bold words.\nSecond part.\nThird part."
    assert found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and len(found) == 5


def test_articles_survive_wrappers_named_after_boilerplate(spark):
    # Pages made up for the test.
    story = "<p>The river rose by two metres overnight and the old bridge had to be closed to all traffic.</p>"
    advert = "<p>Buy two pairs of shoes today and get the third pair for half of the price.</p>"
    pages = [
        f'<div class="layout has-sidebar"><article>{story}</article><div class="sidebar">{advert}</div></div>',
        f'<article class="post comments-open tag-social">{story}<div class="share">{advert}</div></article>',
        f'<div class="banner-layout"><article>{story}</article>{advert}</div>',
        f'<div id="page" class="page--sidebar"><main>{story}</main><aside><article>{advert}</article></aside></div>',
        f'<main>{story}</main><div class="comments"><article class="comment">{advert}</article></div>',
    ]
    found = html_text.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").selectExpr(
        "page_id", "'u' as url", "html")).orderBy("page_id").collect()
    assert [r.text for r in found] == [story[3:-4]] * len(pages)


def test_articles_without_article_tags_and_with_misleading_names(spark):
    # Pages made up for the test.
    first = "The river rose by two metres overnight and the old bridge had to be closed to all traffic."
    second = "Engineers expect that repairs will take three weeks and cost the small town more than a new bridge."
    menu = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
    pages = {
        f"<body>{menu}<div class='content'><h1>Bridge closed</h1><p>{first}</p><p>{second}</p></div><footer>Imprint</footer></body>":
            ["Bridge closed", first, second],
        f"<article><header><h1>Bridge closed</h1></header><p class='notice-period'>{first}</p><section id='social-history'><p>{second}</p>"
        "</section><div class='share-buttons'>Send this to a friend</div></article>": ["Bridge closed", first, second],
        f"<article><p>{first}</p><p>The height is <math><mi>h</mi><mo>=</mo><mn>2</mn><annotation>h=2</annotation></math> metres"
        "<script>track()</script> today.</p></article>": [first, "The height is h=2 metres today."],
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").selectExpr("page_id", "'u' as url", "html", "1 as text")
    found = html_text.extract_text(table.unionAll(table)).orderBy("page_id").collect()
    assert [r.text for r in found] == ["\n".join(lines) for lines in pages.values() for _ in range(2)]
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([
        ("block", "Bad.example", "2020-01-10", "add"), ("block", "bad.example", "2020-02-10", "remove"),
        ("block", "bad.example", "2020-03-10", "add"), ("allow", "bad.example/good", "2020-01-15", "add"),
        ("block", None, "2020-01-01", "add"), ("block", "odd.example", None, "add")],
        "list_name string, pattern string, listed_at string, action string").selectExpr(
        "list_name", "pattern", "cast(listed_at as timestamp) as listed_at", "action")
    asked = [("http://www.bad.example/x", "2020-01-09", False), ("https://a.bad.example:80/x?y", "2020-01-10", True),
             ("http://bad.example/good/page", "2020-01-20", False), ("http://bad.example/goods", "2020-01-20", True),
             ("http://bad.example", "2020-02-10", False), ("http://bad.example#x", "2021-01-01", True),
             ("http://notbad.example/", "2021-01-01", False), (None, "2021-01-01", False), ("", None, False)]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(asked)], "page_id bigint, url string, t string").selectExpr(
        "page_id", "url", "cast(t as timestamp) as fetched_at", "1 as pattern")
    found = sorted(url_filters.filter_urls(captures.unionAll(captures), entries).select("page_id", "blocked").collect())
    assert [r.blocked for r in found] == [b for _, _, b in asked for _ in range(2)]
    assert url_filters.filter_urls(captures, entries.limit(0)).filter("blocked").count() == 0


def test_mix_reaches_the_targets_of_all_sources(spark):
    sizes = {"a": [50, 3, 3, 2, 1] * 40, "b": [7] * 300, "c": [1000] + [1] * 500, None: [5] * 100, "d": [0, 0]}
    rows = [(s, " ".join(["w"] * n) if n else None) for s, own in sizes.items() for n in own]
    docs = spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)], "doc_id bigint, text string, source string, size string")
    found = mixing.mix(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    found["source"] = [str(rows[i][0]) for i in found["doc_id"]]
    by = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # Weights 3, 1, 2, 3 and 1 for a, b, c, d and none.
    level = 1.5 * by["size"].sum()
    assert by["target"].sum() == pytest.approx(level) and by.loc["a", "target"] == pytest.approx(min(2 * by.loc["a", "size"], 3 * by.loc["b", "target"]))
    assert ((by["taken"] - by["target"]).abs() <= 0.03 * by["target"] + 1).all()
    assert mixing.mix(docs).toPandas().sort_values("doc_id")["taken"].tolist() == found.sort_values("doc_id")["taken"].tolist()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rates_are_tilted_by_size_as_a_direct_search_finds(spark):
    sizes = {"up": [1, 2, 5, 5, 40, 300], "down": [10, 20, 30, 900], "full": [3, 4], "none": [0, 7]}
    targets = {"up": 500.0, "down": 200.0, "full": 14.0, "none": 0.0}
    docs = spark.createDataFrame([(s, n, 1.0) for s, own in sizes.items() for n in own], "source string, size bigint, base double")
    found = mixing.balanced_rates(docs, spark.createDataFrame(list(targets.items()), "source string, target double")).collect()
    rates = {(r.source, r["size"]): r.rate for r in found}
    for source, own in sizes.items():
        rate = lambda tilt: [min(2.0, math.exp(min(tilt * n, 700))) for n in own]
        low, high = -100.0, 100.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(n * r for n, r in zip(own, rate(middle))) < targets[source] else (low, middle)
        assert [rates[source, n] for n in own if n] == pytest.approx([r for n, r in zip(own, rate(high)) if n], abs=1e-5)
    assert rates["up", 300] > rates["up", 5] > 1 > rates["down", 10] > rates["down", 900]

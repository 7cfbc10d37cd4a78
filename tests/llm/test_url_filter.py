from salesfloor.llm import url_filter

URLS = {
    "https://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://www.Example.NET/en/1?q=/de/#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://b.org/fr/2": ("b.org", "/fr/2", "org/fr/", "allow"),
    "http://bad.org/page/?a=1": ("bad.org", "/page/", None, "block"),
    "https://m.bad.org/page": ("m.bad.org", "/page", None, "block"),
    "http://bad.org/page2": ("bad.org", "/page2", None, "allow"),
    "http://o.org?u=http://a.net/": ("o.org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_then_listed_urls(spark):
    urls = [*URLS, *URLS]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("bad.org/page",), ("bad.org/page",), (None,)], "key string")
    rows = {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(pages, listed).collect()}
    assert rows == {i: URLS[u] for i, u in enumerate(urls)}


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = spark.range(4000).selectExpr("concat('h.org/', id) as key")
    words, blocks = url_filter.bloom_filter(urls.where("key < 'h.org/3'"))
    assert words.count() <= blocks <= url_filter.MOST_BLOCKS
    out = url_filter.listed(urls, urls.where("key < 'h.org/3'"), "key")
    assert out.where(out[out.columns[-1]] != (out["key"] < "h.org/3")).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.filter_urls(none, spark.createDataFrame([], "key string")).count() == 0

"""URL verdicts. Hosts and paths are made up."""

from netweave.llm.url_templates import judge

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net#/en/": ("example.net", "", None, "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.com/de/5": ("notexample.com", "/de/5", None, "allow"),
        "x://example.com/de/://y": ("example.com", "/de/://y", "example.com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://a.org/fr/\nb": ("a.org", "/fr/\nb", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    none = spark.createDataFrame([], "url string, bad boolean")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, none, RULES).collect()} == cases
    assert judge(pages.where("false"), none, RULES).collect() == []


def test_bad_branches_are_blocked(spark):
    rows = [(f"http://h.com/{part}/{i}/x", bad) for part, bad in (("spam", True), ("news", False), ("blog", False)) for i in range(40)]
    rows += [(f"http://all-bad.com/{chr(97 + i)}", True) for i in range(26)] + [("http://h.com/news/1", None)]
    labels = spark.createDataFrame(rows, "url string, bad boolean")
    urls = {"http://h.com/spam/999/x": "block", "http://h.com/news/999/x": "allow", "http://all-bad.com/a": "block",
            "http://other.com/spam/1/x": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in judge(pages, labels, []).collect()} == urls


def test_new_pages_get_the_verdict_of_pages_like_them(spark):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    rows = [(f"http://h.com/{part}/{w}", part == "spam") for part in ("spam", "news") for w in words]
    labels = spark.createDataFrame(rows, "url string, bad boolean")
    urls = {"http://h.com/spam/new": "block", "http://h.com/spam/new/deeper": "block", "http://h.com/news/new": "allow",
            "http://h.com/new": "allow", "http://other.com/spam/new": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in judge(pages, labels, []).collect()} == urls


def test_branches_below_dated_folders_are_told_apart(spark):
    rows = [(f"http://h.com/2024/05/{i}/a/b/{part}/x", part == "spam") for part in ("spam", "news") for i in range(40)]
    labels = spark.createDataFrame(rows, "url string, bad boolean")
    urls = {"http://h.com/2025/01/02/a/b/spam/y": "block", "http://h.com/2025/01/02/a/b/news/y": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in judge(pages, labels, []).collect()} == urls

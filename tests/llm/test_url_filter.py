"""Tests for URL filter rules and path templates. All URLs are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from chalkline.llm.queries import URL_RULES, url_verdicts
from chalkline.llm.url_filter import UrlRule, has_min_visible_words, classify_urls
from tests.llm.support import connect_corpus_db, with_conflicting_columns
from tests.support import create_df, collect_by_key, rows

PAGES_SCHEMA = "page_id bigint, url string, wanted boolean"


def run_url_filter(spark, labelled_urls, *options):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(i, *page) for i, page in enumerate(labelled_urls)]
    )
    return classify_urls(with_conflicting_columns(pages_df), *options).toArrow()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?x=/y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a://ÄB.com/fr/b://c\n/d": ("Äb.com", "/fr/b://c\n/d", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.test" + "/a-" * 200_000: ("x.test", "/a-" * 200_000, None, "allow"),
    }
    result = run_url_filter(spark, [(url, None) for url in expected], URL_RULES)
    actual = collect_by_key(result, "page_id", "host", "path", "rule", "verdict")
    assert actual == dict(enumerate(expected.values()))
    assert set(result["purity"].to_pylist()) == {0.5}


def test_labels_propagate_to_unseen_pages_with_same_template(spark):
    labelled = [
        (
            f"http://shop.test/{section}/{category}/{number}",
            category not in ("ads", "promo"),
        )
        for section, category, number in product(
            ("books", "games", "music"),
            ("item", "review", "news", "ads", "promo"),
            range(10),
        )
    ]
    unseen = {
        "http://shop.test/films/ads/991": ("/*/{ads and 1 more}/{n}", "block"),
        "http://shop.test/films/item/991": ("/*/{item and 2 more}/*", "allow"),
        "http://shop.test/books/item/0a1b2c3d4e5f6a7b8c": (
            "/*/{item and 2 more}/*",
            "allow",
        ),
        "http://shop.test/books": ("/books", "allow"),
        "http://other.test/books/ads/0a1b2c3d4e5f6a7b8c": ("/books/ads/{id}", "allow"),
    }
    result = run_url_filter(spark, [(url, None) for url in unseen] + labelled)
    actual = collect_by_key(result, "page_id", "template", "verdict")
    assert [actual[i] for i in range(len(unseen))] == list(unseen.values())
    host_purity = (90 + 5 * 91 / 152) / (150 + 5)
    assert collect_by_key(result, "page_id", "purity")[0] == pytest.approx(
        (0 + 5 * host_purity) / (60 + 5)
    )


def test_low_purity_branch_is_blocked_at_any_depth(spark):
    def build_url(depth, category, number):
        return f"http://d{depth}.test{f'/{chr(97 + number % 3)}' * (depth - 1)}/{category}/{number}"

    cases = list(product((7, 20, 3000), ("ads", "news")))
    labelled = [
        (build_url(*case, n), case[1] == "news") for case in cases for n in range(12)
    ]
    result = run_url_filter(
        spark, [(build_url(*case, 99), None) for case in cases] + labelled
    )
    verdicts = collect_by_key(result, "page_id", "verdict")
    assert [verdicts[page_id] for page_id in range(6)] == ["block", "allow"] * 3


def reference_purities(pages, parent_purity, depth=0):
    """Recursively compute the purity of each (page_id, segments, label) in a tree node."""
    labels = [label for *_, label in pages if label is not None]
    purity = (sum(labels) + 5 * parent_purity) / (len(labels) + 5)
    for level in range(depth, max(len(segments) for _, segments, _ in pages)):
        branches, bins, children = defaultdict(list), {}, defaultdict(list)
        for _, segments, label in pages:
            if label is not None and level < len(segments):
                branches[segments[level]].append(label)
        pooled_labels = sum(branches.values(), [])
        for segment, branch_labels in branches.items():
            pooled_rate = sum(pooled_labels) / len(pooled_labels)
            n_others = len(pooled_labels) - len(branch_labels)
            if n_others and 0 < pooled_rate < 1:
                rate_diff = (
                    sum(branch_labels) / len(branch_labels)
                    - (sum(pooled_labels) - sum(branch_labels)) / n_others
                )
                if rate_diff**2 > 2.58**2 * pooled_rate * (1 - pooled_rate) * (
                    1 / len(branch_labels) + 1 / n_others
                ):
                    bins[segment] = min(5 * sum(branch_labels) // len(branch_labels), 4)
        if bins:
            for page in pages:
                children[bins.get("".join(page[1][level : level + 1]))].append(page)
            child_purities = (
                reference_purities(child, purity, level + 1)
                for child in children.values()
            )
            return {
                page_id: value
                for purities in child_purities
                for page_id, value in purities.items()
            }
    return {page_id: purity for page_id, *_ in pages}


def test_purities_match_reference_tree(spark):
    rng = random.Random(1)
    pages_by_host = defaultdict(list)
    urls = []
    for page_id in range(3000):
        host = rng.choice("abc")
        segments = rng.choices("abcd", k=rng.randint(0, 4))
        label = (
            rng.random() < 0.9 - 0.35 * segments.count(host) if page_id % 3 else None
        )
        pages_by_host[host].append((page_id, [*segments, "end"], label))
        urls.append(("/".join([f"http://{host}.test", *segments]), label))
    labels = [label for _, label in urls if label is not None]
    expected = {}
    for pages in pages_by_host.values():
        expected |= reference_purities(pages, (sum(labels) + 1) / (len(labels) + 2))
    assert len(set(expected.values())) > 15
    assert collect_by_key(
        run_url_filter(spark, urls), "page_id", "purity"
    ) == pytest.approx(expected)


def test_word_minimum_counts_only_visible_words(spark):
    expected = {
        "<p>ä b</p>c": True,
        "<a b c>d<SCRIPT>e f</script><style>g h": False,
        None: None,
    }
    pages_df = create_df(spark, "html string", zip(expected))
    labelled_df = pages_df.selectExpr(
        "html", f"{has_min_visible_words('html', 3)} AS wanted"
    )
    assert collect_by_key(labelled_df, "html", "wanted") == expected


def test_single_negative_label_does_not_block_host(spark):
    positives = [(f"http://big.test/{number}", True) for number in range(20)]
    negatives = [("http://once.test/a", False)] + [("http://often.test/a", False)] * 6
    verdicts = collect_by_key(
        run_url_filter(spark, positives + negatives), "host", "verdict"
    )
    assert verdicts == {
        "big.test": "allow",
        "once.test": "allow",
        "often.test": "block",
    }


def test_tied_rules_block_and_duplicate_rows_are_preserved(spark):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "a.test", "/")]
    pages_df = create_df(spark, PAGES_SCHEMA, [(None, "http://a.test/", True)] * 2)
    assert (
        rows(classify_urls(pages_df, rules), "page_id", "verdict")
        == [(None, "block")] * 2
    )


def test_empty_table(spark):
    assert len(run_url_filter(spark, [], URL_RULES)) == 0


def test_classifies_every_corpus_page(spark, tiny_dir):
    expected = (
        connect_corpus_db(tiny_dir).sql("SELECT page_id FROM pages").to_arrow_table()
    )
    result = url_verdicts(spark, tiny_dir).toArrow()
    assert rows(result, "page_id") == rows(expected)
    assert set(result["verdict"].to_pylist()) == {"allow", "block"}
    assert len(set(result["purity"].to_pylist())) > 1

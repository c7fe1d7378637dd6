from starmart.llm.url_filter import UrlRule, evaluate_urls
from tests.support import make_df


def run_url_filter(spark, urls, *columns, **options) -> dict:
    rows = evaluate_urls(make_df(spark, "url string", zip(urls)), **options).collect()
    assert len(rows) == len(urls)
    return {row.url: tuple(row[column] for column in columns) for row in rows}


def test_blocks_urls_with_one_strict_or_two_distinct_soft_terms(spark):
    # Synthetic URLs.
    cases = {
        "http://casino24.example/": (["casino"], "block"),
        "http://a.example/?q=%43ASINO": (["casino"], "block"),
        "http://a.example/BestCasinoHere": (["casino"], "block"),
        "http://cheap-pills.example/": (["cheap", "pills"], "block"),
        "http://free.example/free/free": (["free"], "allow"),
        "http://essex.example/specialist/alphabet/windows": ([], "allow"),
        "http://a.example/" + "x/" * 50_000 + "warez": (["warez"], "block"),
        None: ([], "allow"),
    }
    assert run_url_filter(spark, [*cases, None], "terms", "verdict") == cases


def test_term_weights_determine_matches_required_to_block(spark):
    vocabulary = {"A": 0.7, "b": 0.2, "c": 0.1}
    assert run_url_filter(
        spark, ["a-b", "a-b-c"], "verdict", vocabulary=vocabulary
    ) == {"a-b": ("allow",), "a-b-c": ("block",)}
    assert run_url_filter(spark, ["casino"], "verdict", vocabulary={}) == {
        "casino": ("allow",)
    }


def test_longest_matching_rule_overrides_term_matches(spark):
    rules = [
        UrlRule("allow", "example"),
        UrlRule("block", "a.example", "/en/"),
        UrlRule("allow", "a.example", "/en/"),
        UrlRule("allow", "xy.a.example"),
    ]
    cases = {
        "http://casino.example/": ("example/", "allow"),
        "http://B.A.example/en/1": ("a.example/en/", "block"),
        "http://xy.a.example/en/1": ("xy.a.example/", "allow"),
        "http://ba.example/en/1": ("example/", "allow"),
        "http://a.example/EN/1?/en/": ("example/", "allow"),
        "http://a.example.test/en/": (None, "allow"),
    }
    assert run_url_filter(spark, list(cases), "rule", "verdict", rules=rules) == cases

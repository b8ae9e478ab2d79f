import random
import re

from estatemirror.llm.url_filter import apply_url_rules
from tests.llm.samples import with_conflicting_columns, split_words
from tests.support.compare import assert_same_rows

RULE_SCHEMA = "host string, path string, verdict string"
# All URLs and rules in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/a",
    "x://",
    "x://A.B",
    "x://a.b:80/a",
    "x://É.b/é?a#b",
    "x://b#/a",
    "x://b/a://a/",
]
EDGE_CASE_URLS += ["x://b/" + "a" * 50_000]


def compute_expected_verdict(
    url: str | None, rules: list[tuple], default: str
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = "".join(split_words(host, "."))
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in (
            (domain and domain.lower(), prefix or "", verdict)
            for domain, prefix, verdict in rules
        )
        if domain is not None and verdict in ("allow", "block")
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def assert_verdicts(spark, urls, rules, default="allow"):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "RULE", "key", "block", "entry"
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default
    )
    expected = [
        (url, "mine", *compute_expected_verdict(url, rules, default)) for url in urls
    ]
    assert_same_rows(
        result_df.select("url", "key", "host", "path", "rule", "verdict"), expected
    )


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(6)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "B", "ab", "a-", ""], k=rng.randint(1, 4))
        )

    def generate_path() -> str:
        return "/" + "".join(
            rng.choices(["a", "/", "é", "\U0010ffff"], k=rng.randint(0, 4))
        )

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    rules += [
        ("ab", None, "allow"),
        (None, "/", "block"),
        ("a", "/a", None),
        ("a", "/é", "maybe"),
        rules[0],
    ]
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(['', '?a', '#a'])}"
        for _ in range(900)
    ]
    assert_verdicts(
        spark, [*urls, *[urls[0]] * 450, *EDGE_CASE_URLS], rules, default="block"
    )


def test_empty_tables(spark):
    assert_verdicts(spark, EDGE_CASE_URLS, [])
    assert_verdicts(spark, [], [("b", "/", "block")])

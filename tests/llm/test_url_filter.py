from __future__ import annotations

import random
from collections import Counter

from tests.llm.texts import with_conflicting_columns
from tests.support import frame, collect_rows
from tickmart.llm.url_filter import apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.net", "/en/ads", "block"),
    ("tie.org", None, "allow"),
    ("tie.org", "", "block"),
    (None, "/", "block"),
    ("com", "/", "perhaps"),
]
# Synthetic test URLs.
CASES = [
    (
        "https://a.b.EXAMPLE.net/en/x?u=http://c.net/#top",
        "a.b.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    (
        "http://example.net/en/adserver",
        "example.net",
        "/en/adserver",
        "example.net/en/ads",
        "block",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://Ä.com/", "Ä.com", "/", None, "allow"),
    ("x://tie.org", "tie.org", "", "tie.org", "block"),
    (
        "http://" + "a." * 9999 + "net" + "/b" * 9999,
        "a." * 9999 + "net",
        "/b" * 9999,
        "net/",
        "block",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_returns_expected_verdicts_with_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        frame(spark, "url string", [case[:1] for case in CASES])
    )
    verdicts_df = apply_url_rules(pages_df, frame(spark, RULE_SCHEMA, RULES))
    assert Counter(
        collect_rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(CASES)
    assert set(collect_rows(verdicts_df, "digest", "row")) == {("mine", "mine")}


def test_resolves_hash_prefix_collisions_by_full_digest(cluster_like):
    rng = random.Random(0)

    def generate_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_url_parts(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [generate_url_parts() for _ in range(1000)] + [rules[0][:2]] * 500

    def reference_verdict(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matches, default=(0, "block", None))[1:]

    pages_df = frame(
        cluster_like,
        "url string",
        [(f"http://{host}{path}",) for host, path in url_parts],
    )
    verdicts_df = apply_url_rules(
        pages_df,
        frame(cluster_like, RULE_SCHEMA, rules),
        default="block",
        prefix_bytes=1,
    )
    expected = Counter(reference_verdict(*parts) for parts in url_parts)
    assert (
        Counter(collect_rows(verdicts_df, "host", "path", "verdict", "rule"))
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            frame(spark, "url string", []), frame(spark, RULE_SCHEMA, RULES)
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        frame(spark, "url string", [("http://a.net/",)]), frame(spark, RULE_SCHEMA, [])
    )
    assert collect_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.llm.documents import COLLIDING_COLUMNS, random_text
from tests.support import bag, create_df

LABELLED_URL_SCHEMA = "url string, label bigint"
RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "tie.test", "/"),
    UrlRule(BLOCK, "test", "/tie/"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate article URLs (label 0) and random-host, tracking and download URLs (label 1)."""
    rng = random.Random(seed)

    def generate_row(index: int) -> tuple[str, int]:
        site, section, title = random_text(rng.random(), 3).split()
        tracking_params = "&".join(f"{name}={rng.randrange(99)}" for name in "abcde")
        return [
            (f"https://{site}.test/{section}/{title}.htm", 0),
            (f"https://www.{site}.example/{title}?page=2", 0),
            (f"http://{rng.getrandbits(80):x}.test/{title}", 1),
            (f"https://{site}.test/{section}?{tracking_params}", 1),
            (f"https://{site}.test/{section}/{title}.exe", 1),
        ][index % 5]

    return [generate_row(index) for index in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    rows = [
        *generate_labelled_urls(1, 400),
        (None, 1),
        ("https://unlabelled.test/", None),
    ]
    return train_url_model(create_df(spark, LABELLED_URL_SCHEMA, rows), trees=5)


def test_classifies_unseen_urls_accurately(spark, model):
    rows = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 200)), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.label for row in rows) >= 196


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://tie.test/tie/", "tie.test", "/tie/", "test/tie/", BLOCK),
    ]
    urls_df = create_df(spark, "url string", [case[:1] for case in cases])
    assert set(bag(classify_urls(urls_df, model, RULES).drop("block_score"))) == set(
        cases
    )


def test_edge_case_urls_fall_back_to_model(spark, model):
    cases = [
        (None, "", ""),
        (None, "", ""),
        ("", "", ""),
        ("example.net/de/", "", ""),
        ("http://example.net", "example.net", ""),
        ("a://ÉI.internet?to=b://example.net/", "Éi.internet", ""),
        ("x://a\nb/c\nd#e/f", "a\nb", "/c\nd"),
        ("x://long.test" + "/1" * 50_000, "long.test", "/1" * 50_000),
    ]
    urls_df = create_df(spark, "url string", [case[:1] for case in cases])
    urls_df = urls_df.withColumns(
        {name: F.lit("clash") for name in [*COLLIDING_COLUMNS, "host"]}
    )
    classified_df = classify_urls(urls_df, model, RULES)
    rows = classified_df.collect()
    assert Counter((row.url, row.host, row.path) for row in rows) == Counter(cases)
    assert all(row.rule is None and row.features == "clash" for row in rows)
    assert all((row.verdict == BLOCK) == (0.5 <= row.block_score <= 1) for row in rows)
    assert classify_urls(urls_df.limit(0), model, RULES).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("a://b.test/", 1)], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, rows, verdict
):
    trained_model = train_url_model(create_df(spark, LABELLED_URL_SCHEMA, rows))
    assert (
        classify_urls(create_df(spark, "url string", [("a://c/",)]), trained_model)
        .first()
        .verdict
        == verdict
    )


def test_lexical_features_match_expected_values(spark):
    rows = [("x://aa-1/b/c?d=1&e", "aa-1", "/b/c")]
    parsed_df = create_df(spark, "url string, host string, path string", rows)
    features = parsed_df.withColumns(lexical_features()).first()
    assert (features.url_length, features.path_depth, features.parameters) == (18, 2, 2)
    assert (features.host_digit_ratio, features.host_entropy) == pytest.approx(
        (0.25, 1.5)
    )

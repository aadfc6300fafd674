from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexbeat.llm import urls
from hexbeat.llm.queries import URL_RULES
from tests.builders import make_df
from tests.llm.samples import with_conflicting_columns

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q=/de/#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (
            "https://example.net?to=http://example.com/de/",
            "example.net",
            "",
            None,
            "allow",
        ),
        ("https://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "https://example.com/de/\nx",
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        (
            "x://É.org/fr/" + "y" * 100_000,
            "É.org",
            "/fr/" + "y" * 100_000,
            "org/fr/",
            "allow",
        ),
        ("https://internet/", "internet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [(None, url) for url, *_ in expected]),
        "Host",
        "page",
        "n",
    )
    classified_df = urls.filter_urls(pages_df, make_df(spark, OUTCOMES, []), URL_RULES)
    assert Counter(
        map(
            tuple,
            classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        )
    ) == Counter(expected)
    assert set(pages_df.columns) - set(classified_df.columns) == {"Host"}


def test_hosts_with_few_labels_fall_back_to_domain_prior(sharded):
    # Synthetic hosts mapped to (labelled page count, bad page count).
    label_counts = {
        f"s{site}.good{domain}.test": (40, 2)
        for site in range(4)
        for domain in range(6)
    }
    label_counts |= {f"s{site}.made-up-spam.co.uk": (40, 36) for site in range(4)}
    label_counts |= {
        "hacked.good0.test": (300, 270),
        "unlucky.good1.test": (1, 1),
        "s0.spam.test": (200, 190),
    }
    outcomes = [
        (f"http://{host}/", i < n_bad)
        for host, (n_labelled, n_bad) in label_counts.items()
        for i in range(n_labelled)
    ]
    expected = {
        "hacked.good0.test": "block",
        "user@hacked.good0.test.:8080": "block",
        "s0.good0.test": "allow",
        "unlucky.good1.test": "allow",
        "new.made-up-spam.co.uk": "block",
        "new.good2.test": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = make_df(sharded, PAGES, [(0, f"https://{host}/") for host in expected])
    classified_df = urls.filter_urls(
        pages_df,
        make_df(
            sharded, OUTCOMES, [*outcomes, (None, False), ("http://192.0.2.1", None)]
        ),
    )
    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_recovers_prior_strength_from_simulated_data(spark):
    rng = np.random.default_rng(0)
    sample_sizes = rng.integers(1, 60, 4000)
    label_counts = zip(
        sample_sizes.tolist(),
        rng.binomial(sample_sizes, rng.beta(4, 16, len(sample_sizes))).tolist(),
    )
    assert urls._estimate_prior_strength(
        make_df(spark, "n bigint, n_bad bigint", label_counts), []
    ) == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize(
    ("a", "b"), [(0.9, 0.1), (0.1, 2), (3, 7), (30, 5), (400, 900)]
)
def test_lower_bound_approximates_beta_quantile(spark, a, b):
    lower_bound = (
        spark.range(1)
        .select(urls._beta_lower_bound(F.lit(a / (a + b)), F.lit(a + b), 0.95))
        .first()[0]
    )
    assert lower_bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(a, b, 10**5), 0.05), abs=0.4 / (a + b)
    )

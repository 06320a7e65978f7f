import random

import pytest

from civicspark.operators.taxonomy import map_categories, map_categories_by_rules
from tests.comparing import collect_rows

RULES_SCHEMA = "rule_id bigint, priority int, keyword string, category string"


def make_service_type_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "service_type string")


def test_keyword_order_takes_precedence_over_position_in_text(spark):
    expected = {
        "Mattress with graffiti": "Urban Maintenance",
        "Streetlight over POTHOLE": "Road Repair",
        "x" * 20_000 + " bulky ITEM": "Waste Management",
        "Street Light Out": "Other",
        None: "Other",
    }
    assert (
        dict(collect_rows(map_categories(make_service_type_df(spark, expected))))
        == expected
    )


def test_custom_keywords_are_matched_literally(spark):
    keywords = [("A.%_\\'${env:HOME}", "it's odd")]
    mapped_df = map_categories(
        make_service_type_df(spark, ["a.%_\\'${ENV:home}!", "ab__\\'"]),
        keywords=keywords,
    )
    assert [category for _, category in collect_rows(mapped_df)] == [
        "it's odd",
        "Other",
    ]


@pytest.mark.parametrize("max_inline_rules", [0, 200], ids=["by join", "inline"])
def test_rule_mapping_matches_naive_substring_search(spark, max_inline_rules):
    rng = random.Random(3)

    def random_string(max_length):
        return "".join(rng.choices("abÉé .\n😀", k=rng.randint(0, max_length)))

    rules = [
        (n, rng.choice([1, 2, None]), random_string(4), rng.choice(["A", "B", None]))
        for n in range(60)
    ]
    rules.append((60, 0, "a long KEYWORD", "C"))
    values = [random_string(12) for _ in range(200)] + [
        None,
        "b" * 9_000 + "a long keyword",
        "a long key",
    ]

    def find_best_match(text):
        matches = sorted(
            (p is None, p, n, c)
            for n, p, k, c in rules
            if k and c and k.lower() in (text or "").lower()
        )
        return matches[0][2:] if matches else (None, "Other")

    rules_df = spark.createDataFrame(rules, RULES_SCHEMA)
    actual = collect_rows(
        map_categories_by_rules(
            make_service_type_df(spark, values),
            rules_df,
            max_inline_rules=max_inline_rules,
        )
    )
    assert sorted(actual, key=repr) == sorted(
        ((text, *find_best_match(text)) for text in values), key=repr
    )

"""Test prediction with stored additive models on edge-case tables. All test data is synthetic."""

import pytest

from civicspark.forecast import additive
from civicspark.forecast.histories import plan_model_shards
from civicspark.queries import inputs
from civicspark.sources.tables import read_table
from tests.awkward_tables import write_table
from tests.building import monday, tallies
from tests.comparing import collect_rows


def model(model_id, category, neighbourhood, intercept=10.0, sigma=None):
    return (
        model_id,
        category,
        neighbourhood,
        monday(0),
        intercept,
        1.0,
        None,
        None,
        0.5,
        sigma,
    )


MODELS = [
    model(1, "a", "x", sigma=2.0),
    model(2, "a", None),
    model(3, None, "a"),
    *[model(4, None, None)] * 2,
    model(5, "", ""),
    model(6, "a", "nowhere"),
    model(7, "a", "x", intercept=None),
    model(8, "b", "a", intercept=5000.0),
]
COUNTS = (
    tallies("a", "x", [4, 5, 6]) * 2
    + tallies("b", "a", [9, 8])
    + tallies(None, "a", [7])
    + tallies("", "", [7])
)


@pytest.mark.parametrize(
    ("models", "counts", "n_rows"),
    [
        (MODELS, COUNTS, 16),
        (MODELS[:1], COUNTS, 3),
        (MODELS[7:8], COUNTS, 0),
        ([], COUNTS, 0),
        (MODELS, [], 0),
    ],
    ids=["odd", "one model", "none usable", "no models", "no counts"],
)
def test_presharded_and_unsharded_histories_give_same_predictions(
    spark, tmp_path, models, counts, n_rows
):
    write_table(tmp_path, "saved_models", models)
    write_table(tmp_path, "weekly_counts", counts)
    models_df = read_table(spark, str(tmp_path), "saved_models")
    series_df = inputs.load_node_series(spark, str(tmp_path))
    shard_plan = plan_model_shards(
        additive.filter_valid_models(models_df), packing=True
    )
    predictions = collect_rows(
        additive.predict(
            models_df, additive.histories(series_df, shard_plan), shares=shard_plan
        )
    )
    assert predictions == collect_rows(
        additive.predict(models_df, additive.histories(series_df))
    )
    assert len(predictions) == n_rows

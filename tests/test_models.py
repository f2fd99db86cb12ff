"""Tests for model quality on held-out data and handling of edge-case or empty input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketloom.models import (
    ban_risk,
    brand_affinity,
    category,
    features,
    price,
    segments,
)
from marketloom.operators import decode
from marketloom.plans import models
from marketloom.plans.common_sql import REQUESTS_CTE
from marketloom.sources.stores import VersionedTable
from marketloom.sources.tables import TableReader
from tests.support import log, collect_sorted_rows, run_sql

CUT_OFF = "2025-03-09T00:00:00Z"


@pytest.fixture
def tables(spark, sample_root):
    return TableReader(spark, str(sample_root / "sf0.1"))


def read_user_preferences(data_dir, column):
    columns = f"user_id, lower({column}) AS wish, msg_ts < '{CUT_OFF}' AS trains"
    return run_sql(
        f"WITH {REQUESTS_CTE} SELECT {columns} FROM requests WHERE user_id <> '' AND {column} <> ''",
        data_dir,
    ).to_pandas()


def test_category_classifier_meets_holdout_accuracy_without_label_leakage(
    tables, tmp_path
):
    catalog = tables.read("catalog_products")
    result = category.suggest_categories(catalog, str(tmp_path / "first"))
    held_out = result.dropna().toPandas()
    assert (held_out.label == held_out.predicted).mean() >= 0.88

    relabelled = catalog.withColumn(
        "category", F.when(features.is_held_out(), "other").otherwise(F.col("category"))
    )
    category.suggest_categories(relabelled, str(tmp_path / "second"))
    reloaded = PipelineModel.load(str(tmp_path / "second")).transform(
        catalog.join(result, "ordinal", "left_semi")
    )
    assert collect_sorted_rows(reloaded, "ordinal", "predicted") == collect_sorted_rows(
        result, "ordinal", "predicted"
    )


def test_ban_risk_model_meets_holdout_auc(spark, tables):
    scored = models.ban_risk_model(spark, tables.folder).toPandas()
    assert (
        scored.risk.between(0, 1).all()
        and len(scored) == tables.read("catalog_products").count()
    )
    positive_scores, negative_scores = (
        scored.risk[scored.held_out & (scored.banned == flag)].to_numpy()
        for flag in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores) + 1).mean() / 2 >= 0.7


def test_price_model_beats_median_baseline(spark, tables):
    rows = models.price_model(spark, tables.folder).toPandas()
    assert (np.isfinite(rows.expected_amount) & (rows.expected_amount > 0)).all()
    held_out = rows[rows.role == "held_out"]
    train_median = rows.amount[rows.role == "train"].median()
    model_error, baseline_error = (
        np.log(estimate / held_out.amount).abs().median()
        for estimate in (held_out.expected_amount, train_median)
    )
    assert model_error <= 0.6 * baseline_error


def test_brand_recommendations_beat_popularity_baseline(spark, tables, caplog):
    with caplog.at_level("INFO", "marketloom"):
        recommendations = (
            models.brand_affinity_model(spark, tables.folder, CUT_OFF)
            .toPandas()
            .groupby("user_id")
            .brand.agg(set)
        )
    preferences = read_user_preferences(tables.folder, "brand")
    train_brands, test_brands = (
        preferences[preferences.trains == flag].groupby("user_id").wish.agg(set)
        for flag in (True, False)
    )
    users_per_brand = preferences[preferences.trains].groupby("wish").user_id.nunique()
    popular_brands = sorted(
        users_per_brand.index, key=lambda brand: (-users_per_brand[brand], brand)
    )
    new_brands = {
        user: brands - train_brands[user]
        for user, brands in test_brands.items()
        if user in train_brands and brands - train_brands[user]
    }
    hits = sum(
        bool(brands & recommendations[user]) for user, brands in new_brands.items()
    )
    baseline_hits = sum(
        bool(
            brands
            & set(
                [brand for brand in popular_brands if brand not in train_brands[user]][
                    :5
                ]
            )
        )
        for user, brands in new_brands.items()
    )
    assert len(new_brands) >= 200 and hits > baseline_hits
    assert (
        f"hit_rate={hits / len(new_brands)}, popularity_hit_rate={baseline_hits / len(new_brands)}"
        in caplog.text
    )


def test_recommends_up_to_five_unseen_brands_per_shopper(spark, data_dir):
    recommendations = (
        models.brand_affinity_model(spark, data_dir, CUT_OFF)
        .toPandas()
        .sort_values("rank_no")
    )
    training = read_user_preferences(data_dir, "brand").query("trains")
    for user, seen in training.groupby("user_id").wish:
        user_recs = recommendations[recommendations.user_id == user]
        unseen = set(training.wish) - set(seen)
        assert list(user_recs.rank_no) == list(range(1, min(5, len(unseen)) + 1))
        assert (
            user_recs.brand.is_unique
            and set(user_recs.brand) <= unseen
            and user_recs.affinity.is_monotonic_decreasing
        )


def test_segments_are_compact_and_shoppers_are_assigned_to_nearest_centroid(
    spark, tables, tmp_path
):
    requests = decode.requests(tables.read("request_log"))
    result = (
        segments.segment_shoppers(requests, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    preferences = read_user_preferences(tables.folder, "category")
    vectors = pd.crosstab(preferences.user_id, preferences.wish, normalize="index")
    centroids = vectors.groupby(result.segment).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert result.segment.between(0, 7).all() and result.requests.equals(
        preferences.groupby("user_id").size()
    )
    assert np.allclose(
        result.distance,
        ((vectors.to_numpy() - centroids.loc[result.segment].to_numpy()) ** 2).sum(
            axis=1
        ),
    )
    assert (result.distance <= distances.min(axis=1) + 1e-6).mean() >= 0.98
    assert (
        result.distance.sum()
        <= 0.75 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    for segment, category_name, coordinate in collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read(), "segment", "category", "centre"
    ):
        assert coordinate == pytest.approx(centroids.loc[segment, category_name])


def test_shoppers_are_assigned_to_nearest_centroid_with_long_tail_categories(
    spark, tmp_path, as_if_large
):
    rng = np.random.default_rng(1)
    users = rng.integers(300, size=3000)
    preferences = pd.DataFrame(
        {"user_id": users, "category": users % 8 + 8 * rng.zipf(1.3, size=3000)}
    ).astype(str)
    result = (
        segments.segment_shoppers(spark.createDataFrame(preferences), str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    vectors = pd.crosstab(
        preferences.user_id, preferences.category, normalize="index"
    ).loc[result.index]
    distances = (
        (
            vectors.to_numpy()[:, None]
            - vectors.groupby(result.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (
        vectors.shape[1] > 1000
        and (result.distance <= distances.min(axis=1) + 1e-6).mean() >= 0.98
    )


def test_feature_count_is_independent_of_label_count(spark):
    train_df = spark.range(600, numPartitions=1).selectExpr(
        "string(id) AS label",
        "'cup' AS name",
        "'' AS description",
        "array('') AS tags",
        "'' AS brand",
    )
    assert category.fit(train_df).stages[-2].numFeatures == features.NUM_FEATURES


def test_single_shopper_forms_one_segment(spark, tmp_path):
    requests = decode.requests(
        log(spark, {"user_id": "u", "preferences": {"category": "toys"}})
    )
    assert collect_sorted_rows(segments.segment_shoppers(requests, str(tmp_path))) == [
        ("u", 1, 0, 0.0)
    ]


@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (models.category_classifier, "predicted IS NOT NULL"),
        (models.ban_risk_model, "risk BETWEEN 0 AND 1"),
        (models.price_model, "expected_amount > 0 AND expected_amount < double('inf')"),
        (models.shopper_segments, "segment BETWEEN 0 AND 7 AND distance < 2"),
    ],
)
def test_edge_case_rows_produce_valid_output(spark, awkward_dir, query, valid):
    result = query(spark, awkward_dir)
    assert result.where(valid).count() == result.count() > 0


def test_models_handle_empty_training_set(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    catalog = tables.read("catalog_products").where(features.is_held_out())
    empty_requests = decode.requests(log(spark))
    assert set(
        collect_sorted_rows(
            category.suggest_categories(catalog, str(tmp_path / "a")), "predicted"
        )
    ) == {(None,)}
    assert set(
        collect_sorted_rows(
            price.estimate_prices(catalog, str(tmp_path / "b")), "expected_amount"
        )
    ) == {(None,)}
    assert set(
        collect_sorted_rows(
            ban_risk.rank_by_risk(
                catalog, tables.read("denylist"), str(tmp_path / "c")
            ),
            "risk",
        )
    ) == {(0.5,)}
    assert brand_affinity.suggest_brands(
        empty_requests, CUT_OFF, str(tmp_path / "d")
    ).isEmpty()
    assert segments.segment_shoppers(empty_requests, str(tmp_path / "e")).isEmpty()


def test_empty_denylist_yields_zero_risk(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    scored = ban_risk.rank_by_risk(
        tables.read("catalog_products"),
        tables.read("denylist").limit(0),
        str(tmp_path / "model"),
    )
    assert set(collect_sorted_rows(scored, "risk")) == {(0.0,)}

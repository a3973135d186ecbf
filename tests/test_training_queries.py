"""Run the training queries on the full datasets and check holdout metrics. Ensembles use few trees by default."""

import numpy as np
import pytest
from riskloom.models.presets import GRIDS, SHOP
from riskloom.operators.sampling import split_quotas
from riskloom.queries import inputs
from riskloom.queries import training as queries
from riskloom.queries.features_sql import SHOP_FEATURE_JOB, STANDARD_SCALE_CARDS
from riskloom.sources.layouts import CARD_INPUTS
from tests.support import (
    assert_attributions_add_up,
    average_precision,
    read_report,
    run_sql,
)

METRICS_SCHEMA = (
    "auc_pr double, f1 double, precision double, recall double, roc_auc double, threshold double, "
    "tn bigint, fp bigint, fn bigint, tp bigint"
)

# Minimum average precision expected of a working model on the test set.
MIN_AVERAGE_PRECISION = {
    ("shop", "logreg"): 0.25,
    ("shop", "trees"): 0.5,
    ("card", "logreg"): 0.4,
    ("card", "trees"): 0.4,
}


@pytest.fixture
def written(output, monkeypatch):
    """Redirect the query's job to the test output directory and return its path."""
    monkeypatch.setattr(queries, "scratch_folder", lambda spark, name: output)
    return output


@pytest.fixture(scope="module")
def quotas(data_dir):
    """Return the (train, test) class counts for each dataset."""

    def get_split_counts(statement):
        counts = (
            run_sql(statement, data_dir)
            .to_pandas()["is_fraud"]
            .value_counts()
            .to_dict()
        )
        test_counts = split_quotas(counts, 0.2)
        return {
            label: counts[label] - test_counts[label] for label in counts
        }, test_counts

    return {
        "shop": get_split_counts(SHOP_FEATURE_JOB),
        "card": get_split_counts(STANDARD_SCALE_CARDS),
    }


def check_schema_and_collect(df, schema):
    assert ", ".join(map(" ".join, df.dtypes)) == schema
    return df.toPandas()


def fit_logistic_newton(x, y):
    """Return the L2-regularised logistic regression coefficients (C = 1), followed by the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return weights


def holdout_average_precision(scores):
    assert scores["score"].between(0, 1).all() and scores["row_id"].is_unique
    test_scores = scores[scores["split"] == "test"]
    assert len(test_scores) == -(-len(scores) // 5)
    return average_precision(test_scores["is_fraud"], test_scores["score"])


def test_logistic_coefficients_match_newtons_method(spark, data_dir):
    cards = run_sql(STANDARD_SCALE_CARDS, data_dir).to_pandas()
    names = [*CARD_INPUTS, "intercept"]
    weights = fit_logistic_newton(
        cards[list(CARD_INPUTS)], cards["is_fraud"].to_numpy()
    )
    actual = dict(queries.fit_logistic_regression(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(names, weights)), abs=5e-4)


def test_baseline_meets_min_holdout_average_precision(spark, data_dir):
    assert (
        holdout_average_precision(
            queries.logistic_smote_scores(spark, data_dir).toPandas()
        )
        >= MIN_AVERAGE_PRECISION["shop", "logreg"]
    )


def test_baseline_meets_min_metrics_on_stratified_folds(spark, data_dir):
    folds = queries.cross_validate_baseline(spark, data_dir).toPandas()
    assert sorted(folds["fold"]) == list(range(5))
    assert (
        np.ptp(folds["tp"] + folds["fn"]) <= 1
        and np.ptp(folds["tn"] + folds["fp"]) <= 1
    )
    assert (
        folds["auc_pr"].mean() >= MIN_AVERAGE_PRECISION["shop", "logreg"]
        and folds["roc_auc"].mean() >= 0.65
    )


def test_logistic_grid_search_ranks_c_values(spark, data_dir):
    grid = queries.grid_search_logistic(spark, data_dir).toPandas()
    assert (
        sorted(grid["param_c"]) == [0.1, 1, 10]
        and grid["mean_score"].min() >= MIN_AVERAGE_PRECISION["shop", "logreg"]
    )
    assert (
        grid["score_rank"] == grid["mean_score"].rank(method="min", ascending=False)
    ).all()


def test_out_of_fold_threshold_maximises_f1_on_training_scores(spark, data_dir):
    rows = queries.out_of_fold_threshold(spark, data_dir).toPandas()
    assert (rows["score"].isna() == (rows["fold"] == -1)).all()
    labels, scores = rows.dropna()[["is_fraud", "score"]].to_numpy().T
    f1 = {
        threshold: 2
        * labels[scores >= threshold].sum()
        / ((scores >= threshold).sum() + labels.sum())
        for threshold in sorted(scores)
    }
    best_threshold = max(f1, key=f1.get)
    assert (
        set(zip(rows["threshold"], rows["f1"]))
        == {(best_threshold, f1[best_threshold])}
        and f1[best_threshold] >= 0.5
    )


def test_card_model_round_trip_preserves_scores(spark, data_dir):
    rows = queries.model_round_trip(spark, data_dir).toPandas()
    assert (rows["score_before"] == rows["score_after"]).all()
    assert (rows["predicted"] == (rows["score_after"] >= 0.5)).all()
    assert (
        average_precision(rows["is_fraud"], rows["score_after"])
        >= MIN_AVERAGE_PRECISION["card", "logreg"]
    )


@pytest.mark.parametrize(
    "query, dataset",
    [(queries.weighted_trees_scores, "shop"), (queries.smote_trees_scores, "card")],
)
def test_ensembles_meet_min_holdout_average_precision(spark, data_dir, query, dataset):
    scores = check_schema_and_collect(
        query(spark, data_dir),
        "row_id bigint, is_fraud int, split string, score double",
    )
    assert holdout_average_precision(scores) >= MIN_AVERAGE_PRECISION[dataset, "trees"]


def test_ablating_suspect_features_has_little_effect_on_auc_pr(spark, data_dir):
    results = check_schema_and_collect(
        queries.feature_ablation(spark, data_dir),
        f"feature_set string, n_features int, {METRICS_SCHEMA}",
    )
    assert dict(zip(results["feature_set"], results["n_features"])) == {
        "all": 13,
        "reduced": 11,
    }
    assert (
        results["auc_pr"].min() >= MIN_AVERAGE_PRECISION["shop", "trees"]
        and np.ptp(results["auc_pr"]) <= 0.1
    )


def test_ensemble_attributions_are_additive(spark, data_dir):
    explanations_df = queries.train_and_explain(spark, data_dir)
    assert_attributions_add_up(explanations_df.collect())
    assert (
        holdout_average_precision(explanations_df.drop("attributions").toPandas())
        >= MIN_AVERAGE_PRECISION["shop", "trees"]
    )


def test_tree_grid_search_ranks_all_candidates(spark, data_dir):
    grid = queries.grid_search_trees(spark, data_dir).toPandas()
    assert (
        len(grid) == 8
        and grid["mean_score"].max() >= MIN_AVERAGE_PRECISION["card", "trees"]
    )
    assert (
        grid["score_rank"] == grid["mean_score"].rank(method="min", ascending=False)
    ).all()


def test_rebalancing_methods_use_same_train_test_split(spark, data_dir, quotas):
    counts_schema = "legit_before bigint, fraud_before bigint, legit_after bigint, fraud_after bigint"
    results = check_schema_and_collect(
        queries.compare_rebalancing_job(spark, data_dir),
        f"method string, {counts_schema}, {METRICS_SCHEMA}",
    )
    train_counts, test_counts = quotas["card"]
    resampled_counts = {
        row.method: (row.legit_after, row.fraud_after) for row in results.itertuples()
    }
    smoteenn_counts = resampled_counts.pop("smoteenn")
    assert resampled_counts == {
        "none": (train_counts[0], train_counts[1]),
        "undersample": (train_counts[1],) * 2,
        "smote": (train_counts[0],) * 2,
    }
    assert (
        smoteenn_counts[0] < train_counts[0] and smoteenn_counts[1] <= train_counts[0]
    )
    for row in results.itertuples():
        assert (
            {0: row.legit_before, 1: row.fraud_before},
            {0: row.tn + row.fp, 1: row.tp + row.fn},
        ) == (train_counts, test_counts)
        assert (
            row.auc_pr >= MIN_AVERAGE_PRECISION["card", "logreg"]
            and row.roc_auc >= 0.65
            and row.threshold == 0.5
        )


def test_learning_curves_end_at_min_loss_and_best_model_is_refitted(
    spark, data_dir, quotas, written
):
    schema = (
        "max_depth int, learning_rate double, n_trees int, val_rows bigint, val_frauds bigint, "
        "val_loss double, val_auc_pr double, kept boolean, selected boolean"
    )
    curves = check_schema_and_collect(
        queries.tree_stopping_search(spark, data_dir), schema
    ).sort_values("n_trees")
    val_counts = split_quotas(quotas["shop"][0], 0.2)
    assert set(zip(curves["val_rows"], curves["val_frauds"])) == {
        (sum(val_counts.values()), val_counts[1])
    }
    for _, curve in curves.groupby(["max_depth", "learning_rate"]):
        assert (
            curve["n_trees"].tolist() == list(range(1, len(curve) + 1))
            and curve["val_loss"].is_monotonic_decreasing
        )
        assert curve["kept"].tolist() == [False] * (len(curve) - 1) + [True]

    best_iterations, (best_model,) = (
        curves[curves["kept"]],
        curves[curves["selected"]].itertuples(),
    )
    assert (
        len(best_iterations) == 4
        and best_iterations["val_auc_pr"].min() > 0.5
        and best_iterations["val_loss"].max() < 0.6
    )
    assert (
        best_model.kept and best_model.val_auc_pr == best_iterations["val_auc_pr"].max()
    )
    nodes_df = spark.read.parquet(
        f"{written}/shop/models/trees_weighted/tree_nodes.parquet"
    )
    assert nodes_df.select("tree_no").distinct().count() == best_model.n_trees


def test_trained_models_are_explained_on_test_set(spark, data_dir, quotas, written):
    schema = (
        "dataset string, feature string, gain double, weight double, mean_abs_attribution double, "
        "mean_attribution double, gain_rank int, attribution_rank int, rank_gap int, n_trees int, max_depth int, "
        "learning_rate double, threshold double, test_rows bigint, test_frauds bigint, auc_pr double, "
        "base_value double, mean_margin double"
    )
    results = check_schema_and_collect(
        queries.explain_trained_model(spark, data_dir), schema
    )
    for dataset, signal_features in {
        "shop": {"time_since_signup"},
        "card": {"v5", "v9", "v13"},
    }.items():
        importances = results[results["dataset"] == dataset]
        test_counts = quotas[dataset][1]
        model = importances.iloc[0]
        assert (model.test_rows, model.test_frauds) == (
            sum(test_counts.values()),
            test_counts[1],
        )
        assert model.mean_margin == pytest.approx(
            model.base_value + importances["mean_attribution"].sum(), abs=1e-6
        )
        assert model.auc_pr >= MIN_AVERAGE_PRECISION[
            dataset, "trees"
        ] and signal_features & set(
            importances[importances["attribution_rank"] <= 4]["feature"]
        )
        assert (
            read_report(spark, f"{written}/{dataset}", "importance_comparison").count()
            == 15
        )
        assert read_report(
            spark, f"{written}/{dataset}", "attribution_importance"
        ).count() == len(importances)


def test_early_stopping_candidates_meet_min_average_precision_and_are_saved(
    spark, data_dir, quotas, written
):
    params_schema = "param_c double, n_trees int, max_depth int, learning_rate double"
    schema = f"model_key string, cut string, {params_schema}, cv_auc_pr double, {METRICS_SCHEMA}"
    results = check_schema_and_collect(
        queries.train_compare_by_stopping(spark, data_dir), schema
    )
    expected = [
        (model_key, threshold_type)
        for model_key in GRIDS
        for threshold_type in ("default", "tuned")
    ]
    assert sorted(zip(results["model_key"], results["cut"])) == expected
    for row in results[results["cut"] == "tuned"].itertuples():
        assert {0: row.tn + row.fp, 1: row.tp + row.fn} == quotas["card"][1]
        assert row.auc_pr >= MIN_AVERAGE_PRECISION["card", row.model_key.split("_")[0]]
        model_metadata = spark.read.parquet(
            f"{written}/card/models/{row.model_key}/saved_models.parquet"
        ).first()
        assert model_metadata.threshold == row.threshold
    assert (
        read_report(spark, f"{written}/card", "learning_curves")
        .where("selected")
        .count()
        == 2
    )


@pytest.mark.full_training
@pytest.mark.parametrize(
    "query, dataset",
    [
        (queries.train_compare_shop, "shop"),
        (queries.train_compare_cards, "card"),
        (queries.refit_and_select_job, None),
    ],
)
def test_fully_tuned_candidates_meet_min_average_precision(
    spark, data_dir, query, dataset
):
    results = query(spark, data_dir).collect()
    assert len(results) == 6
    for row in results:
        assert (
            row.auc_pr
            >= MIN_AVERAGE_PRECISION[
                dataset or row.dataset, row.model_key.split("_")[0]
            ]
        )

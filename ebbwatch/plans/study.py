"""Jobs that compare and tune the classifiers."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.models import CLASSIFIERS, Classifier, RandomForest
from ebbwatch.models.selection import (
    best_candidates,
    cross_validate,
    held_out_scores,
    validate_grids,
)
from ebbwatch.operators.customers import filter_labelled
from ebbwatch.operators.diagnostics import variance_report
from ebbwatch.operators.encoding import Encoding
from ebbwatch.operators.features import feature_table
from ebbwatch.operators.metrics import leaderboard
from ebbwatch.operators.reduction import reduced_spaces
from ebbwatch.operators.small_tables import from_rows
from ebbwatch.operators.splitting import with_split
from ebbwatch.operators.stored_sets import load_sets
from ebbwatch.operators.training_sets import (
    TrainingSets,
    balance_train_set,
    impute_and_balance,
)
from ebbwatch.plans.ingest import read_feeds
from ebbwatch.plans.inputs import (
    load_encoded_training_rows,
    build_default_training_sets,
)
from ebbwatch.session import run_in_parallel
from ebbwatch.sources.workspace import materialize, resolve_output_dir, write_table

# Hyperparameter candidates per model family, as overrides of its defaults. Defaults come first.
SEARCH_GRIDS = {
    "boosted_trees_depthwise": [
        {},
        {"max_depth": 3, "learning_rate": 0.15},
        {"max_depth": 2},
    ],
    "boosted_trees_leaf_limited": [
        {},
        {"max_depth": 4, "min_leaf_rows": 100},
        {"max_depth": 3, "learning_rate": 0.2},
    ],
    "random_forest": [{}, {"min_leaf_rows": 3}, {"max_depth": 12, "min_leaf_rows": 5}],
    "rbf_svm": [{}, {"c": 0.1}, {"c": 10.0}],
    "adaboost": [{}, {"n_stumps": 100}, {"n_bins": 256}],
    "logistic_regression": [{}, {"c": 0.03}, {"c": 0.001}],
    "knn_classifier": [{}, {"k": 15}, {"k": 45}],
    "decision_tree": [{}, {"max_depth": 6}, {"max_depth": 12, "min_leaf_rows": 50}],
    "gaussian_naive_bayes": [
        {},
        {"min_indicator_share": 0.05},
        {"use_indicators": False},
    ],
}

# Models used to evaluate the reduced feature sets.
REDUCTION_MODELS = {
    name: CLASSIFIERS[name] for name in ("logistic_regression", "random_forest")
}


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Train ten classifiers on one balanced train set and rank them by AUC on one test set.

    Writes every model's test `predictions` and the `leaderboard`.
    """
    run_dir = resolve_output_dir(spark, "comparison", output_dir)
    ranking = _rank_on_test_set(
        build_default_training_sets(spark, data_dir), classifiers, run_dir
    )
    return write_table(ranking, f"{run_dir}/leaderboard")


def compare_stored_sets(
    spark: SparkSession,
    train: str,
    test: str,
    key: str = "id",
    label: str = "churn",
    output_dir: str | None = None,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Rank ten classifiers on the datasets at the `train` and `test` paths, without preprocessing.

    On the output of `training_sets`, this reproduces `compare_models` without preparing the
    datasets again. Writes every model's test `predictions` and the `leaderboard`.
    """
    run_dir = resolve_output_dir(spark, "comparison", output_dir)
    datasets = load_sets(spark, train, test, key, label)
    ranking = _rank_on_test_set(datasets, classifiers, run_dir)
    n_features = F.lit(len(datasets.space.names)).cast("long")
    return write_table(
        ranking.withColumn("n_features", n_features), f"{run_dir}/leaderboard"
    )


def reduced_feature_study(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, Classifier] = REDUCTION_MODELS,
) -> DataFrame:
    """Measure how dropping collinear and then uninformative features affects test metrics.

    The feature sets 'all', 'pruned' and 'selected' share one split and its imputation medians;
    each is rebalanced and refitted. `auc_change` is relative to 'all'. Metrics are null for an
    empty feature set.
    """
    baseline = build_default_training_sets(spark, data_dir)
    original_train = baseline.customers.filter(F.col("split") == "train")
    spaces = {"all": baseline.space, **reduced_spaces(original_train, baseline.space)}

    def evaluate(name: str) -> DataFrame:
        space, datasets = spaces[name], baseline
        if name != "all":
            reduced_df = materialize(space.without_other_indicators(baseline.customers))
            datasets = balance_train_set(reduced_df, space, baseline.medians)
        ranking = leaderboard(held_out_scores(datasets, classifiers))
        return ranking.withColumn("feature_set", F.lit(name))

    rankings = run_in_parallel(
        spark, evaluate, [name for name in spaces if spaces[name].names]
    )
    experiments = from_rows(
        spark,
        [
            (name, model, sorted(spaces[name].names))
            for name in spaces
            for model in classifiers
        ],
        "feature_set string, model string, features array<string>",
    ).withColumn("n_features", F.size("features").cast("long"))
    baseline_auc = F.max(F.when(F.col("feature_set") == "all", F.col("auc")))
    metrics = reduce(DataFrame.unionByName, rankings)
    return experiments.join(metrics, ["feature_set", "model"], "left").select(
        *experiments.columns,
        F.lit(baseline.test.count()).cast("long").alias("n_test"),
        *("auc", "f1", "precision", "recall"),
        (F.col("auc") - baseline_auc.over(Window.partitionBy("model"))).alias(
            "auc_change"
        ),
    )


def churn_study(
    spark: SparkSession,
    customers: str,
    outcomes: str,
    prices: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Run the study end to end, from the paths of three CSV feeds to a ranking of classifiers.

    Writes malformed lines to `quarantine`, the table's shape and constant features to
    `diagnostics`, then the test `predictions` and the `leaderboard`.
    """
    run_dir = resolve_output_dir(spark, "study", output_dir)
    accounts, labels, history = read_feeds(
        spark, customers, outcomes, prices, f"{run_dir}/quarantine"
    )
    features = feature_table(
        accounts.ordered_rows(), labels.ordered_rows(), history.rows()
    )
    features = materialize(filter_labelled(features))
    encoding = Encoding.fit(features)
    encoded = encoding.encode(features)
    write_table(variance_report(encoded, encoding), f"{run_dir}/diagnostics")

    datasets = impute_and_balance(with_split(encoded), encoding)
    shape = {"n_customers": features.count(), "n_features": len(datasets.space.names)}
    return write_table(
        _rank_on_test_set(datasets, classifiers, run_dir, **shape),
        f"{run_dir}/leaderboard",
    )


def forest_cross_validation(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (4, 8, 12),
    n_folds: int = 3,
) -> DataFrame:
    """Tune random forest depth by cross-validation, imputing and balancing within each fold."""
    forests = {str(depth): RandomForest(max_depth=depth) for depth in depths}
    results = cross_validate(
        *load_encoded_training_rows(spark, data_dir), forests, n_folds
    )
    # There is one row per depth and fold from here on.
    depth_window = Window.partitionBy("model")
    rank_window = Window.orderBy(F.desc_nulls_last("mean_auc"), "max_depth")
    return results.select(
        F.col("model").cast("int").alias("max_depth"),
        "fold",
        F.sum("n_validation").over(depth_window).alias("n_customers"),
        "n_validation",
        "auc",
        F.avg("auc").over(depth_window).alias("mean_auc"),
    ).withColumn("is_best", F.rank().over(rank_window) == 1)


def tune_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: Mapping[str, Sequence[Mapping]] = SEARCH_GRIDS,
    n_folds: int = 3,
) -> DataFrame:
    """Grid search each model family, refit the best candidates and rank them on the test set.

    Every candidate is cross-validated on the train split only, so the test set is held out
    until the end. Writes each fold's AUC to `validation`, then `predictions` and the `leaderboard`.
    """
    run_dir = resolve_output_dir(spark, "tuning", output_dir)
    encoded, encoding = load_encoded_training_rows(spark, data_dir)
    space = encoding.space(encoded)
    split_df = with_split(encoded)
    train = split_df.filter(F.col("split") == "train")
    validation = validate_grids(train, space, CLASSIFIERS, grids, n_folds)
    selected = best_candidates(
        write_table(validation, f"{run_dir}/validation")
    ).collect()

    best_models = {
        name: replace(CLASSIFIERS[name], **grids[name][i]) for name, i, _ in selected
    }
    ranking = _rank_on_test_set(
        impute_and_balance(split_df, space), best_models, run_dir
    )
    tuning_summary = from_rows(
        spark,
        [
            (n, json.dumps(asdict(best_models[n])), len(grids[n]), auc)
            for n, _, auc in selected
        ],
        "model string, settings string, n_candidates int, validation_auc double",
    )
    return write_table(ranking.join(tuning_summary, "model"), f"{run_dir}/leaderboard")


def _rank_on_test_set(
    datasets: TrainingSets,
    classifiers: Mapping[str, Classifier],
    run_dir: str,
    **counts: int,
) -> DataFrame:
    predictions = write_table(
        held_out_scores(datasets, classifiers), f"{run_dir}/predictions"
    )
    counts |= {"n_train": datasets.train.count(), "n_test": datasets.test.count()}
    count_columns = {name: F.lit(count).cast("long") for name, count in counts.items()}
    return leaderboard(predictions).drop("n_scored").withColumns(count_columns)

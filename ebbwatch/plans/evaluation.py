"""Jobs that evaluate logged scores against outcomes.

All jobs use the latest valid score per model and customer, and only include labelled customers.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import metrics
from ebbwatch.operators.calibration import calibration_report
from ebbwatch.plans.inputs import load_labelled_scores


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve, counting ties as 0.5."""
    return metrics.roc_area(load_labelled_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002, without sorting its scores."""
    return metrics.approximate_roc_auc(load_labelled_scores(spark, data_dir))


def auc_confidence(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each model's AUC confidence interval, to distinguish real differences from noise."""
    return metrics.roc_auc_interval(load_labelled_scores(spark, data_dir), confidence)


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether two models differ in AUC on the customers that both have scored."""
    return metrics.paired_delong_test(load_labelled_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, which is most informative when churn is rare."""
    return metrics.precision_recall_area(load_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's ROC curve."""
    return metrics.roc_points(load_labelled_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, F1, precision and recall at cutoff 0.5."""
    return metrics.confusion_metrics(load_labelled_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by AUC and report all five metrics."""
    return metrics.leaderboard(load_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at 100 cutoffs, and flag the best."""
    return metrics.cutoff_sweep(load_labelled_scores(spark, data_dir))


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift by score decile, showing how many churners a campaign reaches."""
    return metrics.decile_lift(load_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve that maps each model's scores to churn probabilities."""
    return calibration_report(load_labelled_scores(spark, data_dir))

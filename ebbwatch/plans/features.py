"""Jobs that clean the accounts and prices, and turn them into features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.flags import is_unknown_flag, recode_flag
from ebbwatch.functions.names import column, public_name
from ebbwatch.operators.cleaning import clean_attributes
from ebbwatch.operators.customers import customers, filter_labelled, filter_unlabelled
from ebbwatch.operators.encoding import explain_encoding, fit_vocabulary
from ebbwatch.operators.joins import look_up
from ebbwatch.operators.price_history import build_monthly_history, find_invalid_prices
from ebbwatch.operators.vectors import numeric_feature_array
from ebbwatch.plans.inputs import (
    build_customer_features,
    load_encoded_training_rows,
    load_raw_customers,
)
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import resolve_output_dir, write_table


def clean_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `accounts`: deduplicated by id, without unused columns or invalid numeric values."""
    cleaned = clean_attributes(customers(SourceTables(spark, data_dir).accounts))
    reordered = cleaned.select(
        "id", *[column(name) for name in cleaned.columns if name != "id"]
    )
    return write_table(
        reordered, f"{resolve_output_dir(spark, 'cleaning', output_dir)}/accounts"
    )


def gas_flag_keep_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the gas flag of every account row, keeping unknown tokens for review."""
    raw_flag = F.col("has_gas")
    return SourceTables(spark, data_dir).accounts.select(
        "row_no",
        "id",
        recode_flag(raw_flag).alias("has_gas"),
        is_unknown_flag(raw_flag).alias("is_unknown"),
    )


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `features`: cleaned attributes, price statistics and tenure per labelled customer."""
    features = filter_labelled(build_customer_features(spark, data_dir))
    return write_table(
        features, f"{resolve_output_dir(spark, 'features', output_dir)}/features"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the numeric feature matrix and return its null and non-zero entries.

    `matrix` has one row per labelled customer, with numeric values in `numbers` (null if missing)
    and active indicator indices in `ones`. `feature_names` maps each `index` to a feature name.
    Category levels are never collected to the driver, so there is no cardinality limit.
    """
    base_dir = resolve_output_dir(spark, "matrix", output_dir)
    encoded, encoding = load_encoded_training_rows(spark, data_dir)
    feature_names = write_table(
        encoding.feature_list(encoded), f"{base_dir}/feature_names"
    )

    numeric_values = numeric_feature_array(encoding.numeric).alias("numbers")
    active_indices = F.array().cast("array<long>").alias("ones")
    df = encoded.select("id", "churn", numeric_values, active_indices, "indicators")
    for position in range(len(encoding.levels)):
        keyed_df = df.withColumn("feature", F.get("indicators", position))
        joined_df = look_up(
            keyed_df, feature_names.select("feature", "index"), "feature"
        )
        df = joined_df.withColumn(
            "ones", F.array_append("ones", F.col("index"))
        ).select(df.columns)
    matrix = write_table(
        df.withColumn("ones", F.sort_array(F.array_compact("ones"))),
        f"{base_dir}/matrix",
    )

    features = F.concat(
        F.lit([public_name(name) for name in encoding.numeric]), "indicators"
    )
    values = F.concat("numbers", F.array_repeat(F.lit(1.0), F.size("ones")))
    entries = F.inline(F.arrays_zip(features.alias("feature"), values.alias("value")))
    return matrix.select("id", entries, "churn").filter(~F.col("value").eqNullSafe(0.0))


def clean_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `history`: one row per meter and month, with corrections applied and gaps filled.

    Rows missing an id, a meter or a valid date are written to `quarantine` with a reason.
    """
    base_dir = resolve_output_dir(spark, "price-history", output_dir)
    prices = SourceTables(spark, data_dir).prices
    history = build_monthly_history(prices)
    write_table(find_invalid_prices(prices), f"{base_dir}/quarantine")
    return write_table(history, f"{base_dir}/history")


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `vocabulary`: the labelled customers' category levels and the indicator each gets."""
    vocabulary = fit_vocabulary(
        clean_attributes(filter_labelled(load_raw_customers(spark, data_dir)))
    )
    return write_table(
        vocabulary, f"{resolve_output_dir(spark, 'vocabulary', output_dir)}/vocabulary"
    )


def encode_new_customers(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Show how unlabelled customers would be encoded, flagging unseen category levels.

    Loads the vocabulary from `vocabulary_path` if given, otherwise fits it on labelled customers.
    """
    all_customers = clean_attributes(load_raw_customers(spark, data_dir))
    if vocabulary_path:
        vocabulary = spark.read.parquet(vocabulary_path)
    else:
        vocabulary = fit_vocabulary(filter_labelled(all_customers))
    return explain_encoding(filter_unlabelled(all_customers), vocabulary)

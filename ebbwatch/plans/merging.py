"""Jobs that join the source tables and audit their join keys."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.customers import customers
from ebbwatch.operators.joins import merge, full_outer_join_with_flags
from ebbwatch.operators.prices import PRICE_STATISTICS, compute_price_statistics
from ebbwatch.operators.profiling import audit_keys
from ebbwatch.sources.tables import SourceTables


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and unmatched ids that would make a join drop rows or fan out."""
    tables = SourceTables(spark, data_dir)
    aliases = {
        "sme_accounts": "account",
        "churn_outcomes": "outcome",
        "account_prices": "prices",
    }
    audit = audit_keys({name: tables.read(name) for name in aliases})
    return audit.withColumnsRenamed(
        {f"n_without_{name}": f"n_without_{alias}" for name, alias in aliases.items()}
    )


def join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accounts to outcomes on id with null-safe equality, without deduplicating."""
    tables = SourceTables(spark, data_dir)
    return merge(tables.accounts, tables.outcomes)


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accounts to their full price history; an unmatched account row appears once."""
    tables = SourceTables(spark, data_dir)
    return merge(tables.accounts, tables.prices, how="left")


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of both energy prices for each id."""
    return compute_price_statistics(SourceTables(spark, data_dir).prices)


def attach_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join customers to their price statistics, flagging which sides have each id."""
    tables = SourceTables(spark, data_dir)
    flags = ("in_accounts", "in_prices")
    joined = full_outer_join_with_flags(
        customers(tables.accounts), compute_price_statistics(tables.prices), flags
    )
    return joined.select("id", *flags, "date_activ", "net_margin", *PRICE_STATISTICS)

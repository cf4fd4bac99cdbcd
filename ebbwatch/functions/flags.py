"""Recoding of boolean columns that the billing system exports as 't' or 'f'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only valid flag values; matching is case- and whitespace-sensitive.
TRUE_TOKEN, FALSE_TOKEN = "t", "f"


def flag_to_int(token: Column) -> Column:
    """Map 't' to 1, 'f' to 0 and anything else to null."""
    return F.when(token == TRUE_TOKEN, 1).when(token == FALSE_TOKEN, 0)


def recode_flag(token: Column) -> Column:
    """Map 't' to '1' and 'f' to '0', leaving other values unchanged for review."""
    return F.coalesce(flag_to_int(token).cast("string"), token)


def is_unknown_flag(token: Column) -> Column:
    """Check whether the value is non-null and neither 't' nor 'f'."""
    return token.isNotNull() & flag_to_int(token).isNull()

"""Quoting and escaping of column names that come from file headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that preparation and scoring add alongside the features.
_RESERVED_COLUMNS = {
    *("id", "row_no", "churn", "indicators", "split", "fold"),
    *("synthetic", "synthetic_no", "parent_id", "neighbour_id", "gap"),
    *("numbers", "point", "bins", "features", "effects"),
    *("margin", "log_odds", "farthest_distance", "score", "prediction"),
}
_ESCAPE_PREFIX = "_feature_"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def safe_feature_name(feature: str) -> str:
    """Return a feature's column name in encoded rows, prefixed if it could cause a collision."""
    is_reserved = feature.lower() in _RESERVED_COLUMNS or feature.startswith("_")
    return _ESCAPE_PREFIX + feature if is_reserved else feature


def public_name[Name: (str, Column)](working: Name) -> Name:
    """Strip the escape prefix to recover the original feature name."""
    if isinstance(working, str):
        return working.removeprefix(_ESCAPE_PREFIX)
    return F.regexp_replace(working, f"^{_ESCAPE_PREFIX}", "")

"""Drop-first one-hot encoding of categorical columns.

An encoded row holds `id`, `churn`, its numeric features and `indicators`, the names of its active
indicators. Row size and query plan size therefore don't grow with cardinality, and encoding needs
only each column's reference level. The full list of levels is only required for modelling.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.names import column, public_name, safe_feature_name
from ebbwatch.operators.features import (
    category_features,
    numeric_features,
    whole_number_features,
)
from ebbwatch.operators.joins import look_up
from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.operators.small_tables import collect_bounded, from_rows
from ebbwatch.operators.summaries import stack_indicators

# A model holds weights for every indicator, so all of its levels must fit in memory.
MAX_MODEL_LEVELS = 250_000

# Models are fitted from multiple threads, and Spark ML transformers are not thread-safe.
_LOOKUP_LOCK = Lock()


def stack_levels(
    df: DataFrame, category_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the categorical columns into `column_name` and `level` rows."""
    return df.unpivot(
        list(id_cols), [column(name) for name in category_cols], "column_name", "level"
    )


def level_counts(df: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Compute `n_customers` for each non-null level of each categorical column in one scan."""
    non_null = stack_levels(df, category_cols).filter(F.col("level").isNotNull())
    return non_null.groupBy("column_name", "level").agg(
        F.count("*").alias("n_customers")
    )


def fit_vocabulary(df: DataFrame) -> DataFrame:
    """Return all levels, uncapped, with their `position` in code point order and indicator name.

    The first level of each column is the reference level and has no indicator.
    """
    counts = level_counts(df, category_features(df))
    numbered = with_row_numbers(counts, ["column_name"], ["level"], "position")
    return numbered.select(
        "column_name",
        "level",
        F.col("position").cast("int"),
        "n_customers",
        F.when(F.col("position") > 1, F.concat_ws("_", "column_name", "level")).alias(
            "feature"
        ),
    )


def explain_encoding(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Classify each id's categorical values as missing, unseen, base or indicator."""
    join_key = F.struct("column_name", "level").alias("key")
    levels = stack_levels(df, category_features(df), ["id"]).withColumn("key", join_key)
    status = (
        F.when(F.col("level").isNull(), "missing")
        .when(F.col("position").isNull(), "unseen")
        .when(F.col("position") == 1, "base")
        .otherwise("indicator")
    )
    joined = look_up(levels, vocabulary.select(join_key, "position", "feature"), "key")
    return joined.select(
        "id", "column_name", "level", status.alias("status"), "feature"
    )


@dataclass(frozen=True)
class Encoding:
    """A one-hot encoder for a feature table with arbitrary column names.

    `numeric` and `whole_numbers` hold encoded column names (see `safe_feature_name`). `levels`
    holds each categorical column's first level, the reference level, which has no indicator.
    """

    numeric: Sequence[str]
    whole_numbers: Sequence[str] = ()
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    key: str = "id"
    label: str = "churn"

    @classmethod
    def fit(cls, features: DataFrame, key: str = "id", label: str = "churn") -> Self:
        """Fit on all numeric and string columns except the key and label, at any cardinality."""
        names = [name for name in features.columns if name not in (key, label)]
        renamed = features.select(
            *[column(name).alias(safe_feature_name(name)) for name in names]
        )
        if not numeric_features(renamed):
            raise InputError("the feature table has no numeric feature")
        category_cols = [public_name(name) for name in category_features(renamed)]
        bases = (
            features.agg(*[F.min(column(n)) for n in category_cols]).first()
            if category_cols
            else ()
        )
        levels = {
            name: [] if base is None else [base]
            for name, base in zip(category_cols, bases)
        }
        encoding = cls(
            numeric_features(renamed),
            whole_number_features(renamed),
            levels,
            key,
            label,
        )
        if any(
            name.startswith(f"{category}_")
            for category in category_cols
            for name in names
        ):
            encoding._require_unique_names(features)
        return encoding

    def encode(self, features: DataFrame) -> DataFrame:
        """Replace the categorical columns with an `indicators` array sorted by code point.

        Levels unseen during fitting are included in the array but have no vector index.
        """
        active = [
            F.when(column(name) != levels[0], F.concat(F.lit(f"{name}_"), column(name)))
            for name, levels in self.levels.items()
            if levels
        ]
        indicators = F.sort_array(
            F.array_compact(F.array(*active).cast("array<string>"))
        )
        aliases = {self.key: "id", self.label: "churn"} | {
            public_name(n): n for n in self.numeric
        }
        passthrough_cols = [
            name for name in features.columns if name not in self.levels
        ]
        return features.select(
            *[column(name).alias(aliases.get(name, name)) for name in passthrough_cols],
            indicators.alias("indicators"),
        )

    def indicator_counts(self, encoded: DataFrame) -> DataFrame:
        """Return the `feature`, `source_column` and `count` of each indicator that occurs."""
        source_col = F.lit(None).cast("string")
        for name in sorted(self.levels, key=len):
            source_col = F.when(
                F.col("feature").startswith(f"{name}_"), name
            ).otherwise(source_col)
        counts = stack_indicators(encoded).groupBy("feature").count()
        return counts.select("feature", source_col.alias("source_column"), "count")

    def feature_list(self, encoded: DataFrame) -> DataFrame:
        """Return each `feature` with its zero-based model `index` and its `source_column`."""
        numeric = [
            (index, name, name)
            for index, name in enumerate(map(public_name, self.numeric))
        ]
        schema = "index long, feature string, source_column string"
        category_cols = F.lit(list(self.levels)).cast("array<string>")
        order_by = [F.array_position(category_cols, F.col("source_column")), "feature"]
        indicators = with_row_numbers(
            self.indicator_counts(encoded), [], order_by, "position"
        )
        index = (F.col("position") + (len(numeric) - 1)).alias("index")
        return from_rows(encoded.sparkSession, numeric, schema).unionByName(
            indicators.select(index, "feature", "source_column")
        )

    def space_of(self, indicators: Iterable[tuple[str, str]]) -> "FeatureSpace":
        """Build a feature space from the numeric features and (indicator, source column) pairs."""
        levels = {
            name: list(known_levels[:1]) for name, known_levels in self.levels.items()
        }
        for indicator, category in sorted(indicators):
            levels[category].append(indicator.removeprefix(f"{category}_"))
        return FeatureSpace(
            self.numeric, self.whole_numbers, levels, self.key, self.label
        )

    def space(
        self, encoded: DataFrame, max_levels: int = MAX_MODEL_LEVELS
    ) -> "FeatureSpace":
        """Build a model's feature space from all features in the encoded rows."""
        indicators = self.indicator_counts(encoded).drop("count")
        error_hint = (
            "category levels; drop or group the widest columns before modelling"
        )
        return self.space_of(
            collect_bounded(indicators, max_levels, error_hint) if self.levels else []
        )

    def _require_unique_names(self, features: DataFrame) -> None:
        category_cols = [column(name) for name in self.levels]
        counts = (
            fit_vocabulary(features.select(*category_cols))
            .groupBy("feature")
            .count()
            .dropna()
        )
        is_numeric = F.col("feature").isin([public_name(name) for name in self.numeric])
        if duplicate := counts.filter(is_numeric | (F.col("count") > 1)).first():
            raise InputError(f"two features would both be named {duplicate.feature}")


@dataclass(frozen=True)
class FeatureSpace(Encoding):
    """A model's ordered input features. Here `levels` holds all levels, sorted."""

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        key: str = "id",
        label: str = "churn",
        max_levels: int = MAX_MODEL_LEVELS,
    ) -> Self:
        encoding = Encoding.fit(features, key, label)
        return encoding.space(encoding.encode(features), max_levels)

    @cached_property
    def indicators(self) -> list[str]:
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]

    @property
    def names(self) -> list[str]:
        """The public feature names: numeric features first, then indicators."""
        return [*map(public_name, self.numeric), *self.indicators]

    @property
    def source_columns(self) -> list[str]:
        """The source column of each feature in `names`."""
        category_cols = (
            name for name, levels in self.levels.items() for _ in levels[1:]
        )
        return [*map(public_name, self.numeric), *category_cols]

    def narrowed(self, names: Collection[str]) -> Self:
        """Return a feature space restricted to the given features."""
        numeric = [name for name in self.numeric if public_name(name) in names]
        indicators = list(zip(self.names, self.source_columns))[len(self.numeric) :]
        subspace = self.space_of(pair for pair in indicators if pair[0] in names)
        return replace(subspace, numeric=numeric)

    def without_other_indicators(self, encoded: DataFrame) -> DataFrame:
        """Filter each row's `indicators` to those in this feature space."""
        vocabulary = F.from_json(F.lit(json.dumps(self.indicators)), "array<string>")
        filtered = F.sort_array(F.transform("_slots", lambda index: vocabulary[index]))
        return (
            self.with_slots(encoded).withColumn("indicators", filtered).drop("_slots")
        )

    def with_ones(self, encoded: DataFrame) -> DataFrame:
        """Add `_ones`, a sparse binary indicator vector. The feature space must have indicators."""
        with _LOOKUP_LOCK:
            return self._lookup.transform(encoded)

    def with_slots(self, encoded: DataFrame) -> DataFrame:
        """Add `_slots`, the vector indices of the row's active indicators in ascending order."""
        if not self.indicators:
            return encoded.withColumn("_slots", F.array().cast("array<int>"))
        indices = F.unwrap_udt("_ones")["indices"]
        return self.with_ones(encoded).withColumn("_slots", indices).drop("_ones")

    @cached_property
    def _lookup(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self.indicators, "indicators", "_ones"
        )

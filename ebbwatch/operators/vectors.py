"""Assemble encoded rows into sparse feature vectors for Spark ML."""

from collections.abc import Sequence

from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.scaling import ScalingParams


def numeric_feature_array(
    cols: Sequence[str], scaling: ScalingParams | None = None
) -> Column:
    """Return the numeric features as an array of doubles, standardised if `scaling` is given."""
    return F.array(*map(scaling.standardised if scaling else column, cols)).cast(
        "array<double>"
    )


def with_feature_vector(
    encoded: DataFrame, space: FeatureSpace, scaling: ScalingParams | None = None
) -> DataFrame:
    """Add a `features` vector of numeric features (NaN if missing) followed by indicators.

    With `scaling`, indicators are divided by their standard deviation but not centred, to preserve
    sparsity. The offset does not affect distances, correlations or models with an intercept.
    """
    to_col = scaling.standardised if scaling else column
    numeric_cols = {
        f"_number_{index}": to_col(name) for index, name in enumerate(space.numeric)
    }
    df = encoded.withColumns(numeric_cols)
    input_cols = list(numeric_cols)
    if space.indicators:
        df = space.with_ones(df)
        input_cols.append("_scaled_ones" if scaling else "_ones")
    if space.indicators and scaling:
        factors = Vectors.dense(
            [1 / scaling.divisor(name) for name in space.indicators]
        )
        scaler = ElementwiseProduct(
            scalingVec=factors, inputCol="_ones", outputCol="_scaled_ones"
        )
        df = scaler.transform(df)
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df).drop("_ones", *input_cols)

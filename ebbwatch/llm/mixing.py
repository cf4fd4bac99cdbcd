"""Mix sources to target weights by iterative proportional fitting (Deming and Stephan, 1940).

A cell is a group of documents with the same value in every balanced column, e.g. source, language
and topic. Cell weights are rescaled one column at a time so that the expected token counts per
source, then per language, then per topic match their targets, until the weights converge. A cell's
weight, capped at 1, is the sampling probability for each of its documents.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError, require_columns
from ebbwatch.functions.draws import uniform
from ebbwatch.functions.names import column
from ebbwatch.llm.blocks import Texts, Words, group_start_mask, parent_indices
from ebbwatch.llm.documents import (
    DOC_KEY,
    Arrays,
    key_columns,
    compute_text_metrics,
    temp_column_name,
    require_document_columns,
    text_bytes,
    with_struct_fields,
)
from ebbwatch.llm.hot_keys import salted_join
from ebbwatch.llm.scratch import persist_table, temporary
from ebbwatch.operators.small_tables import MAX_BROADCAST_ROWS, collect_if_small

# Without a cap, the weight of a level that cannot reach its target would grow without bound.
_MAX_WEIGHT = 1e9
_KEYWORD_BYTES = 5


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the values of one column. Null is treated as a value.

    Values listed in `shares` get those shares. The others split the remainder in proportion to
    their token counts raised to `exponent`: 1 preserves their proportions and 0 makes them uniform.
    Listed values with no tokens are ignored, and the shares are normalised to sum to 1.
    """

    column: str
    shares: Mapping[str | None, float] = field(default_factory=dict)
    exponent: float = 1.0


def mix_sources(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    token_count_col: str = "n_tokens",
    seed: int = 42,
    tolerance: float = 1e-6,
    max_sweeps: int = 200,
    max_local_cells: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add `probability` and `selected` to sample about `token_share` of tokens in the target mix.

    Sampling is without replacement. A value with too few tokens for its share is selected in full,
    and the shortfall is redistributed to the others. Null or negative token counts are treated as
    0, and cells with no tokens are never sampled. Sampling is by hash of id and text, so duplicate
    rows get the same result, even with null ids. Other columns are preserved unless they share a
    name with an output column. Empty input returns an empty DataFrame.

    Fitting stops when every probability changes by less than `tolerance` in an iteration, or after
    `max_sweeps` iterations. Up to `max_local_cells` cells (a few numbers each) are fitted on the
    driver and broadcast, so no documents are shuffled. Above that limit, the same algorithm runs in
    Spark and the weights are joined back.
    """
    require_document_columns(
        docs, token_count_col, *[marginal.column for marginal in marginals]
    )
    shares = [share for marginal in marginals for share in marginal.shares.values()]
    if not marginals or not 0 < token_share <= 1 or min(shares, default=0) < 0:
        raise InputError(
            "mixing needs a marginal, no negative share and a token_share in (0, 1]"
        )
    level_cols = [f"level_{i}" for i in range(len(marginals))]
    levels = [
        _hash_level(column(m.column)).alias(name)
        for m, name in zip(marginals, level_cols)
    ]
    token_sum = F.sum(F.greatest(column(token_count_col).cast("long"), F.lit(0))).alias(
        "tokens"
    )
    aggregated = docs.groupBy(*levels).agg(token_sum, F.count("*").alias("count"))
    rows = docs.select(*levels, *key_columns(), F.struct("*").alias("row"))

    with temporary(aggregated, "cells") as cell_counts:
        nonempty_cells = cell_counts.filter("tokens > 0").drop("count")
        cells = nonempty_cells.withColumn("weight", F.lit(float(token_share)))
        targets = {
            n: _compute_token_targets(nonempty_cells, n, m, token_share)
            for n, m in zip(level_cols, marginals)
        }
        local_cells = collect_if_small(cells, max_local_cells)
        if local_cells is None:
            weights = _rake_in_spark(cells, targets, tolerance, max_sweeps)
            weights = persist_table(
                cell_counts.join(weights, level_cols, "left"), "weights"
            )
            joined = salted_join(
                rows, weights, level_cols, F.xxhash64(*DOC_KEY), "left"
            )
        else:
            weights = _rake_in_memory(local_cells, targets, tolerance, max_sweeps)
            weights = F.broadcast(docs.sparkSession.createDataFrame(weights))
            joined = rows.join(weights, level_cols, "left")

    weight_col = temp_column_name()
    probability = F.least(F.coalesce(weight_col, F.lit(0.0)), F.lit(1.0))
    draw = uniform(F.struct(*key_columns()), "mixing", seed)
    return (
        joined.select("row.*", F.col("weight").alias(weight_col))
        .withColumns({"probability": probability, "selected": draw < probability})
        .drop(weight_col)
    )


def _hash_level(value: Column) -> Column:
    """Hash a value so that cell keys have a fixed size regardless of value length."""
    return F.xxhash64(value.cast("string"))


def _compute_token_targets(
    cells: DataFrame, level_col: str, marginal: Marginal, token_share: float
) -> DataFrame:
    """Compute the `target` token count for each level of one column."""
    explicit_share = F.lit(None).cast("double")
    if marginal.shares:
        keys = F.array(*[_hash_level(F.lit(value)) for value in marginal.shares])
        shares = F.lit([float(share) for share in marginal.shares.values()])
        explicit_share = F.try_element_at(
            F.map_from_arrays(keys, shares), F.col(level_col)
        )
    levels = cells.groupBy(level_col).agg(F.sum("tokens").alias("tokens"))
    size_weight = F.when(explicit_share.isNull(), F.pow("tokens", marginal.exponent))
    sums = levels.agg(
        F.sum("tokens"), F.sum(explicit_share), F.sum(size_weight)
    ).first()
    total_tokens, explicit_sum, weight_sum = (value or 0 for value in sums)

    remainder = max(1 - explicit_sum, 0) if weight_sum else 0
    share = F.coalesce(explicit_share, size_weight * remainder / (weight_sum or 1)) / (
        (explicit_sum + remainder) or 1
    )

    # Redistribute the shortfall of exhausted levels. Repeat, since this may exhaust other levels.
    budget = scaled_budget = token_share * total_tokens
    while True:
        has_capacity = share * scaled_budget < F.col("tokens")
        sums = levels.agg(
            F.sum(F.when(~has_capacity, F.col("tokens"))),
            F.sum(F.when(has_capacity, share)),
        )
        capped_tokens, uncapped_share = (value or 0 for value in sums.first())
        if (
            not uncapped_share
            or capped_tokens + uncapped_share * scaled_budget >= budget * (1 - 1e-9)
        ):
            return levels.select(
                level_col, F.least(share * scaled_budget, "tokens").alias("target")
            )
        scaled_budget = (budget - capped_tokens) / uncapped_share


def _rake_in_memory(
    cells: pa.Table, targets: dict[str, DataFrame], tolerance: float, max_sweeps: int
) -> pa.Table:
    cells = cells.sort_by([(name, "ascending") for name in targets])
    tokens = cells["tokens"].to_numpy()
    weight = cells["weight"].to_numpy()
    levels = [
        np.unique(cells[name].to_numpy(), return_inverse=True)[1] for name in targets
    ]
    # Safe to collect: a column has no more levels than there are cells.
    local_targets = [
        table.toArrow().sort_by(name)["target"].to_numpy()
        for name, table in targets.items()
    ]
    for _ in range(max_sweeps):
        prev_probability = np.minimum(weight, 1)
        for level, target in zip(levels, local_targets):
            expected = np.bincount(level, tokens * np.minimum(weight, 1))
            factor = np.divide(
                target, expected, out=np.zeros(len(target)), where=expected > 0
            )
            weight = np.minimum(weight * factor[level], _MAX_WEIGHT)
        if np.abs(np.minimum(weight, 1) - prev_probability).max(initial=0) < tolerance:
            break
    return cells.select(list(targets)).append_column("weight", pa.array(weight))


def _rake_in_spark(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float, max_sweeps: int
) -> DataFrame:
    probability = F.least("weight", F.lit(1.0))
    aggs = F.sum(F.col("tokens") * probability).alias("expected"), F.count("*").alias(
        "count"
    )
    factor = F.coalesce(F.try_divide("target", "expected"), F.lit(0.0))
    weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
    with ExitStack() as temp_tables:
        for _ in range(max_sweeps):
            # Drop the previous iteration's temporary tables once this iteration completes.
            with temp_tables.pop_all():
                cells = cells.withColumn("before", probability)
                for name, target in targets.items():
                    levels = cells.groupBy(name).agg(*aggs).join(target, name)
                    levels = temp_tables.enter_context(temporary(levels, "levels"))
                    raked = salted_join(cells, levels, [name], F.xxhash64(*targets))
                    raked = raked.withColumn("weight", weight).select(cells.columns)
                    cells = temp_tables.enter_context(temporary(raked, "cells"))
            if cells.filter(
                F.abs(probability - F.col("before")) >= tolerance
            ).isEmpty():
                break
        return persist_table(cells.select(*targets, "weight"), "weights")


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add heuristic `n_tokens` and `topic` columns to a corpus without token counts or topics.

    `n_tokens` is the word count. `topic` is one of `n_topics` hash buckets of the document's
    keyword: its most frequent word of at least five bytes, with ties broken by smallest hash.
    Texts with no such word, including null texts, get a null topic.
    """
    require_columns(docs.columns, ["text"], "the document table")

    def compute_tokens_and_topic(array: pa.Array) -> Arrays:
        words = Words(Texts(array).lower_ascii())
        is_long = words.ends - words.starts >= _KEYWORD_BYTES
        # Pack the row index into the high 32 bits and the word hash into the low 32 bits.
        pairs = (parent_indices(words.offsets) << 32) + (words.hashes() >> 32).astype(
            np.int64
        )
        pairs, counts = np.unique(pairs[is_long], return_counts=True)
        pairs = pairs[np.lexsort((-counts, pairs >> 32))]
        keywords = pairs[group_start_mask(pairs >> 32)]
        topic = np.full(len(array), -1)
        topic[keywords >> 32] = keywords % 2**32 % n_topics
        return np.diff(words.offsets), pa.array(topic, mask=topic < 0)

    return with_struct_fields(
        docs,
        compute_text_metrics(
            compute_tokens_and_topic, "n_tokens long, topic int", text_bytes()
        ),
    )

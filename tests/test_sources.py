import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.operators.small_tables import broadcast_if_small
from ebbwatch.plans import merging
from ebbwatch.sources.batch_tables import AppendTable, KeyedTable
from ebbwatch.sources.workspace import (
    resolve_output_dir,
    get_checkpoint_dir,
    write_table,
)
from tests.support import assert_same_rows, get_physical_plan, count_scanned_rows


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="account_prices"):
        merging.price_stats(spark, str(tmp_path))


def test_output_dirs_are_unique_and_never_overwritten(spark):
    output_dir = resolve_output_dir(spark, "job")
    assert output_dir.startswith(get_checkpoint_dir(spark))
    assert output_dir != resolve_output_dir(spark, "job")
    write_table(spark.range(1), output_dir)
    with pytest.raises(PySparkException, match="already exists"):
        write_table(spark.range(2), output_dir)


def test_broadcasts_only_small_lookup_tables(spark):
    plans = [
        get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(n), 5), "id")
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
    long_text_df = spark.range(2).withColumn("level", F.repeat(F.lit("x"), 2000))
    joined_df = spark.range(99).join(broadcast_if_small(long_text_df), "id")
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_retrying_uncommitted_batch_is_idempotent(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    table.append("2016/01 a-b", spark.range(1))

    def interrupt_commit(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("ebbwatch.sources.files.create_marker", interrupt_commit)
        table.append("second", spark.range(1, 3))
    assert_same_rows(table.read(), [[0]])

    for _ in range(2):
        table.append("second", spark.range(1, 3))
    assert table.batches() == ["2016/01 a-b", "second"]
    assert_same_rows(table.read(), [[0], [1], [2]])


def test_snapshots_preserve_upserts_and_deletes(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2), {}
    batches = [
        {"a": 1, None: 2},
        {"a": -1, "b": 3},
        {None: 4},
        {"c": 5, "b": -1},
        {"a": 6},
        {},
    ]
    for batch_id, batch in enumerate(batches):
        batch_df = spark.createDataFrame(list(batch.items()), "key string, value int")
        table.upsert(str(batch_id), batch_df, delete_if=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | batch).items() if value >= 0
        }
        assert_same_rows(table.read(), expected.items())
    assert len({path.rsplit("/", 2)[0] for path in table.read().inputFiles()}) <= 2


def test_merge_matches_existing_rows_with_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, n long")
    for batch_id in "xyy":
        table.merge(
            batch_id,
            df,
            lambda old, new: old.union(new).groupBy("key").agg(F.sum("n").alias("n")),
        )
    assert_same_rows(table.read(), [(None, 2), ("a", 4)])


def test_key_lookup_prunes_buckets(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"], n_buckets=20).upsert(
        "all", spark.range(2000)
    )
    matched_df = KeyedTable(spark, str(tmp_path), ["id"]).rows_of(spark.range(7, 9))
    assert_same_rows(matched_df, [[7], [8]])
    assert count_scanned_rows(matched_df) < 300

"""Test that table overwrites are atomic, batch writes are idempotent, and existing table data is never deleted."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lintel.operators.frames import (
    create_local_dataframe,
    materialise,
    repartition_for_parallelism,
)
from lintel.session import (
    CHECKPOINT_SETTING,
    get_scratch_root,
    run_concurrently,
    temporary_steps,
)
from lintel.sources.inputs import fingerprint_inputs, read_table
from lintel.sources.warehouse import SchemaMismatchError, Warehouse
from tests.support import add_rows, assert_rows, stopped_before_publishing

SCHEMA = "id bigint, month string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def test_readers_see_old_version_until_overwrite_commits(warehouse, rows):
    table = warehouse.table("sales")
    first_version_df = table.overwrite(rows((1, "2025-01", 5)))
    with stopped_before_publishing("sales"):
        table.overwrite(rows((2, "2025-01", 6)))
    assert_rows(table.read(), [(1, "2025-01", 5)])

    table.overwrite(rows((3, "2025-01", 7)))
    assert_rows(table.read(), [(3, "2025-01", 7)])
    assert_rows(first_version_df, [(1, "2025-01", 5)])
    assert len(table.superseded_folders()) == 2


def test_conflicting_commit_fails(warehouse, rows):
    table = warehouse.table("sales")
    table.overwrite(rows())
    with pytest.raises(FileExistsError):
        table.versions.publish({}, previous={})


def test_rejects_writes_with_mismatched_schema(warehouse, rows):
    with pytest.raises(SchemaMismatchError):
        warehouse.table("declared", schema=SCHEMA).overwrite(rows().drop("amount"))
    table = warehouse.log("sales")
    table.append(rows((1, "2025-01", 5)), "a")
    with pytest.raises(SchemaMismatchError):
        table.append(rows().withColumn("amount", F.lit("5")), "b")


def test_appends_deduplicate_by_batch_id_and_key(warehouse, rows):
    table = warehouse.log("sales", partition_by="month")
    row1 = (1, "2025-01", 5)
    row2 = (2, None, 6)
    row3 = (3, "2025-02", 7)
    table.append_unseen(rows(), "id", "nothing")
    table.append(rows(row1, row2), "a")
    table.append(rows(row1, row2), "a")
    table.append_unseen(rows(row1, row2, row3, row3), "id", "b")
    assert_rows(table.read(), [row1, row2, row3])
    assert_rows(table.read_batch("b"), [row3])


def test_merge_is_idempotent_and_manifest_size_is_constant(warehouse, rows):
    table = warehouse.table("sales")

    def sum_amounts(df):
        return df.groupBy("id", "month").agg(F.sum("amount").alias("amount"))

    table.merge(rows((1, "2025-01", 5), (2, "2025-02", 6)), sum_amounts, "a")
    for batch_id in "bbcadbe":
        table.merge(rows((2, "2025-02", 1), (3, "2025-03", 1)), sum_amounts, batch_id)
    assert_rows(
        table.read(), [(1, "2025-01", 5), (2, "2025-02", 10), (3, "2025-03", 4)]
    )
    manifest_sizes = [
        manifest.stat().st_size
        for manifest in Path(table.path, "versions").glob("*.json")
    ]
    assert manifest_sizes == 5 * manifest_sizes[:1]


def test_scratch_data_is_written_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file for file in materialise(rows((1, None, 5))).inputFiles()
    )
    assert Warehouse.of(spark).root.startswith(checkpoint_dir)


def test_temporary_steps_deletes_only_files_created_in_its_scope(spark, rows):
    outer_df = materialise(rows((1, None, 5)))
    with temporary_steps(spark):
        inner_files = [
            file
            for df in run_concurrently(spark, materialise, [outer_df, outer_df])
            for file in df.inputFiles()
        ]
    assert (
        inner_files
        and not any(Path(file.removeprefix("file://")).exists() for file in inner_files)
        and outer_df.count() == 1
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        cluster_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(cluster_spark)


def test_input_fingerprint_changes_when_files_change(spark, data_dir):
    initial_fingerprint = fingerprint_inputs(spark, data_dir, "compounds")
    assert fingerprint_inputs(spark, data_dir, "compounds") == initial_fingerprint
    add_rows(data_dir, "compounds", [(2000, "new estate")])
    assert fingerprint_inputs(spark, data_dir, "compounds") != initial_fingerprint


def test_repartitions_only_tables_with_few_row_groups(spark, samples):
    single_file_df = read_table(spark, samples / "sf0.01", "raw_listings")
    multi_file_df = materialise(single_file_df.repartition(8))
    assert repartition_for_parallelism(multi_file_df) is multi_file_df
    assert (
        repartition_for_parallelism(single_file_df) is not single_file_df
        or spark.sparkContext.defaultParallelism == 1
    )

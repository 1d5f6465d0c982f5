import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dosetally import workspace
from dosetally.sources.sinks import collect_result, publish_table, read_published
from dosetally.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_folder_uses_shared_storage_and_is_removed_on_exit(spark):
    with workspace.temporary_folder(spark, "test") as temp_dir:
        workspace.write_text(spark, f"{temp_dir}/note", "é")
        assert temp_dir.startswith(workspace.shared_folder(spark))
        assert workspace.list_names(spark, temp_dir) == ["note"]
    assert Path(temp_dir).name not in workspace.list_names(
        spark, workspace.shared_folder(spark)
    )


@pytest.mark.parametrize("store", [workspace.checkpoint, workspace.checkpoint_as_table])
def test_checkpoint_survives_executor_loss(spark, store):
    df = store(
        spark.range(50)
        .withColumn("draw", F.expr("reflect('java.lang.Math', 'random')"))
        .repartition(3)
    )
    expected = df.collect()

    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(df.select("*"), expected)


def test_publish_table_overwrites_only_on_success(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish_table(spark.range(5), path)
    publish_table(spark.range(2), path)
    with pytest.raises(Exception, match="disk full"):
        publish_table(spark.range(9).filter(F.raise_error("disk full").isNull()), path)
    assert_same_rows(read_published(spark, path), [(0,), (1,)])


def test_publish_table_archives_previous_output_and_never_overwrites_unrelated_files(
    spark, tmp_path
):
    for num_rows in (5, 2):
        publish_table(spark.range(num_rows), f"{tmp_path}/table")
    [archived_dir] = (tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(archived_dir)).count() == 5
    with pytest.raises(FileExistsError, match="did not publish"):
        publish_table(spark.range(1), str(tmp_path))


def test_upserts_deletes_retries_and_compaction_match_dict_semantics(spark, tmp_path):
    rng = random.Random(5)
    table = StoredTable(
        spark, str(tmp_path), "key long, value long", ["key"], compact_after=2
    )
    expected = {}
    for version in range(7):
        previous_rows = list(expected.items())
        changes = {key: rng.randrange(3) for key in rng.sample(range(12), 6)}
        for _ in range(1 + version % 2):
            changes_df = spark.createDataFrame(
                list(changes.items()), table.schema
            ).coalesce(1)
            table.upsert(changes_df, version, delete_if=F.col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(), expected.items())
        assert len(table.versions.live()) <= 3
    assert_same_rows(table.read(before=version), previous_rows)
    assert_same_rows(
        table.lookup(spark.range(6).toDF("key")),
        [row for row in expected.items() if row[0] < 6],
    )


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long")
    for version in (0, 1, 1):
        table.append(spark.range(1), version)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="without keys"):
        table.upsert(spark.range(1))


def test_collect_result_returns_all_rows_or_raises_above_max_rows(spark):
    assert list(collect_result(spark.range(3), max_rows=3)["id"]) == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_result(spark.range(3), max_rows=2)

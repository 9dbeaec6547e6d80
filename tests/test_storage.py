"""Test source validation, publishing, scratch storage and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tallyhouse.sources.files import publish
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.scratch import materialize, release, scratch_folder, temporarily
from tallyhouse.sources.tables import (
    SourceError,
    _one_file_per_schema,
    read_table,
    stream_table,
)
from tests.support import (
    add_file,
    assert_same_rows,
    create_df,
    collect_rows,
    source_table,
)

RACES = source_table("race", [(1, "elf")])


@pytest.mark.parametrize("read", [read_table, stream_table])
@pytest.mark.parametrize(
    "table, message",
    [
        (None, "table race is missing"),
        (RACES.drop_columns("race_id"), "table race lacks column race_id"),
        (
            RACES.set_column(0, "race_id", pa.array([1.0])),
            "race has column race_id as double",
        ),
    ],
)
def test_invalid_source_raises_error_with_table_name(
    spark, tmp_path, read, table, message
):
    if table is not None:
        add_file(tmp_path, "race", table)
    with pytest.raises(SourceError, match=message):
        read(spark, str(tmp_path), "race")


def test_schema_validation_checks_every_parquet_footer(spark, tmp_path):
    for _ in range(150):
        add_file(tmp_path, "race", RACES)
    paths = read_table(spark, str(tmp_path), "race").inputFiles()
    assert len(_one_file_per_schema(spark, paths)) == 1
    add_file(tmp_path, "race", RACES.drop_columns("race"))
    with pytest.raises(SourceError, match="table race lacks column race"):
        read_table(spark, str(tmp_path), "race")


def test_extra_columns_and_column_order_are_ignored(spark, tmp_path):
    add_file(
        tmp_path, "race", RACES.append_column("note", pa.array([1.5])).select([2, 1, 0])
    )
    assert collect_rows(read_table(spark, str(tmp_path), "race")) == [(1, "elf")]


def test_publish_replaces_table_and_archives_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "numbers")
    publish(spark.range(5), str(tmp_path), "numbers")
    (archived_path,) = (tmp_path / "_superseded" / "numbers").iterdir()
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 5
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_failed_move_rolls_back_to_previous_version(spark, tmp_path, stop_at_write):
    publish(spark.range(3), str(tmp_path), "numbers")
    stop_at_write(1, stored=False)
    with pytest.raises(OSError, match="stopped"):
        publish(spark.range(5), str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "numbers")
    failing_df = spark.range(9, numPartitions=1).filter(
        assert_true(col("id") < 8).isNull()
    )
    with pytest.raises(PySparkException):
        publish(failing_df, str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_released_and_temporary_tables_are_deleted(spark):
    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    with temporarily(spark.range(3)) as temp_df:
        paths = [df.inputFiles()[0] for df in (retained_df, released_df, temp_df)]
    release(released_df)
    assert [Path(path.removeprefix("file://")).exists() for path in paths] == [
        True,
        False,
        False,
    ]
    with pytest.raises(KeyError):
        release(spark.read.parquet(paths[0]))


def test_append_table_is_idempotent_and_enforces_batch_order(spark, tmp_path):
    schema = "x int, part int"
    table = AppendTable(spark, str(tmp_path), schema, laid_out_by="part")
    assert table.read().count() == 0
    table.append(create_df(spark, [(1, 1), (2, None), (3, 2)], schema), 0)
    table.append(create_df(spark, [(4, 1)], schema), 1)
    table.append(create_df(spark, [(5, 1)], schema), 1)
    with pytest.raises(ValueError, match="lacks the batches before"):
        table.append(create_df(spark, [(6, 1)], schema), 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("x"), [(1,), (2,), (3,), (4,)]
    )
    keys_df = create_df(spark, [(None,), (1,)], "part int")
    assert_same_rows(table.read(before=1, matching=keys_df), [(1, 1), (2, None)])


def test_append_table_reads_compacted_batches(spark, tmp_path, frequent_merges):
    table = AppendTable(spark, str(tmp_path), "id bigint", laid_out_by="id")
    for batch_id in range(11):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert_same_rows(table.read(), spark.range(11))
    assert_same_rows(table.read(before=7), spark.range(7))
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("id"), spark.range(11))


def test_keyed_table_preserves_snapshots_across_compactions(
    spark, tmp_path, frequent_merges
):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    batches = [
        {1: 1, 2: 2, None: 3},
        {1: None, 3: 4},
        {None: 5, 9: None},
        {1: 6},
        {2: None},
    ]
    snapshots = [{}]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            create_df(spark, changes.items(), schema), batch_id, col("value").isNull()
        )
        snapshots.append(
            {k: v for k, v in (snapshots[-1] | changes).items() if v is not None}
        )
    compacted_dirs = sorted(
        path.parts[-2:] for path in tmp_path.glob("_merged/*/batch=*")
    )
    assert compacted_dirs == [("2", "batch=1"), ("2", "batch=3"), ("4", "batch=3")]
    for batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=batch_id), list(snapshot.items()))
    assert_same_rows(
        table.read(matching=create_df(spark, [(None,), (2,)], "key int")), [(None, 5)]
    )

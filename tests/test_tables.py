import uuid
from types import SimpleNamespace

import pytest

from tests.builders import accidents
from tests.comparison import assert_same_rows
from wetlane.operators.columns import create_literal_df
from wetlane.sources.committed import AppendTable, KeyedTable
from wetlane.sources.workspace import get_shared_dir

KEY_COUNT_SCHEMA = "key string, n int"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_COUNT_SCHEMA)
    assert table.read().isEmpty()
    for step in (0, 1, 1):
        table.append(create_literal_df(spark, [("a", step)], KEY_COUNT_SCHEMA), step)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(2).selectExpr(
                "'b' AS key", "int(IF(id = 1, raise_error('stopped'), id)) AS n"
            ),
            2,
        )
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(table.read(before=1), [("a", 0)])
    assert table.next_step() == 2


@pytest.mark.parametrize("compact_after", [2, 100])
def test_merge_upserts_and_deletes_keys(spark, tmp_path, compact_after):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_COUNT_SCHEMA,
        ["key"],
        live="n > 0",
        compact_after=compact_after,
    )
    table.replace(
        create_literal_df(
            spark,
            [("a", 1), ("a", 1), ("b", 1), ("c", 1), ("c", 1), (None, 1)],
            KEY_COUNT_SCHEMA,
        )
    )
    for rows in (
        [("a", 2), ("d", 2)],
        [("b", 0), (None, 3)],
        [("d", 0), ("a", 4)],
        [("b", 5)],
        [],
    ):
        table.merge(create_literal_df(spark, rows, KEY_COUNT_SCHEMA))
    assert_same_rows(table.read(), [("a", 4), ("b", 5), ("c", 1), ("c", 1), (None, 3)])
    assert_same_rows(
        table.read(before=3), [("a", 2), ("c", 1), ("c", 1), ("d", 2), (None, 3)]
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/work"}, sparkContext=spark_context
    )
    assert get_shared_dir(configured_session) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

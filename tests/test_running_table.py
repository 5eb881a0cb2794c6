from pathlib import Path

import pytest

from logwright.operators.counts import add_up
from logwright.sources.literals import create_literal_df
from logwright.sources.running_table import IncrementalTable
from tests.support.compare import assert_rows

SCHEMA = "word string, count bigint"


def make_word_count_df(spark, count):
    return create_literal_df(spark, [("cat", count)], SCHEMA)


def pieces(table_dir):
    return sorted(path.name for path in Path(table_dir).iterdir())


def test_new_table_is_empty(spark, output):
    table = IncrementalTable(spark, output, SCHEMA)
    assert table.read().isEmpty()
    assert table.last_update() is None


def test_append_is_idempotent_and_allows_gaps_in_update_ids(spark, output):
    table = IncrementalTable(spark, output, SCHEMA, combine=add_up)
    total = 0
    for update_id in [0, 1, 2, 3, 4, 7, 8, 20]:
        table.append(update_id, make_word_count_df(spark, 2**update_id))
        table.append(update_id, make_word_count_df(spark, 2**update_id))
        assert_rows(table.read(before=update_id), [("cat", total)] if total else [])
        total += 2**update_id
        assert_rows(table.read(), [("cat", total)])


def test_append_compacts_segments_without_rewriting_older_ones(spark, output):
    table = IncrementalTable(spark, output, SCHEMA, combine=add_up, retention_seconds=0)
    for update_id in range(7):
        table.append(update_id, make_word_count_df(spark, 1))
    assert pieces(output) == ["updates-0-3", "updates-4-5", "updates-6-6"]


def test_uncommitted_update_is_ignored_and_can_be_retried(spark, output):
    table = IncrementalTable(spark, output, SCHEMA)
    table.replace(0, make_word_count_df(spark, 1))
    table.replace(1, make_word_count_df(spark, 2))
    Path(output, "updates-0-1", "_SUCCESS").unlink()

    reopened_table = IncrementalTable(spark, output, SCHEMA)
    assert_rows(reopened_table.read(), [("cat", 1)])
    reopened_table.replace(1, make_word_count_df(spark, 3))
    assert_rows(reopened_table.read(), [("cat", 3)])


def test_stale_update_id_is_rejected(spark, output):
    table = IncrementalTable(spark, output, SCHEMA)
    table.replace(3, make_word_count_df(spark, 1))
    with pytest.raises(ValueError, match="already past update 0"):
        table.append(0, make_word_count_df(spark, 1))


def test_cleanup_removes_only_segments_from_current_run(spark, output):
    IncrementalTable(spark, output, SCHEMA).replace(0, make_word_count_df(spark, 0))
    Path(output, "notes").mkdir()
    table = IncrementalTable(spark, output, SCHEMA, retention_seconds=0)
    for update_id in range(5):
        table.replace(update_id, make_word_count_df(spark, update_id))
    assert pieces(output) == ["notes", "updates-0-0", "updates-0-3", "updates-0-4"]
    assert table.superseded() == [f"{output}/updates-0-0"]


def test_snapshot_remains_readable_after_later_updates(spark, output):
    table = IncrementalTable(spark, output, SCHEMA)
    table.replace(0, make_word_count_df(spark, 0))
    snapshot = table.read()
    for update_id in range(1, 5):
        table.replace(update_id, make_word_count_df(spark, update_id))
    assert_rows(snapshot, [("cat", 0)])

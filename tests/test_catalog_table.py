"""The current-catalog table: merges in any order, compactions and repeated batches."""

from __future__ import annotations

import itertools

from reelhouse.sources.catalog_table import CurrentCatalogTable

BATCHES = [
    "('a', 'old', 'f1', timestamp'2024-01-01'), ('b', 'only', 'f1', timestamp'2024-01-01')",
    "('a', 'newest', 'f3', timestamp'2024-03-01'), ('a', 'newest', 'f3', timestamp'2024-03-01')",
    "('a', 'middle', 'f2', timestamp'2024-02-01'), (null, null, 'f2', null)",
]
NEWEST = {("a", "newest"), ("b", "only"), (None, None)}


def _table(spark, path):
    frames = [spark.sql(f"SELECT * FROM VALUES {rows} AS t(id, title, source_file, exported_at)") for rows in BATCHES]
    return CurrentCatalogTable(spark, str(path), frames[0].schema), frames


def _rows(df):
    return sorted((tuple(r) for r in df.select("id", "title").collect()), key=repr)


def test_snapshot_holds_one_row_per_id_after_merges_in_any_order(spark, tmp_path):
    for order in itertools.permutations(range(3)):
        table, frames = _table(spark, tmp_path / "".join(map(str, order)))
        table.merge(frames[order[0]], order[0])
        table.compact()
        for i in order[1:]:
            table.merge(frames[i], i)
        assert _rows(table.read()) == sorted(NEWEST, key=repr)
        table.compact()
        assert _rows(table.snapshot()) == sorted(NEWEST, key=repr)


def test_repeated_batches_and_compactions_change_nothing(spark, tmp_path):
    table, frames = _table(spark, tmp_path / "t")
    assert table.read().isEmpty()
    for i, frame in enumerate(frames):
        table.merge(frame, i)
    table.compact()
    table.merge(frames[0], 0)
    table.compact()
    table.compact()
    assert table.generation() == 3
    assert _rows(table.snapshot()) == sorted(NEWEST, key=repr)


def test_compaction_that_stopped_halfway_is_run_again(spark, tmp_path):
    table, frames = _table(spark, tmp_path / "t")
    table.merge(frames[0], 0)
    frames[2].write.parquet(f"{table.path}/snapshots/generation=1")  # written but never recorded
    assert _rows(table.read()) == [("a", "old"), ("b", "only")]
    table.compact()
    assert _rows(table.snapshot()) == [("a", "old"), ("b", "only")]

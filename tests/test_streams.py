"""Streaming jobs: arrival order, batch boundaries and restarts do not change results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from reelhouse.plans import catalog_history, export_repair, recommendations, streams
from reelhouse.plans.common import load_catalog
from reelhouse.streaming import catalog_stream, profile_stream
from tests.support import assert_same

DAILY_COUNTS_SQL = streams.EXPORT_DAILY_TYPE_COUNTS_STREAM_SQL


def _split(src: str, folder: str, name: str, parts: int, newest_first: bool = False) -> None:
    """Write ``name`` as several files; with ``newest_first`` older exports arrive last."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    df = table.to_pandas()
    if "exported_at" in df:
        df = df.sort_values(["exported_at", "source_file"], ascending=not newest_first, kind="stable")
    chunks = [df.iloc[i::parts] for i in range(parts)] if not newest_first else [
        df.iloc[i * len(df) // parts : (i + 1) * len(df) // parts] for i in range(parts)
    ]
    import pyarrow as pa

    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), os.path.join(folder, f"{name}_{i:03d}.parquet"))


@pytest.fixture(scope="module")
def split_dir(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("split")
    _split(sf001, str(folder), "title_records", 4, newest_first=True)
    _split(sf001, str(folder), "viewer_profiles", 3)
    # A repeated load of one export file: the same rows arrive twice.
    first = sorted(p for p in os.listdir(folder) if p.startswith("title_records"))[0]
    pq.write_table(pq.read_table(os.path.join(folder, first)), os.path.join(folder, "title_records_repeat.parquet"))
    return str(folder)


def test_upsert_stream_late_rows_and_restart(spark, sf001, split_dir, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    for _ in range(2):
        catalog_stream.start_catalog_upsert(spark, split_dir, table, ck, max_files_per_trigger=1)
    assert len(os.listdir(os.path.join(ck, "commits"))) > 5
    assert_same(catalog_stream.read_current_catalog(spark, table), sf001, catalog_history.CATALOG_UPSERT_LATEST_SQL)


def test_upsert_restart_without_input_writes_nothing(spark, split_dir, tmp_path):
    table, ck = tmp_path / "t", str(tmp_path / "ck")
    stored = []
    for _ in range(2):
        catalog_stream.start_catalog_upsert(spark, split_dir, str(table), ck)
        stored.append(sorted(path.relative_to(table) for path in table.rglob("*")))
    assert stored[0] == stored[1]


def test_daily_counts_stream(spark, sf001, split_dir, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    catalog_stream.start_daily_type_counts(spark, split_dir, table, ck, max_files_per_trigger=2)
    catalog_stream.start_daily_type_counts(spark, split_dir, table, ck)
    assert_same(catalog_stream.read_daily_type_counts(spark, table), sf001, DAILY_COUNTS_SQL)


def test_profile_stream_answers_each_profile_once(spark, sf001, split_dir, tmp_path):
    catalog_path = str(tmp_path / "catalog")
    load_catalog(spark, sf001).write.parquet(catalog_path)
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    profile_stream.start_profile_answers(spark, split_dir, catalog_path, table, ck)
    # A profile submitted again in a new file after a restart is not answered twice.
    pq.write_table(
        pq.read_table(os.path.join(split_dir, "viewer_profiles_000.parquet")),
        os.path.join(split_dir, "viewer_profiles_again.parquet"),
    )
    profile_stream.start_profile_answers(spark, split_dir, catalog_path, table, ck)
    assert_same(profile_stream.read_answers(spark, table), sf001, recommendations.RECOMMEND_FOR_PROFILES_SQL)


def test_upsert_batches_in_any_order(spark, sf001):
    assert_same(catalog_history.catalog_upsert_latest(spark, sf001), sf001, catalog_history.CATALOG_UPSERT_LATEST_SQL)


def test_upsert_stream_resumes_when_new_exports_arrive(spark, sf001, tmp_path):
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    _split(sf001, str(staging), "title_records", 6, newest_first=True)
    files = sorted(os.listdir(staging))
    import shutil

    def arrive(names):
        for name in names:
            shutil.copy(staging / name, source / name)
            stamp = 1_700_000_000 + files.index(name)
            os.utime(source / name, (stamp, stamp))

    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    arrive(files[:2])
    catalog_stream.start_catalog_upsert(spark, str(source), table, ck)
    arrive(files[2:])
    catalog_stream.start_catalog_upsert(spark, str(source), table, ck)
    assert_same(catalog_stream.read_current_catalog(spark, table), sf001, catalog_history.CATALOG_UPSERT_LATEST_SQL)


@pytest.fixture(scope="module")
def folder_dir(spark, sf001, tmp_path_factory):
    """The same tables, each a folder of three part files."""
    folder = tmp_path_factory.mktemp("folders")
    for name in ("title_records", "export_lines", "viewer_profiles"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.catalog_upsert_stream, catalog_history.CATALOG_UPSERT_LATEST_SQL),
        (streams.export_daily_type_counts_stream, DAILY_COUNTS_SQL),
        (streams.ingest_export_stream, export_repair.REPAIR_EXPORT_FILES_SQL),
        (streams.recommend_profile_stream, recommendations.RECOMMEND_FOR_PROFILES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_streams_read_tables_that_are_folders(spark, sf001, folder_dir, job, sql):
    assert_same(job(spark, folder_dir), sf001, sql)

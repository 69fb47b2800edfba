"""Record repair: goldens, independence from block size, and the streaming ingest."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import repair
from reelhouse.plans import export_repair
from reelhouse.sources.csv_files import read_lines
from reelhouse.sources.tables import EXPORT_LINES_SCHEMA
from reelhouse.streaming import export_stream
from tests.support import assert_same

# Made-up export lines: a record broken over a blank line, an indented genuine record
# line (not a start), a continuation that begins with 'tsunami', CRLF endings and a
# byte-order mark in front of the header.
FILE_A = [
    "﻿id,title,description",
    'tm1,Alpha,"First half',
    "  second half\"",
    "",
    "ts2,Beta,Whole",
    " tm3,Indented,Not a start",
    'tm4,Gamma,"A wave, then a',
    'tsunami hits"',
]
FILE_B = ["id,title\r", "tm10,X\r", "\tcontinued\r", "tm11,Y"]


def _lines(spark, files: dict[str, list[str]], gap: int = 1):
    rows = [(name, (i + 1) * gap, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def _records(df):
    return sorted(tuple(r) for r in df.collect())


def test_repair_golden(spark):
    lines = _lines(spark, {"a.csv": FILE_A, "b.csv": FILE_B}, gap=3)
    got = _records(repair.repair_records(lines))
    assert got == [
        ("a.csv", 0, "﻿id,title,description", 1),
        ("a.csv", 1, 'tm1,Alpha,"First halfsecond half"', 3),
        ("a.csv", 2, "ts2,Beta,Wholetm3,Indented,Not a start", 2),
        ("a.csv", 3, 'tm4,Gamma,"A wave, then a', 1),
        ("a.csv", 4, 'tsunami hits"', 1),
        ("b.csv", 0, "id,title", 1),
        ("b.csv", 1, "tm10,Xcontinued", 2),
        ("b.csv", 2, "tm11,Y", 1),
    ]


def test_strict_rule_joins_with_space(spark):
    lines = _lines(spark, {"a.csv": FILE_A})
    got = _records(repair.repair_records(lines, repair.STRICT_START, sep=" "))
    assert ("a.csv", 3, 'tm4,Gamma,"A wave, then a tsunami hits"', 2) in got


def test_empty_and_header_only_files(spark):
    lines = _lines(spark, {"h.csv": ["id,title"], "blank.csv": ["", "  "]})
    assert _records(repair.repair_records(lines)) == [("h.csv", 0, "id,title", 1)]
    stats = {r["file_name"]: r for r in repair.export_file_stats(lines).collect()}
    assert stats["blank.csv"]["n_lines"] == 2 and stats["blank.csv"]["n_records"] == 0
    assert stats["h.csv"]["n_records"] == 1


def test_numbering_does_not_depend_on_block_size(spark, sf001):
    lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(os.path.join(sf001, "export_lines.parquet"))
    whole = _records(repair.number_lines(lines).select("file_name", "line_no", "record_no"))
    tiny = _records(repair.number_lines(lines, block_size=3).select("file_name", "line_no", "record_no"))
    assert whole == tiny
    rebuilt = _records(repair.repair_records(lines, block_size=2))
    assert rebuilt == _records(repair.repair_records(lines))


def test_parse_records_round_trip(spark):
    # A made-up well-formed record with quotes, commas and an empty field.
    rec = 'tm9,"Say ""hi"", then",MOVIE,,1999.0,PG,95.5,"[\'drama\']",[\'US\'],tt9, 7.5 ,10.0,NaN,x'
    df = spark.createDataFrame([("f.csv", 1, rec), ("f.csv", 2, "tm8,too,few")], "file_name string, record_no long, record string")
    rows = repair.parse_records(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["title"] == 'Say "hi", then' and r["description"] is None
    assert (r["release_year"], r["runtime"], r["imdb_score"], r["tmdb_popularity"], r["tmdb_score"]) == (1999, 95, 7.5, None, None)
    bad = repair.unparseable_records(df).collect()
    assert [b["record_no"] for b in bad] == [2]


def test_load_repaired_catalog_writes_tables(spark, sf001):
    df = export_repair.load_repaired_catalog(spark, sf001)
    assert set(df.columns) >= {"file_name", "record_no", "id", "imdb_score"}
    assert df.where(F.col("record_no") == 0).count() == 0
    assert df.count() > 0


def _write_split(folder: str, sf_dir: str, parts: int) -> None:
    """Split export_lines into ``parts`` files, each holding later lines than the last."""
    table = pq.read_table(os.path.join(sf_dir, "export_lines.parquet")).sort_by([("file_name", "ascending"), ("line_no", "ascending")])
    rank = pa.array(range(table.num_rows))
    per_file_pos = table.append_column("_pos", rank)
    # Cut by line_no position inside each file, so every file spans several parts.
    df = per_file_pos.to_pandas()
    df["_part"] = df.groupby("file_name").cumcount() * parts // df.groupby("file_name")["line_no"].transform("count")
    for p in range(parts):
        chunk = df[df["_part"] == p][["file_name", "line_no", "line"]]
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), os.path.join(folder, f"export_lines_{p:03d}.parquet"))


@pytest.mark.parametrize("parts,per_trigger", [(4, 2), (9, 1)])
def test_ingest_stream_equals_batch_repair(spark, sf001, tmp_path, parts, per_trigger):
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    _write_split(str(staging), sf001, parts)
    files = sorted(os.listdir(staging))
    table = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    # The first files arrive, the stream stops; the rest arrive and it resumes from its
    # checkpoint; a last restart finds nothing new.
    # Files are picked up in modification-time order, so each gets its own second.
    def arrive(names):
        for name in names:
            shutil.copy(staging / name, source / name)
            stamp = 1_700_000_000 + files.index(name)
            os.utime(source / name, (stamp, stamp))

    arrive(files[: len(files) // 2])
    export_stream.start_export_ingest(spark, str(source), table, checkpoint, max_files_per_trigger=per_trigger)
    arrive(files[len(files) // 2 :])
    export_stream.start_export_ingest(spark, str(source), table, checkpoint, max_files_per_trigger=per_trigger)
    export_stream.start_export_ingest(spark, str(source), table, checkpoint, max_files_per_trigger=per_trigger)
    streamed = export_stream.read_repaired(spark, table)
    assert_same(streamed, sf001, export_repair.REPAIR_EXPORT_FILES_SQL)


def test_read_lines_then_repair_with_tiny_splits(spark, tmp_path):
    # Made-up export files written as text; tiny splits put one file in many tasks.
    folder = tmp_path / "raw"
    folder.mkdir()
    long_a = FILE_A + [f"tm{100 + i},Title {i},\"part one" for i in range(40) for _ in (0,)]
    body = []
    for i, line in enumerate(long_a):
        body.append(line)
        if line.startswith("tm1") and "part one" in line:
            body.append(f"  part two of {i}\"")
    (folder / "a.csv").write_text("\n".join(body) + "\n", encoding="utf-8")
    # The text reader ends lines at CR LF, so the lines come back without their CR.
    plain_b = [line.rstrip("\r") for line in FILE_B]
    (folder / "b.csv").write_text("\r\n".join(plain_b), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_lines(spark, str(folder))
        assert lines.select("file_name", "split_start").distinct().count() > 4
        got = repair.repair_records(lines).withColumn("file_name", F.regexp_extract("file_name", r"([ab])\.csv$", 1))
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected_lines = {
        # Spark's text reader drops the byte-order mark at the start of a file.
        "a": [(i + 1, text.lstrip("\ufeff") if i == 0 else text) for i, text in enumerate(body)],
        "b": [(i + 1, text) for i, text in enumerate(plain_b)],
    }
    rows_local = []
    for name, numbered in expected_lines.items():
        df = spark.createDataFrame([(name, n, t) for n, t in numbered], EXPORT_LINES_SCHEMA)
        rows_local += [tuple(r) for r in repair.repair_records(df).collect()]
    assert rows == sorted(rows_local)


def test_files_with_any_line_ends_load_alike(spark, tmp_path):
    # Made-up exports. Many short lines are read by one task before a split of the longer file.
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"\n" * 3000)
    fields = '{n},"Title, ""{n}""",MOVIE,"",,PG-13,\t95.5 ,"[\'drama\']",[],tt1,NaN,12,,\u30007.5 '
    lines, parts = ["id,title"], []
    for n in range(120):
        record = fields.format(n=f"tm{n}")
        lines += [record[:9], "", "  " + record[9:]] if n % 3 else [record]
        parts.append(record)
    lines += ["tm999,too,few", "tsunami of text"]
    for name, end in (("b lf.csv", "\n"), ("c.csv", "\r"), ("d.csv", "\r\n")):
        (folder / name).write_bytes(end.join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        loaded = export_repair.load_catalog_files(spark, str(folder))
        run = os.path.dirname(loaded.inputFiles()[0].removeprefix("file://")) + "/../quarantine"
        rows, bad = loaded.collect(), spark.read.parquet(run).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    wanted = ("MOVIE", None, None, "PG-13", 95, "['drama']", "[]", "tt1", None, 12.0, None, 7.5)
    assert sorted(tuple(r) for r in rows) == sorted(
        (name, n + 1, f"tm{n}", f'Title, "tm{n}"', *wanted) for name in ("b lf.csv", "c.csv", "d.csv") for n in range(120)
    )
    assert sorted((r["record_no"], r["record"]) for r in bad) == [(121, "tm999,too,few")] * 3 + [(122, "tsunami of text")] * 3


def test_load_repaired_restores_a_broken_export(spark, sf0001, tmp_path):
    """Round trip: catalog -> CSV text with descriptions broken over two lines -> repair."""
    import csv
    import io

    from reelhouse.operators.catalog import latest_versions
    from reelhouse.sources.tables import CATALOG_COLUMNS, TITLE_RECORDS_SCHEMA

    rows = [r.asDict() for r in latest_versions(spark.read.schema(TITLE_RECORDS_SCHEMA).parquet(f"{sf0001}/title_records.parquet")).collect()]

    def broken(text):
        if text is None:
            return None
        for i in range(len(text) // 2, len(text) - 2):
            if not text[i - 1].isspace() and not text[i].isspace() and text[i : i + 2] not in ("tm", "ts"):
                return text[:i] + "\n" + text[i:]
        return text

    def cell(v):
        if v is None:
            return ""
        if isinstance(v, float):
            return repr(v)
        return v

    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(CATALOG_COLUMNS)
    for r in rows:
        values = dict(r, description=broken(r["description"]))
        writer.writerow([cell(values[c]) for c in CATALOG_COLUMNS])
    (tmp_path / "export.csv").write_text(buf.getvalue(), encoding="utf-8")

    titles, bad = repair.load_repaired(spark, str(tmp_path / "export.csv"))
    assert bad.count() == 0
    got = {r["id"]: r for r in titles.collect()}
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["id"]]
        for c in ("title", "type", "description", "age_certification", "genres", "production_countries", "imdb_id"):
            assert g[c] == (r[c] if r[c] != "" else None), (r["id"], c)
        for c in ("imdb_votes", "tmdb_popularity", "tmdb_score"):
            want = r[c] if r[c] is not None and r[c] == r[c] else None
            assert g[c] == want, (r["id"], c)


def test_ingest_stream_with_lines_in_any_order(spark, tmp_path):
    # Made-up export whose lines, header and starts included, arrive shuffled over batches.
    source = tmp_path / "source"
    source.mkdir()
    texts = ["id,title", "", 'tm1,"half', ' second"', "tm2,x", "ts3,y", "  and more", "tm4,z"]
    lines = [(name, 3 * i, text) for name in ("a.csv", "b.csv") for i, text in enumerate(texts)]
    random.Random(4).shuffle(lines)
    # One file's start arrives after lines that then no longer belong to its header.
    batches = [[("c.csv", 5, "tail")], lines[:5], [("c.csv", 2, "tm9,")], lines[5:9], lines[9:]]
    for i, rows in enumerate(batches):
        path = source / f"export_lines_{i}.parquet"
        spark.createDataFrame(rows, EXPORT_LINES_SCHEMA).toPandas().to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    table, checkpoint = str(tmp_path / "t"), str(tmp_path / "ck")
    export_stream.start_export_ingest(spark, str(source), table, checkpoint, max_files_per_trigger=1)
    assert len(os.listdir(f"{table}/records")) == len(batches)
    wanted = repair.repair_records(spark.createDataFrame([row for rows in batches for row in rows], EXPORT_LINES_SCHEMA))
    got = sorted(map(tuple, export_stream.read_repaired(spark, table).collect()))
    assert got == sorted(map(tuple, wanted.collect()))
    assert ("c.csv", 1, "tm9,tail", 2) in got

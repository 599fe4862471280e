"""Round trips through the file formats: quoted matrix CSV, semicolon text, workbooks."""

from __future__ import annotations

import io
import os
import random
import tracemalloc
import zipfile

import pytest

from flowlake.session import session_conf
from flowlake.sources import catalog, deliveries, grid_csv, staging_csv
from tests.helpers import as_multiset
from tests.sheets import GRID_DDL


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch_dir):
    # Made-up cells with line ends, quotes and commas, so that blocks begin anywhere in a quoted cell.
    rng = random.Random(2)
    rows = [["".join(rng.choices(['a', '"', ",", "\n", "\r\n", "é", " "], k=rng.randint(0, 12))) for _ in range(rng.randint(1, 4))] for _ in range(400)]
    quoted = ["\n" * (k % 50 == 7) + ",".join('"' + c.replace('"', '""') + '"' for c in row) for k, row in enumerate(rows)]
    for name, end in (("a b+c", "\r\n"), ("d", "\n")):
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(end.join(quoted) + end * (name == "d"))
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "1000"), session_conf(spark, "spark.sql.files.openCostInBytes", "0"):
        got = grid_csv.scan_matrix_csv(spark, scratch_dir, max_cols=4).collect()
        assert spark.read.text(f"{scratch_dir}/d.csv").rdd.getNumPartitions() > 5
    assert sorted(map(tuple, got)) == sorted((name, i, row) for name in ("a b+c", "d") for i, row in enumerate(rows))


def test_grid_csv_round_trip_with_awkward_cells(spark, scratch_dir):
    rows = [
        ("a/b/bilateral_remittance_matrix_2014.xlsx", 0, ["Title, with comma", "", ""]),
        ("a/b/bilateral_remittance_matrix_2014.xlsx", 1, ["", 'Say "hi"', "line\nbreak"]),
        ("a/b/bilateral_remittance_matrix_2014.xlsx", 2, [" outer ", "\t7 ", ""]),
        ("c/bilateral_migration_matrix_2010.csv", 0, ["x"]),
    ]
    grid = spark.createDataFrame(rows, GRID_DDL)
    lines = grid_csv.export_grid_csv(spark, grid, scratch_dir)
    assert sorted(r.file for r in lines.select("file").distinct().collect()) == [
        "a/b/bilateral_remittance_matrix_2014.csv",
        "c/bilateral_migration_matrix_2010.csv",
    ]
    with open(os.path.join(scratch_dir, "a/b/bilateral_remittance_matrix_2014.csv"), "rb") as fh:
        text = fh.read().decode()
    assert text.startswith('"Title, with comma","",""\r\n"","Say ""hi""","line\nbreak"\r\n')
    back = grid_csv.scan_matrix_csv(spark, scratch_dir, max_cols=3).collect()
    want = [(s.rsplit(".", 1)[0], n, c) for s, n, c in rows]
    assert as_multiset([(r.source, r.row_no, tuple(r.cells)) for r in back]) == as_multiset(
        [(s, n, tuple(c)) for s, n, c in want]
    )


def test_sheets_that_would_share_a_file_fail_the_export(spark, scratch_dir):
    grid = spark.createDataFrame([("d/a.csv", 0, ["x"]), ("d/a.xlsx", 0, ["y"])], GRID_DDL)
    with pytest.raises(ValueError, match="d/a.csv and d/a.xlsx would both be written to d/a.csv"):
        grid_csv.export_grid_csv(spark, grid, scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_an_export_replaces_sheets_and_leaves_no_drafts(spark, scratch_dir):
    # Made-up sheets; the last one cannot be written, as a folder has its name.
    def sheets(width: int, *names: str):
        return spark.createDataFrame([(f"d é/{n}.xlsx", i, ["x"] * width) for n in names for i in range(30)], GRID_DDL)

    for width in (3, 2):
        grid_csv.export_grid_csv(spark, sheets(width, *"abcdefgh"), f"{scratch_dir}/out")
    got = {n: open(f"{scratch_dir}/out/d é/{n}", newline="").read() for n in os.listdir(f"{scratch_dir}/out/d é")}
    assert got == {f"{n}.csv": '"x","x"\r\n' * 30 for n in "abcdefgh"}
    os.makedirs(f"{scratch_dir}/out/d é/z.csv/inner")
    with pytest.raises(Exception):
        grid_csv.export_grid_csv(spark, sheets(1, "z"), f"{scratch_dir}/out")
    assert len(os.listdir(f"{scratch_dir}/out/d é")) == 9


def test_every_semicolon_file_starts_with_the_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbers")
    staging_csv.write_delimited(spark.range(100, numPartitions=3), path, header=["n"])
    texts = [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-")]
    assert len(texts) == 3 and all(t.startswith("n\n") and t.count("n") == 1 for t in texts)
    back = staging_csv.read_delimited(spark, path, spark.range(1).schema)
    assert sorted(r.id for r in back.collect()) == list(range(100))


def test_compressed_semicolon_files_hold_the_same_rows(spark, scratch_dir):
    rows = spark.range(20000, numPartitions=3).selectExpr(
        "DATE'2010-01-01' AS date", "id AS country_origin_id", "NULLIF(id % 7, 0) AS country_destination_id", "CAST(id / 4 AS decimal(27,12)) AS remittance"
    )
    sizes = {}
    for codec in ("none", "gzip"):
        path = os.path.join(scratch_dir, codec)
        staging_csv.write_delimited(rows, path, staging_csv.fact_header("remittance"), compression=codec)
        sizes[codec] = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
        back = staging_csv.read_delimited(spark, path, staging_csv.staged_fact_schema("remittance"))
        assert as_multiset(back.collect()) == as_multiset(rows.collect())
    assert sizes["gzip"] * 4 < sizes["none"]


def test_scan_rejects_records_wider_than_the_limit(spark, scratch_dir):
    grid = spark.createDataFrame([("w/remittance2010.csv", 0, ["a", "b", "c", "d"])], GRID_DDL)
    grid_csv.export_grid_csv(spark, grid, scratch_dir)
    with pytest.raises(Exception, match="record wider than 3 cells"):
        grid_csv.scan_matrix_csv(spark, scratch_dir, max_cols=3).collect()


def test_semicolon_text_keeps_awkward_labels(spark, scratch_dir):
    # Made-up labels with separators, quotes, line breaks and outer spaces.
    country = spark.createDataFrame(
        [(1, "a;b"), (2, ' sp '), (3, 'q"x'), (4, None), (5, "l\nm"), (6, "plain"), (7, "")],
        "id long, country string",
    )
    path = os.path.join(scratch_dir, "country")
    staging_csv.write_delimited(country, path)
    back = staging_csv.read_delimited(spark, path, staging_csv.country_schema()).collect()
    assert as_multiset(back) == as_multiset(country.collect())
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert '"a;b"' in text and '" sp "' in text and '"q""x"' in text and "6;plain" in text


def test_semicolon_fact_load_fails_on_a_bad_field(spark, scratch_dir):
    path = os.path.join(scratch_dir, "remittance")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("Date;country_origin_id;country_destination_id;remittance\n2010-01-01;1;2;1.5\n2010-01-01;1;x;2\n")
    spark.conf.set("spark.flowlake.output.dir", scratch_dir)
    try:
        with pytest.raises(Exception):
            staging_csv.load_fact_csv(spark, path, "remittance", layer="csv_case")
        assert not os.path.exists(os.path.join(scratch_dir, "csv_case", "remittance_loaded"))
    finally:
        spark.conf.unset("spark.flowlake.output.dir")


def _workbook(sheet_xml: str, shared: list[str], second_sheet: bool) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets = '<sheet name="A" sheetId="1" r:id="rId1"/>' + ('<sheet name="B" sheetId="2" r:id="rId2"/>' if second_sheet else "")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{sheets}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId2" Target="worksheets/other.xml"/><Relationship Id="rId1" Target="/xl/worksheets/first.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>wrong</t></is></c></row></sheetData></worksheet>')
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')
    return buf.getvalue()


def test_mixed_folder_of_csv_and_workbooks(spark, scratch_dir):
    csv_grid = spark.createDataFrame(
        [("d/bilateral_remittance_matrix_2010.csv", 0, ["t", ""]), ("d/bilateral_remittance_matrix_2010.csv", 1, ["", "A"])],
        GRID_DDL,
    )
    grid_csv.export_grid_csv(spark, csv_grid, scratch_dir)
    sheet = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    with open(os.path.join(scratch_dir, "d", "bilateral_migration_matrix_2013.xlsx"), "wb") as fh:
        fh.write(_workbook(sheet, ["Title"], second_sheet=False))
    found = deliveries.scan_deliveries(spark, scratch_dir, max_cols=2)
    got = sorted((r.source, r.row_no, tuple(r.cells)) for r in found.records.collect())
    assert got == [
        ("d/bilateral_migration_matrix_2013", 0, ("Title",)),
        ("d/bilateral_remittance_matrix_2010", 0, ("t", "")),
        ("d/bilateral_remittance_matrix_2010", 1, ("", "A")),
    ]
    assert found.rejected.count() == 0


def test_clone_table_copies_rows_and_types(spark, scratch_dir):
    spark.conf.set("spark.flowlake.output.dir", scratch_dir)
    try:
        src = spark.createDataFrame([(1, "a"), (None, "b")], "id long, country string")
        catalog.publish(spark, "clone_src", {"country": src})
        copy = catalog.clone_table(spark, "clone_src.country", "clone_dst")
        assert copy.schema == src.schema
        assert as_multiset(copy.collect()) == as_multiset(src.collect())
        with pytest.raises(catalog.TableExistsError):
            catalog.clone_table(spark, "clone_src.country", "clone_dst")
    finally:
        spark.conf.unset("spark.flowlake.output.dir")


def test_a_failed_write_leaves_the_earlier_tables(spark, scratch_dir):
    spark.conf.set("spark.flowlake.output.dir", scratch_dir)
    try:
        catalog.publish(spark, "together", {"a": spark.range(3), "b": spark.range(4)})
        bad = spark.range(5).selectExpr("if(id = 4, raise_error('made up for the test'), id) AS id")
        with pytest.raises(Exception, match="made up for the test"):
            catalog.publish(spark, "together", {"a": spark.range(9), "b": bad}, mode="overwrite")
        assert [catalog.read_published(spark, "together", n).count() for n in "ab"] == [3, 4]
        assert len(os.listdir(f"{scratch_dir}/together")) == 1
        catalog.publish(spark, "together", {"a": catalog.read_published(spark, "together", "b")}, mode="overwrite")
        for name in "ab":
            spark.sql(f"DROP TABLE together.{name}")  # as a later session finds them
        assert [catalog.read_published(spark, "together", n).count() for n in "ab"] == [4, 4]
    finally:
        spark.conf.unset("spark.flowlake.output.dir")

import re
from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df
from tillhouse.plans.alerts import build_html_digest
from tillhouse.sinks import delimited, workbooks
from tillhouse.sinks.publishing import get_published_path


def read_part_files(destination):
    return [
        path.read_bytes().decode()
        for path in sorted(Path(get_published_path(destination)).rglob("part-*.txt"))
    ]


def test_delimited_export_writes_values_verbatim(spark, tmp_path):
    df = make_df(
        spark, "a string, `b.c` string, d int", [(' a,"b"\\ ', None, 5)]
    ).coalesce(1)
    assert delimited.export_delimited(df, tmp_path, ",", header=True) == 1
    assert read_part_files(tmp_path) == ['a,b.c,d\n a,"b"\\ ,,5\n']


@pytest.mark.parametrize("first", [0, 7, 10])
def test_every_part_file_has_header_even_when_empty(spark, tmp_path, first):
    df = (
        spark.range(10, numPartitions=4)
        .where(F.col("id") >= first)
        .select(F.lit("id").alias("id"))
    )
    assert delimited.export_delimited(df, tmp_path, header=True) == 10 - first
    assert read_part_files(tmp_path) and all(
        text.startswith("id\n") for text in read_part_files(tmp_path)
    )
    assert to_multiset(delimited.read_delimited(spark, tmp_path, "id")) == to_multiset(
        [("id",)] * (10 - first)
    )


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    for value in ("first", "second"):
        delimited.export_by_name(
            make_df(spark, "name string, x int", [(value, 1)]), tmp_path, "Temp", "name"
        )
    with pytest.raises(Exception, match="made up failure"):
        delimited.export_delimited(
            spark.range(1).select(F.raise_error("made up failure").alias("x")), tmp_path
        )
    assert to_multiset(delimited.read_outputs(spark, tmp_path)) == to_multiset(
        [("second", "1")]
    )
    assert (tmp_path / "notes.txt").exists()


def test_export_by_name_preserves_special_names_and_splits_large_outputs(
    spark, tmp_path
):
    special_names_df = make_df(
        spark,
        "x string, name string",
        [("1", "../a/b=é%.txt"), ("2", "007"), ("3", ""), ("4", None)],
    )
    hot_key_df = spark.range(900, numPartitions=6).selectExpr(
        "'copy' AS x", "'hot' AS name"
    )
    delimited.export_by_name(
        hot_key_df.unionByName(special_names_df),
        tmp_path,
        "S",
        "name",
        header=True,
        rows_per_file=300,
    )
    expected = [
        ("S../a/b=é%.txt", "1"),
        ("S007", "2"),
        ("S", "3"),
        ("S.txt", "4"),
        *[("Shot", "copy")] * 900,
    ]
    assert to_multiset(delimited.read_outputs(spark, tmp_path, "x")) == to_multiset(
        expected
    )
    assert read_part_files(tmp_path).count("x\n" + "copy\n" * 300) == 3


def test_names_over_filesystem_limit_round_trip_without_collisions(spark, tmp_path):
    df = make_df(
        spark,
        "name string, x string",
        [("ệ" * 300 + suffix, suffix) for suffix in "ab"] + [("ệ" * 13, "c")],
    )
    delimited.export_by_name(df, tmp_path / "text", "Temp", "name")
    workbooks.export_workbooks(df, tmp_path / "books", "b", by="name")
    assert to_multiset(delimited.read_outputs(spark, tmp_path / "text")) == to_multiset(
        df
    )
    assert to_multiset(
        workbooks.read_workbooks(spark, tmp_path / "books", "name", ["x"])
    ) == to_multiset(df)


def test_per_binding_workbooks_are_numbered_and_written_even_when_empty(
    spark, tmp_path
):
    bindings = make_df(spark, "binding bigint, `$Site` string", [(1, "a"), (2, "b")])
    df = bindings.where("binding = 2").withColumn("x", F.lit(5))
    assert workbooks.export_workbooks_per_binding(df, bindings, tmp_path, "count") == 1
    assert sorted(
        path.name for path in Path(get_published_path(tmp_path)).glob("*.xlsx")
    ) == ["count.xlsx", "count_2.xlsx"]
    assert to_multiset(
        workbooks.read_workbooks(spark, tmp_path, "name", ["x"])
    ) == to_multiset([("count_2", "5")])


def test_empty_name_with_placeholder_stem_is_treated_as_null(spark, tmp_path):
    delimited.export_by_name(
        make_df(spark, "x string, name string", [("1", ""), ("2", "007")]),
        tmp_path,
        "Temp",
        "name",
    )
    assert to_multiset(delimited.read_outputs(spark, tmp_path)) == to_multiset(
        [("Temp.txt", "1"), ("007", "2")]
    )


def test_binding_without_rows_writes_header_only(spark, tmp_path):
    bindings = make_df(spark, "binding bigint, `$Site` string", [(1, "a"), (2, "b")])
    delimited.export_per_binding(
        bindings.where("binding = 1").withColumn("x", F.lit(5)),
        bindings,
        tmp_path,
        "lines",
    )
    assert read_part_files(tmp_path) == ["x\n5\n", "x\n"]
    outputs = sorted(
        path.name for path in Path(get_published_path(tmp_path)).glob("output=*")
    )
    assert outputs == ["output=lines", "output=lines_2"]


def test_workbook_cells_round_trip_special_values(spark, tmp_path):
    texts = [
        "007",
        " 1,234.50- ",
        "<a>&amp;\"'",
        "é😀",
        "\x00\x1f\r\n\t￿",
        "_x0041_",
        "_x0041\x01",
        "=1+1",
        "",
        None,
    ]
    rows = [(group, text) for group in ("a/b c+", "", None) for text in texts]
    assert (
        workbooks.export_workbooks(
            make_df(spark, "site string, x string", rows), tmp_path, "b", by="site"
        )
        == 30
    )
    assert to_multiset(
        workbooks.read_workbooks(spark, tmp_path, "site", ["x"])
    ) == to_multiset((g, x or "") for g, x in rows)
    with ZipFile(Path(get_published_path(tmp_path)) / "b.xlsx") as archive:
        cells = ElementTree.fromstring(
            archive.read("xl/worksheets/sheet1.xml")
        ).findall(".//{*}c")
    parsed = [
        re.sub(
            "_x([0-9A-F]{4})_",
            lambda match: chr(int(match[1], 16)),
            "".join(c.itertext()),
        )
        for c in cells
    ]
    assert sorted(parsed[1:]) == sorted(text or "" for text in texts)


@pytest.mark.parametrize(
    ("count", "partitions", "sheets"), [(9, 3, 1), (10, 1, 2), (40, 5, 5)]
)
def test_rows_over_sheet_limit_are_split_across_sheets(
    spark, tmp_path, count, partitions, sheets
):
    df = spark.range(count, numPartitions=partitions).selectExpr(
        "lpad(id, 12, '0') AS `<id>`"
    )
    workbooks.export_workbooks(df, tmp_path, "book", sheet_rows=10)
    with ZipFile(Path(get_published_path(tmp_path)) / "book.xlsx") as archive:
        assert archive.testzip() is None
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    assert len(parts["xl/workbook.xml"].findall(".//{*}sheet")) == sheets
    assert all(
        f"xl/{rel.get('Target')}" in parts
        for rel in parts["xl/_rels/workbook.xml.rels"]
    )
    styles = parts["xl/styles.xml"]
    for sheet in (parts[f"xl/worksheets/sheet{i + 1}.xml"] for i in range(sheets)):
        header, *cells = sheet.findall(".//{*}c")
        header_style = styles.find("{*}cellXfs")[int(header.get("s"))]
        assert "".join(header.itertext()) == "<id>" and 0 < len(cells) < 10
        assert (
            styles.find("{*}fonts")[int(header_style.get("fontId"))].find("{*}b")
            is not None
        )
        assert (
            styles.find("{*}fills")[int(header_style.get("fillId"))]
            .find(".//{*}fgColor")
            .get("rgb")
            == "FF90EE90"
        )
        assert sheet.find(".//{*}col").get("width") == "14"
    assert to_multiset(
        workbooks.read_workbooks(spark, tmp_path, "group", ["id"]), "id"
    ) == to_multiset(df)


def test_digest_is_sorted_by_unescaped_values(spark):
    alerts = make_df(
        spark, "day int, name string, note string", [(1, "<b", None), (1, "1&'", "é")]
    )
    digest = build_html_digest(alerts, ["day"], ["name", "note"]).first()
    assert (
        digest.table_rows
        == "<tr><td>1&amp;'</td><td>é</td></tr><tr><td>&lt;b</td><td></td></tr>"
    )
    assert len(ElementTree.fromstring(digest.body).findall(".//tr")) == 3

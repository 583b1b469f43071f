"""File readers, workbook decoding, URL fetching and schema-merging writes."""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc
import zipfile

import pytest

from fleetlake.operators import parts
from fleetlake.plans import landing
from fleetlake.sources import tables
from fleetlake.sources.urls import fetch_csv_urls


def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetlake-src-", dir="/tmp")


def write_csv(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def made_up_workbook(rows) -> bytes:
    # A tiny workbook written by hand for the test, with inline strings.
    cells = "".join(
        f'<row r="{i + 1}">' + "".join(
            f'<c r="{chr(65 + j)}{i + 1}" t="inlineStr"><is><t>{v}</t></is></c>'
            for j, v in enumerate(row) if v is not None) + "</row>"
        for i, row in enumerate(rows))
    parts = {
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/'
                           'main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                           'relationships"><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
                           '<sheet name="Sheet1" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/'
                                      'package/2006/relationships"><Relationship Id="rId1" '
                                      'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" '
                                      'Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/'
                                    'spreadsheetml/2006/main"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/'
                                    'spreadsheetml/2006/main"><sheetData>' + cells +
                                    "</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)
    return buf.getvalue()


def test_urls_fetch_on_executors_and_fail_loudly(spark):
    folder = scratch()
    good = write_csv(folder, "t1.csv", "turbine_id,lat\nx,1.5\ny,\n")
    missing = os.path.join(folder, "absent.csv")
    urls = spark.createDataFrame([("file://" + good,), ("file://" + missing,)], "url STRING")
    rows = fetch_csv_urls(urls, ["turbine_id", "lat"], on_error="skip").collect()
    assert sorted((r["turbine_id"], r["lat"]) for r in rows) == [("x", "1.5"), ("y", None)]
    with pytest.raises(Exception):
        fetch_csv_urls(urls, ["turbine_id", "lat"]).collect()


def test_merge_schema_keeps_old_columns_and_rejects_type_change(spark):
    tables.ensure_schema(spark, "fleet_test")
    name = tables.qualified("fleet_test", "evolving")
    tables.write_replace_schema(spark.createDataFrame([(1, "a")], "id INT, a STRING"), name)
    tables.write_merge_schema(spark.createDataFrame([(2, "b")], "id INT, b STRING"), name)
    rows = spark.table(name).collect()
    assert spark.table(name).columns == ["id", "b", "a"]
    assert [tuple(r) for r in rows] == [(2, "b", None)]
    described = [tuple(r) for r in tables.describe_columns(spark, name).collect()]
    assert described == [(1, "id", "int"), (2, "b", "string"), (3, "a", "string")]
    with pytest.raises(ValueError):
        tables.write_merge_schema(spark.createDataFrame([("x",)], "id STRING"), name)
    tables.write_replace_schema(spark.createDataFrame([("x",)], "id STRING"), name)
    assert spark.table(name).columns == ["id"]


def test_catalog_listings(spark):
    from fleetlake.sources import catalog

    assert "spark_catalog" in [r[0] for r in catalog.list_catalogs(spark).collect()]
    tables.ensure_schema(spark, "fleet_listing")
    tables.write_replace_schema(spark.range(3), tables.qualified("fleet_listing", "numbers"))
    assert [r["tableName"] for r in catalog.list_tables(spark, "fleet_listing").collect()] == [
        "numbers"]
    area = scratch()
    write_csv(area, "a/x.csv", "12345")
    write_csv(area, "b/y.csv", "1")
    empty = scratch()
    got = {r["volume_name"]: (r["files"], r["bytes"]) for r in catalog.volume_inventory(
        spark, [("s", "raw", area), ("s", "empty", empty),
                ("s", "gone", os.path.join(empty, "missing"))]).collect()}
    assert got == {"raw": (2, 6), "empty": (0, 0), "gone": (0, 0)}


def test_json_lines_files_with_bad_lines(spark, tmp_path):
    """Made up: good lines, and lines that are cut off, hold two objects or trailing text, or are no object."""
    good = ['{"part_id":"p1","sensors":["a",null],"stock_qty":"54"}', ' {"part_id":"p2","sensors":[],"lead_days":3} ',
            '{"part_id":"p3","sensors":"[\\"a\\"]"}']
    bad = ['{"part_id":"p4","sensors":["a"],', '{"part_id":"p5"} {"part_id":"p6"}', '{"part_id":"p7"} x',
           '[{"part_id":"p8"}]', '"text"']
    (tmp_path / "a.json").write_text("\n".join([good[0], "", bad[0], bad[1], "   ", good[1]]))
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "b.json").write_text("\n".join([bad[2], good[2], good[2], bad[3], bad[4]]))
    rows = landing.scan_part_files(spark, str(tmp_path)).collect()
    assert sorted((r.part_id, r.sensors, r.stock_qty, r.lead_days) for r in rows) == [
        ("p1", ["a", None], 54, None), ("p2", [], None, 3), ("p3", None, None, None), ("p3", None, None, None)]
    aside = {(r.value, r.source_file.rsplit("/", 1)[1]) for r in spark.table("fleet.parts_quarantine").collect()}
    assert aside == {(b, "a.json" if i < 2 else "b.json") for i, b in enumerate(bad)}
    landed = landing.land_part_files(spark, str(tmp_path)).select("part_id", "sensors")
    assert sorted(map(tuple, landed.collect()), key=str) == [("p1", "a"), ("p1", None)]

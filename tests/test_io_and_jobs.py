"""CSV dialects, the workbook decoder and the file-to-file jobs."""

from __future__ import annotations

import glob
import io
import os
import zipfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from margin_engine.plans import jobs
from margin_engine.plans.jobs import replace_periods
from margin_engine.plans.margin import run_item_margin
from margin_engine.session import stored
from margin_engine.sources.csv import read_csv, read_exports, read_regional_csv, write_csv, write_regional_csv
from margin_engine.sources.tables import ACTIVITY_ROWS, ITEM_MASTER_RAW, read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_regional_csv_round_trip(spark, odd, tmp_path):
    a = read_table(spark, odd, "activity_rows")
    # Made-up row with separators, quotes, a line break, padding and empty text.
    extra = spark.createDataFrame([(" ene-25 ", " 371.0 ", 'a;"b"\nc', 10, "", D("1234.5678"), D("1.00"), None)], ACTIVITY_ROWS)
    a = a.unionByName(extra)
    write_regional_csv(a, str(tmp_path / "reg"))
    back = read_regional_csv(spark, str(tmp_path / "reg"), ACTIVITY_ROWS)
    rounded = a.withColumns({"m2": F.bround("m2", 2).cast("decimal(18,4)")})
    _same(back, rounded)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(str(tmp_path / "reg" / "part-*")))
    assert "1234,57" in text and ";" in text


def test_plain_csv_round_trip_with_bom(spark, odd, tmp_path):
    m = read_table(spark, odd, "item_master_raw")
    write_csv(m, str(tmp_path / "plain"))
    first = sorted(glob.glob(str(tmp_path / "plain" / "part-*")))[0]
    assert open(first, "rb").read(3) == b"\xef\xbb\xbf"
    _same(read_csv(spark, str(tmp_path / "plain"), ITEM_MASTER_RAW), m)


def _xlsx(sheets: dict[str, str]) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/s{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   f'<Relationship Id="rS" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}><si><t>ARTICULO</t></si><si><r><t>TOTAL </t></r><r><t>SUP.</t></r></si></sst>")
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_margin_job_writes_and_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    n = jobs.margin_job(spark, sf001, out).count()
    second = jobs.margin_job(spark, sf001, out)
    back = spark.read.option("header", "true").csv(f"{out}/margin")
    assert back.count() == n
    assert back.columns[0] == "cliente"
    for name in ("reconcile_january", "customers", "orphan_items", "zero_area_counts", "activity_quarantine"):
        assert os.path.isdir(f"{out}/{name}")
    _same(second, run_item_margin(spark, sf001))


def test_refresh_replaces_only_given_periods(spark, sf001, tmp_path):
    path = str(tmp_path / "margin")
    jobs.write_margin_table(spark, sf001, path)
    before = sorted(jobs.read_margin_table(spark, path).collect(), key=repr)
    n_other = sum(1 for r in before if str(r.period) != "2025-01-01")
    # Refresh from an input where January 2025 has no activity: its rows go away.
    empty_dir = tmp_path / "inputs"
    os.makedirs(empty_dir)
    for t in ("cost_pools", "item_master_raw"):
        read_table(spark, sf001, t).write.parquet(str(empty_dir / f"{t}.parquet"))
    act = read_table(spark, sf001, "activity_rows")
    act.limit(0).write.parquet(str(empty_dir / "activity_rows.parquet"))
    jobs.refresh_periods(spark, str(empty_dir), path, ["2025-01-01"])
    after = jobs.read_margin_table(spark, path)
    assert after.filter(F.col("period") == F.lit("2025-01-01").cast("date")).count() == 0
    assert after.count() == n_other
    jobs.refresh_periods(spark, sf001, path, ["2025-01-01", "2025-02-01"])
    assert sorted(jobs.read_margin_table(spark, path).collect(), key=repr) == before


def test_workbook_files_job(spark, tmp_path):
    """Workbooks in a folder: the name pattern selects files, a good file is consolidated,
    bad files are reported without stopping the others."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

    def row(r, *vals):
        cells = "".join(f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str)
                        else f'<c r="{chr(65 + i)}{r}"><v>{v}</v></c>' for i, v in enumerate(vals) if v is not None)
        return f'<row r="{r}">{cells}</row>'

    surface = (row(1, "ARTICULO", "DESCRIPCIÓN", "CLIENTE", "NOMBRE", "TOTAL SUP.")
               + row(2, 371, "PANEL", 10, "ALFA", 60) + row(3, 372, "MARCO", 10, "ALFA", 20))
    statement = row(1, "ESTADO") + row(2, "CLIENTE", "NOMBRE", "MALBEC", "NETO") + row(3, 10, "ALFA", 400, 600) \
        + row(4, "MOD", None, 50, 150)
    data = _xlsx({"SUP_PINTADA": surface, "ESTADO_DE_RESULTADO": statement})
    assert ns in data.decode("latin-1")
    os.makedirs(tmp_path / "in" / "plant")
    (tmp_path / "in" / "plant" / "ER_01-2025_SUPERFICIE.XLSX").write_bytes(data)
    (tmp_path / "in" / "plant" / "ER_02-2025_SUPERFICIE.XLSX").write_bytes(b"garbage")
    (tmp_path / "in" / "plant" / "ER_03-2025_SUPERFICIE.xlsx").write_bytes(data)
    out = str(tmp_path / "out")
    rows = sorted(tuple(r)[2:] for r in jobs.workbook_files_job(spark, str(tmp_path / "in"), out).collect())
    assert rows == [
        ("01-2025", "371", "PANEL", 10, "ALFA", D("60.0000"), D("1000.00"), D("200.00")),
        ("01-2025", "372", "MARCO", 10, "ALFA", D("20.0000"), D("1000.00"), D("200.00")),
    ]
    status = {os.path.basename(r.file): r.ok for r in spark.read.parquet(f"{out}/workbook_status").collect()}
    assert status == {"ER_01-2025_SUPERFICIE.XLSX": True, "ER_02-2025_SUPERFICIE.XLSX": False}


def test_exports_with_the_same_header_are_read_together(spark, tmp_path):
    texts = {"a b/one.csv": "\ufeffx,y\n1,2\n", "a b/two%20.CSV": "\ufeffx,y\r\n3,4\r\n", "three.csv": 'y,"x z"\n5,"6\n7"\n',
             "empty.csv": "", "other.txt": "no,export\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    found = {tuple(df.columns): sorted(map(tuple, df.collect())) for df in read_exports(spark, str(tmp_path))}
    assert found == {("x", "y"): [("1", "2"), ("3", "4")], ("y", "x z"): [("5", "6\n7")]}


def test_replacing_periods_takes_no_job_per_period(spark, tmp_path):
    months = [f"2024-{m:02}-01" for m in range(1, 13)]
    rows = spark.createDataFrame([(m, i) for i, m in enumerate(months)], "p string, cod_cliente long")
    rows = stored(rows.selectExpr("cod_cliente", "CAST(p AS DATE) AS period"), "rows-by-month")

    def jobs(periods):
        group = f"replace-{len(periods)}"
        spark.sparkContext.setJobGroup(group, "test")
        replace_periods(rows, str(tmp_path / "table"), periods)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(months) == jobs(months[:2])
    # A month without rows is emptied, the others stay.
    replace_periods(rows.filter("cod_cliente > 0"), str(tmp_path / "table"), months[:2])
    found = spark.read.schema("cod_cliente long, period date").parquet(str(tmp_path / "table"))
    assert sorted(r.cod_cliente for r in found.collect()) == list(range(1, 12))

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from skewer.schemas import AIRFIELD
from skewer.sources import delimited, json_records
from skewer.plans import ingest_jobs as ij
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, check_against_sql, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(ij.customer_csv_ingest, ij.CUSTOMER_CSV_INGEST_SQL),
                                       (ij.customer_csv_rejects, ij.CUSTOMER_CSV_REJECTS_SQL),
                                       (ij.airfield_ingest, ij.AIRFIELD_INGEST_SQL),
                                       (ij.airfield_rejects, ij.AIRFIELD_REJECTS_SQL),
                                       (ij.elevation_by_flag, ij.ELEVATION_BY_FLAG_SQL)])
def test_customer_csv_matches_sql(spark, sf, query, sql):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql)


def test_customer_csv_edge_lines(spark):
    lines = [("f", 1, "ID,Name,Age,Gender,CountryCode,Salary"),
             ("f", 2, " 7 , Ann , 30 , female , 3 , 1.005 \r"),
             ("f", 3, "   "),
             ("f", 4, "8,bob,4o,male,1,2"),
             ("f", 5, "9,cy,NA,NA,NA,NA"),
             ("f", 6, "NA,dee,3,male,1,2"),
             ("f", 7, "10,e,3,male,1"),
             ("f", 8, "11,e,3,male,1,12.5.1"),
             ("f", 9, "12,e,3,male,-,2"),
             ("f", 10, "13,e,3,male,2,"),
             ("f", 11, "14,e,3,male,2,2.675\r\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    good, bad = delimited.parse_customer_lines(df)
    g = {r.line_no: r for r in good.collect()}
    assert set(g) == {2, 5}
    assert (g[2].cust_id, g[2].name, g[2].age, g[2].gender, str(g[2].salary)) == \
        (7, "Ann", 30, "female", "1.01")
    assert (g[5].age, g[5].gender, g[5].salary) == (None, None, None)
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {4: "bad_age", 6: "bad_id", 7: "field_count", 8: "bad_salary",
                       9: "bad_country_code", 10: "bad_salary", 11: "bad_salary"}


def _brute_frame(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM "
                       f"'{data_dir}/airfield_lines.parquet' ORDER BY file_name, line_no"
                       ).fetchall()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        text = "\n".join(line for _, line in lines)
        starts = []
        offset = 0
        for n, line in lines:
            starts.append((offset, n))
            offset += len(line) + 1
        i = text.find("{")
        while i >= 0:
            j = text.find("}", i)
            end = len(text) if j < 0 else j + 1
            line_no = max(n for off, n in starts if off <= i)
            out.append((f, line_no, text[i:end]))
            i = text.find("{", end)
    return out


def _decode(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_airfield_framing_matches_brute_force(spark, sf):
    data_dir = sf_dir(sf)
    recs = _brute_frame(data_dir)
    framed = json_records.frame_records(
        spark.read.parquet(os.path.join(data_dir, "airfield_lines.parquet")), block_lines=7)
    got = rows_of_spark(framed.select("file_name", "line_no", "text"))
    assert_same_rows(got, recs)
    bad = [(f, n, t) for f, n, t in recs if _decode(t) is None]
    assert_same_rows(rows_of_spark(ij.airfield_rejects(spark, data_dir)), bad)
    good = []
    for f, n, t in recs:
        obj = _decode(t)
        if obj is not None:
            good.append((f, n, *[obj.get(fld.name) for fld in AIRFIELD.fields]))
    assert_same_rows(rows_of_spark(ij.airfield_ingest(spark, data_dir)), good)
    flags = {}
    for row in good:
        flag, elev = row[2 + 5], row[2 + 8]
        if flag is None:
            continue
        lo, hi = flags.get(flag, (None, None))
        if elev is not None:
            lo = elev if lo is None else min(lo, elev)
            hi = elev if hi is None else max(hi, elev)
        flags[flag] = (lo, hi)
    want = [(k, hi, lo) for k, (lo, hi) in flags.items()]
    assert_same_rows(rows_of_spark(ij.elevation_by_flag(spark, data_dir)), want)


def test_flag_lines_keep_source_text(spark):
    # Made-up records for the test: commas, escaped quotes and a null in values.
    lines = [("a.json", 1, "["), ("a.json", 2, '  {"id": 5, "name": "x, \\"y\\"",'),
             ("a.json", 3, '   "latitude": 2.50, "flags": null}'), ("a.json", 4, "  ,"),
             ("a.json", 5, '  {"id": 6 "name": "bad"}'), ("a.json", 6, "]")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    recs = json_records.frame_records(df)
    got = rows_of_spark(json_records.record_lines(recs, AIRFIELD))
    assert got == [("a.json", 2, 'id:5,name:x, "y",latitude:2.50,flags:')]
    bad = rows_of_spark(json_records.parse_records(recs, AIRFIELD)[1])
    assert bad == [("a.json", 5, '{"id": 6 "name": "bad"}')]


def test_ingest_jobs_write_outputs(spark, tmp_out):
    data_dir = sf_dir("odd")
    t = ij.run_customer_csv_ingest(spark, data_dir, tmp_out + "/c", tmp_out + "/cq")
    assert t.count() == ij.customer_csv_ingest(spark, data_dir).count()
    assert spark.read.parquet(tmp_out + "/cq").count() == \
        ij.customer_csv_rejects(spark, data_dir).count()
    a = ij.run_airfield_ingest(spark, data_dir, tmp_out + "/a", tmp_out + "/aq",
                               tmp_out + "/lines", tmp_out + "/rep")
    assert a.count() == ij.airfield_ingest(spark, data_dir).count()
    assert spark.read.text(tmp_out + "/lines").count() == a.count()


@pytest.mark.parametrize("layout", ["concatenated", "array", "one_per_line"])
def test_read_json_records_from_files_across_splits(spark, tmp_out, layout):
    # Made-up airfield records for the test; values hold commas and quotes.
    objs = [{"id": i, "name": f"a, \"b\" {i}", "flags": "paved" if i % 3 else "grass",
             "elevation": -i if i % 7 == 0 else i * 3} for i in range(2000)]
    if layout == "one_per_line":
        text = "\n".join(json.dumps(o) for o in objs) + "\n"
    else:
        pretty = [json.dumps(o, indent=4) for o in objs]
        text = "[\n" + ",\n".join(pretty) + "\n]\n" if layout == "array" else "\n".join(pretty)
    path = os.path.join(tmp_out, "in")
    os.makedirs(path)
    with open(os.path.join(path, "airfields_000000.json"), "w") as f:
        f.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        good, bad = json_records.read_json_records(spark, path, AIRFIELD)
        assert spark.read.option("lineSep", "}").text(path).rdd.getNumPartitions() > 5
        rows = good.select("id", "name", "flags", "elevation").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert bad.count() == 0
    assert sorted((r.id, r.name, r.flags, r.elevation) for r in rows) == \
        [(o["id"], o["name"], o["flags"], o["elevation"]) for o in objs]

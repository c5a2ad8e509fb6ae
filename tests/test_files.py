import os

import pytest

from encore.plans import files
from encore.sources import files as io
from encore.sources import schemas
from tests import brute


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_round_trip_is_exact(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    report = {(r.table_name, r.format): r.rows_written for r in files.export_fixture_files(spark, base, scratch).collect()}
    for name, schema in files.EXPORTS.items():
        src = spark.read.parquet(f"{base}/{name}.parquet").select(*schema.fieldNames())
        n = src.count()
        assert report[(name, "csv")] == n and report[(name, "json")] == n
        for back in (io.read_csv(spark, f"{scratch}/{name}_csv", schema), io.read_json(spark, f"{scratch}/{name}_json", schema)):
            assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_export_rejects_empty_input(spark, scratch):
    empty = spark.createDataFrame([], schemas.PAYMENTS)
    with pytest.raises(io.EmptyInputError):
        io.write_csv(empty, f"{scratch}/empty")


def test_csv_keeps_quotes_commas_newlines_and_blanks(spark, scratch):
    # Made-up text with every character CSV has to protect.
    rows = [("a,b", 'say "hi"'), ("line1\nline2", "  padded  "), ("", None), ("naïve ☃", "x\r\ny")]
    df = spark.createDataFrame(rows, "u string, v string")
    io.write_csv(df, f"{scratch}/t")
    back = io.read_csv(spark, f"{scratch}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_landed_files(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    folder = os.path.join(scratch, "landed")
    got = {r.file_name: r for r in files.audit_landed_files(spark, base, folder).collect()}
    resp = brute.load(base, "api_responses").drop_duplicates("response_id")
    assert got["*.json"].elements == len(resp) and got["*.json"].ok
    for r in resp.itertuples():
        a = got[f"{r.response_id}.json"]
        body = r.body or ""
        assert a.bytes == len(body.encode("utf-8"))
        v = brute.parses(body) if body else brute._BAD
        assert a.parses == (v is not brute._BAD)
        assert a.is_list == isinstance(v, list)
        assert a.elements == (len(v) if isinstance(v, list) else None)
        assert a.ok == (isinstance(v, list) and len(v) > 0)


def test_audit_sees_zero_byte_and_header_shapes(spark, scratch):
    # Made-up landing folder: an empty file, an empty list, an object and a list.
    folder = os.path.join(scratch, "f")
    os.makedirs(folder)
    for name, text in {"a.json": "", "b.json": "[]", "c.json": '{"x": 1}', "d.json": "[1, 2]"}.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = {r.file_name: (r.bytes, r.parses, r.is_list, r.elements, r.ok) for r in files.audit_folder(spark, folder).collect()}
    assert got == {"a.json": (0, False, False, None, False), "b.json": (2, True, True, 0, False),
                   "c.json": (8, True, False, None, False), "d.json": (6, True, True, 2, True),
                   "*.json": (None, None, None, 4, True)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_csv_scan_round_trip(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    got = {r.row_id: tuple(r) for r in files.catalog_csv_scan(spark, base, f"{scratch}/c").collect()}
    src = spark.read.parquet(f"{base}/track_catalog.parquet").select(
        "row_id", "track_id", "track_name", "artists", "explicit", "popularity", "tempo").collect()
    assert len(got) == len(src)
    for r in src:
        g = got[r.row_id]
        for a, b in zip(g, tuple(r)):
            assert a == b or (b == "" and a is None)


def test_csv_audit_counts_data_rows_per_file(spark, scratch):
    # Made-up landing folder: a header-only file, an empty file and one with data.
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    texts = {"a.csv": "id,name\r\n", "b.csv": "", "c.csv": 'id,name\r\n1,"x,y"\r\n2,z\r\n'}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    got = {r.file_name: (r.data_rows, r.ok) for r in files.audit_csv_folder(spark, folder).collect()}
    assert got == {"a.csv": (0, False), "b.csv": (0, False), "c.csv": (2, True), "*.csv": (3, True)}


def test_json_documents_keep_their_file_names(spark, scratch):
    from pyspark.sql import types as T
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.json"), "w") as fh:
        fh.write('{\n  "id": 1,\n  "name": "naïve"\n}\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = io.read_json_documents(spark, folder, schema).collect()
    assert [(r.id, r.name, r.file_name) for r in rows] == [(1, "naïve", "one.json")]


def test_json_export_keeps_nulls_and_unescaped_text(spark, scratch):
    import glob
    # Made-up rows with non-ASCII text and a missing value.
    df = spark.createDataFrame([("café ☃", None)], "a string, b string")
    io.write_json(df, f"{scratch}/j")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/j/part-*"))
    assert '"a":"café ☃"' in text and '"b":null' in text

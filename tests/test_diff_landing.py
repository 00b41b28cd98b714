import csv
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from sieveline.plans import grocery as g
from sieveline.sources.landing import file_ready, file_status, parse_rows


def _files(spark, contents):
    # Made-up landing drops for the test, including malformed ones.
    rows = [(i, ds, f"landing/{ds}/x/drop_{i}.csv", c) for i, (ds, c) in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, dataset string, file_name string, "
                                       "content string")


CASES = [
    ("aisles", "aisle_id,aisle\n1,a\n2,\"b, c\"\n", "LOADED", 2),
    ("aisles", "aisle_id,aisle\n", "LOADED", 0),
    ("aisles", "aisle_id,aisle", "LOADED", 0),
    ("aisles", "", "REJECTED", None),
    ("aisles", "aisleid,aisle\n1,a\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n1,a,b\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n1\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n12a,a\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n99999999999,a\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n-3,\"say \"\"hi\"\"\"\n", "LOADED", 1),
    ("aisles", "aisle_id,aisle\n1,back\\slash\n", "LOADED", 1),
    ("orders", "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,"
               "days_since_prior_order\n1,2,prior,1,0,8,\n2,2,train,2,1,9,7.0\n", "LOADED", 2),
    ("orders", "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,"
               "days_since_prior_order\n1,2,prior,1,0,8,x\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n1,a\n2,b\nbad\n", "REJECTED", None),
    ("aisles", "aisle_id,aisle\n,a\n,\n\"\",b\n", "LOADED", 3),
    ("orders", "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,"
               "days_since_prior_order\n,,,,,,\n", "LOADED", 1),
    ("aisles", "aisle_id,aisle\n,,\n", "REJECTED", None),
]


def test_file_status_cases(spark):
    files = _files(spark, [(d, c) for d, c, _, _ in CASES])
    got = {r["file_id"]: (r["status"], r["rows_read"])
           for r in file_status(files, g.CSV_SCHEMAS).collect()}
    for i, (_, _, status, rows) in enumerate(CASES):
        assert got[i] == (status, rows), CASES[i]
    ready = {r["file_id"]: r["ready"] for r in file_ready(files, g.CSV_SCHEMAS).collect()}
    assert ready[13] is True  # only the first data line is examined
    assert ready[14] is True and ready[16] is False
    assert ready[3] is False and ready[1] is True


def test_parse_rows_unquotes(spark):
    files = _files(spark, [("aisles",
                            "aisle_id,aisle\n-3,\"say \"\"hi\"\"\"\n4,\"\"\n5, sp \n,x\n\"6\",\n")])
    rows = parse_rows(file_status(files, g.CSV_SCHEMAS), g.CSV_SCHEMAS["aisles"]).collect()
    assert [tuple(r) for r in rows] == [(-3, 'say "hi"'), (4, None), (5, " sp "), (None, "x"),
                                        (6, None)]


def _brute(content, schema):
    if content == "":
        return "REJECTED", None
    lines = content.split("\n")
    if content.endswith("\n"):
        lines = lines[:-1]
    if lines[0] != ",".join(f.name for f in schema.fields):
        return "REJECTED", None
    field = r'(?:"(?:[^"]|"")*"|[^,"]*)'
    for ln in lines[1:]:
        if not re.fullmatch(f"{field}(?:,{field})*", ln):
            return "REJECTED", None
        vals = next(csv.reader([ln]))
        if len(vals) != len(schema.fields):
            return "REJECTED", None
        for v, f in zip(vals, schema.fields):
            t = f.dataType.simpleString()
            if v == "":
                continue
            if t == "int" and not (re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31):
                return "REJECTED", None
            if t == "double" and not re.fullmatch(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", v):
                return "REJECTED", None
    return "LOADED", len(lines) - 1


def test_file_status_matches_brute_force_on_odd_tables(spark, data_dir):
    landing = spark.read.parquet(f"{data_dir}/odd/landing_files.parquet")
    got = {r["file_id"]: (r["status"], r["rows_read"])
           for r in file_status(landing, g.CSV_SCHEMAS).collect()}
    want = {r["file_id"]: _brute(r["content"], g.CSV_SCHEMAS[r["dataset"]])
            for r in landing.collect()}
    assert got == want
    loaded = file_status(landing, g.CSV_SCHEMAS).where("status = 'LOADED'")
    per = Counter()
    for name, schema in g.CSV_SCHEMAS.items():
        per.update(r["dataset"] for r in parse_rows(loaded.where(F.col("dataset") == name),
                                                    schema, keep=("dataset",)).collect())
    sums = {r["dataset"]: r["n"] for r in loaded.groupBy("dataset")
            .agg(F.sum("rows_read").alias("n")).collect()}
    assert dict(per) == {k: v for k, v in sums.items() if v}


def _random_field(rnd, kind):
    pick = rnd.random()
    if pick < 0.1:
        return ""
    if pick < 0.15:
        return '""'
    if kind == "int":
        return rnd.choice(["0", "-7", "12", "2147483647", "2147483648", "1e3", "+4", " 5",
                           '"42"', "x"])
    if kind == "double":
        return rnd.choice(["0.0", "3.5", "-1", ".5", "7.", "1e2", "NaN", "abc", '"2.0"'])
    text = rnd.choice(["plain", "with space ", "a,b", 'say "hi"', "back\\slash", "", "é 漢"])
    if "," in text or '"' in text or rnd.random() < 0.3:
        return '"' + text.replace('"', '""') + '"'
    return text


def test_random_files_match_plain_python(spark):
    # Made-up files mixing valid and malformed lines, to compare with a plain-Python reading.
    rnd = random.Random(7)
    contents = []
    for _ in range(150):
        dataset = rnd.choice(["aisles", "orders", "products"])
        schema = g.CSV_SCHEMAS[dataset]
        kinds = [f.dataType.simpleString() for f in schema.fields]
        lines = [",".join(f.name for f in schema.fields)]
        for _ in range(rnd.randint(0, 4)):
            fields = [_random_field(rnd, k) for k in kinds]
            if rnd.random() < 0.1:
                fields = fields[:-1]
            if rnd.random() < 0.05:
                fields.append("extra")
            lines.append(",".join(fields))
        text = "\n".join(lines) + ("\n" if rnd.random() < 0.5 else "")
        contents.append((dataset, text))
    files = _files(spark, contents)
    got = {r["file_id"]: (r["status"], r["rows_read"])
           for r in file_status(files, g.CSV_SCHEMAS).collect()}
    want = {i: _brute(c, g.CSV_SCHEMAS[d]) for i, (d, c) in enumerate(contents)}
    assert got == want
    loaded = file_status(files, g.CSV_SCHEMAS).where("status = 'LOADED'")
    for name, schema in g.CSV_SCHEMAS.items():
        parsed = parse_rows(loaded.where(F.col("dataset") == name), schema, keep=("file_id",))
        for r in parsed.collect():
            assert r["file_id"] in got
    aisles = [(i, c) for i, (d, c) in enumerate(contents)
              if d == "aisles" and want[i][0] == "LOADED"]
    expected = []
    for i, c in aisles:
        for ln in [x for x in c.split("\n")[1:] if x != "" or not c.endswith("\n")][:want[i][1]]:
            v = next(csv.reader([ln]))
            expected.append((None if v[0] == "" else int(v[0]), None if v[1] == "" else v[1]))
    rows = parse_rows(loaded.where(F.col("dataset") == "aisles"), g.CSV_SCHEMAS["aisles"])
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(expected, key=repr)

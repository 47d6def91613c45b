"""Delivered CSV lines, gzip export round trips and report files."""

from __future__ import annotations

import glob
import math

from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from fleetpulse.operators import cleaning, speeds
from fleetpulse.schema import RAW_NAMES
from fleetpulse.sources import csv_lines, report_files, trip_files

GOOD = "V1,D1,2013-01-01 10:00:00,2013-01-01 10:10:00,600,1.5,-73.9,40.7,-73.9,40.7,CRD,8.00,0.5,0.5,1.00,0.00,10.00"


def lines_frame(spark, lines):
    return spark.createDataFrame(
        [("f1.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def test_line_parsing_rules(spark):
    lines = [
        csv_lines.HEADER_LINE,
        "",
        GOOD,
        GOOD + "\r",
        GOOD.replace(",CRD,", ',"CSH ""manual""",'),
        GOOD.replace(",CRD,", ',"NO, CHARGE",'),
        GOOD.replace(",600,", ",n/a,").replace(",1.5,", ",12.5.3,"),
        GOOD.replace(",600,", ",60.0,").replace(",8.00,", ",NaN,").replace(",1.00,", ",-Inf,"),
        GOOD.replace("V1,", ",", 1),
        GOOD.replace("D1,", '"D1,'),
        GOOD + ",extra",
        "junk",
        GOOD.replace(",600,", ",99999999999,"),
    ]
    df = lines_frame(spark, lines)
    parsed = {r["line_no"]: r for r in csv_lines.load_trip_csv(df).collect()}
    assert sorted(parsed) == [3, 4, 5, 6, 7, 8, 9, 13]
    assert parsed[3]["fare_amount"] == 8.0 and parsed[3]["trip_time_in_secs"] == 600
    assert parsed[4]["total_amount"] == 10.0
    assert parsed[5]["payment_type"] == 'CSH "manual"'
    assert parsed[6]["payment_type"] == "NO, CHARGE"
    assert parsed[7]["trip_time_in_secs"] is None and parsed[7]["trip_distance"] is None
    assert parsed[8]["trip_time_in_secs"] is None
    assert math.isnan(parsed[8]["fare_amount"]) and parsed[8]["tip_amount"] == float("-inf")
    assert parsed[9]["vehicle"] is None
    assert parsed[13]["trip_time_in_secs"] is None

    bad = {r["line_no"]: r["reason"] for r in csv_lines.malformed_csv_lines(df).collect()}
    assert bad == {10: "quote", 11: "field_count", 12: "field_count"}

    report = csv_lines.quality_report_by_file(df).collect()[0]
    assert (report["lines"], report["skipped"], report["malformed"], report["parsed"]) == (13, 2, 3, 8)
    assert report["lines"] == report["skipped"] + report["malformed"] + report["parsed"]
    assert report["parsed"] == report["valid"] + report["invalid"]


def test_gzip_export_round_trip(spark, scratch_dir):
    # Made-up rows with texts that need quoting, blanks, empties and special doubles.
    rows = [
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", float("nan"), float("inf"), -0.0,
             payment_type='say "hi", ok', vehicle=" padded ", driver=""),
        trip(None, "n/a", None, 0.1 + 0.2, 1e-7, payment_type="a\\b", vehicle=None, driver="x"),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", 1.5, 2.5, 0.5),
    ]
    raw = raw_frame(spark, rows + rows[:1])
    back = trip_files.export_trips_gzip(spark, raw, f"{scratch_dir}/export")
    assert glob.glob(f"{scratch_dir}/export/*.csv.gz")

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)

    assert sorted(map(key, back.select(*RAW_NAMES).collect())) == sorted(map(key, raw.collect()))


def test_speed_report_file(spark, scratch_dir):
    rows = [trip("2013-01-01 00:15:00", "2013-01-01 01:15:00", 10.0), trip("2013-01-01 00:45:00", "2013-01-01 01:45:00", 20.0, driver="e")]
    avg = speeds.average_speeds(cleaning.clean_trips(raw_frame(spark, rows)))
    lines = [r["line"] for r in report_files.write_report(spark, avg, f"{scratch_dir}/AverageSpeeds").collect()]
    assert lines == ["2013-01-01 00:00,10.00", "2013-01-01 00:30,13.33", "2013-01-01 01:00,16.67", "2013-01-01 01:30,20.00"]
    assert len(glob.glob(f"{scratch_dir}/*")) == 1


def test_trip_view(spark):
    raw = raw_frame(spark, [trip("2013-01-01 10:00:00", "2013-01-01 10:10:00")])
    trip_files.register_trip_view(raw, "trip")
    assert spark.sql("SELECT count(*) AS n FROM trip").collect()[0]["n"] == 1
    assert spark.table("trip").where(F.col("vehicle") == "V").count() == 1


def _expected_number(text, integer):
    import re

    if text is None:
        return None
    if integer:
        if re.fullmatch(r"-?[0-9]+", text) and -2**31 <= int(text) < 2**31:
            return int(text)
        return None
    if text in ("NaN", "Inf", "-Inf"):
        return {"NaN": float("nan"), "Inf": float("inf"), "-Inf": float("-inf")}[text]
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def test_random_lines_match_a_plain_csv_reader(spark):
    import csv
    import io
    import random

    from fleetpulse.schema import RAW_COLUMNS
    from pyspark.sql import types as T

    rng = random.Random(11)
    pieces = ["", "a", "B7", " x ", ",", '"', '""', "1", "-2", "3.5", "1.2.3", "12,50", "NaN", "Inf", "-Inf",
              "n/a", "2013-01-01 10:00:00", "99999999999", "0", "x,y\"z"]
    lines, expected = [], {}
    for i in range(400):
        fields = [rng.choice(pieces) for _ in range(17)]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        line = buf.getvalue()
        if rng.random() < 0.2:
            line += "\r"
        lines.append(line)
        # An empty unquoted field is null; csv quotes an empty field only when it is alone.
        reader_fields = next(csv.reader([line.rstrip("\r")]))
        raw_tokens = [t for t in csv_tokens(line.rstrip("\r"))]
        expected[i + 1] = [None if tok == "" else f for f, tok in zip(reader_fields, raw_tokens)]
    df = spark.createDataFrame([("r.csv", i + 1, ln) for i, ln in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in csv_lines.load_trip_csv(df).collect()}
    assert sorted(parsed) == sorted(expected)
    for line_no, fields in expected.items():
        row = parsed[line_no]
        for (name, dtype), text in zip(RAW_COLUMNS, fields):
            want = text
            if isinstance(dtype, (T.IntegerType, T.DoubleType)):
                want = _expected_number(text, isinstance(dtype, T.IntegerType))
            got = row[name]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(got)
            else:
                assert got == want, (line_no, name, text)


def csv_tokens(line):
    """Raw field tokens of a well-formed CSV line, quotes kept."""
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def test_read_trips_with_a_header_line(spark, scratch_dir):
    path = f"{scratch_dir}/with_header.csv"
    with open(path, "w") as fh:
        fh.write(csv_lines.HEADER_LINE + "\n" + GOOD + "\n" + GOOD.replace(",8.00,", ",abc,") + "\n")
    rows = trip_files.read_trips(spark, path, header=True).collect()
    assert len(rows) == 2
    assert rows[0]["fare_amount"] == 8.0 and rows[1]["fare_amount"] is None
    assert rows[1]["vehicle"] == "V1"

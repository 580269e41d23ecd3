"""Hand-worked cleaning rules on small made-up deliveries."""

import datetime as dt


from agroclim import schemas
from agroclim.operators import clean

D = dt.date


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(p, i + 1, line, dt.datetime(2021, 1, 1)) for i, (p, line) in enumerate(rows)], schemas.LINE
    )


def test_station_line_rules(spark):
    rows = [
        ("wx_data/A1.txt", "20000101\t100\t-50\t20"),
        ("wx_data/A1.txt", "20000101\t100\t-50\t20"),
        ("wx_data/A1.txt", "20000102\t  200\t-9999\t30"),
        ("wx_data/A1.txt", "20010101\t-9999\t -9999\t-9999"),
        ("wx_data/A1.txt", ""),
        ("wx_data/B2.v2.txt", "20000101\t300\t-150\t50\textra"),
        ("wx_data/B2.v2.txt", "20020101\t12.7\tabc"),
        ("wx_data/B2.v2.txt", "20020230\t10\t20\t300"),
        ("wx_data/B2.v2.txt", "2008072\t-0.5\t+7\tM"),
        ("wx_data/B2.v2.txt", "2019-03-04\t007\t99999999999\t"),
        ("wx_data/B2.v2.txt", "DATE\tTMAX\tTMIN\tPRCP"),
        ("wx_data/B2.v2.txt", " 20030405 \t-9999.0\t5.\t.5"),
        ("wx_data/B2.v2.txt", "00000101\t1\t1\t1"),
        ("wx_data/C3 (1).txt", "20000101\t1\t2\t3"),
        ("wx_data/notes.csv", "20000101\t1\t2\t3"),
        ("wx_data/D4.txt.bak", "20000101\t1\t2\t3"),
    ]
    got = [tuple(r) for r in clean.parse_station_lines(lines_df(spark, rows)).collect()]
    assert got == [
        (D(2000, 1, 1), 100, -50, 20, "A1"),
        (D(2000, 1, 1), 100, -50, 20, "A1"),
        (D(2000, 1, 2), 200, None, 30, "A1"),
        (D(2001, 1, 1), None, None, None, "A1"),
        (D(2000, 1, 1), 300, -150, 50, "B2"),
        (D(2002, 1, 1), 12, None, None, "B2"),
        (None, 10, 20, 300, "B2"),
        (None, 0, 7, None, "B2"),
        (None, 7, None, None, "B2"),
        (None, None, None, None, "B2"),
        (D(2003, 4, 5), None, None, None, "B2"),
        (None, 1, 1, 1, "B2"),
        (D(2000, 1, 1), 1, 2, 3, "C3 (1)"),
    ]


def test_quarantine_reasons(spark):
    rows = [
        ("wx_data/A1.txt", "20000101\t100\t-50\t20"),
        ("wx_data/A1.txt", "20000102\t100\t-9999"),
        ("wx_data/A1.txt", "20000103\t\t1\t2"),
        ("wx_data/A1.txt", "20000104\t1\tM\t2"),
        ("wx_data/A1.txt", "20000230\t1\t2\t3"),
        ("wx_data/A1.txt", ""),
        ("wx_data/A1.txt", "20000105\t 1 \t-2.5\t+3"),
    ]
    got = sorted((r.line_no, r.reason) for r in clean.bad_station_lines(lines_df(spark, rows)).collect())
    assert got == [(3, "bad_value"), (4, "bad_value"), (5, "bad_date")]


def test_yield_line_rules(spark):
    rows = [
        ("yld_data/CA_wheat_x.txt", "2000\t10"),
        ("yld_data/CA_wheat.txt", "2000\t 11"),
        ("yld_data/CA.txt", "yr\t12"),
        ("yld_data/CA_Wheat_rev.txt", "2O05\t1,2"),
        ("yld_data/CA_wheat_x.txt.tmp", "2000\t10"),
        ("yld_data/CA_wheat_x.txt", "2001"),
    ]
    got = [tuple(r) for r in clean.parse_yield_lines(lines_df(spark, rows)).collect()]
    assert got == [
        (2000, 10, "CA", "wheat"),
        (2000, 11, "CA", "wheat.txt"),
        (None, 12, "CA.txt", None),
        (None, None, "CA", "Wheat"),
        (2001, None, "CA", "wheat"),
    ]


def test_file_listing_counts_empty_lines(spark):
    rows = [("wx_data/A1.txt", "20000101\t1\t2\t3"), ("wx_data/A1.txt", ""), ("wx_data/m.csv", "x")]
    got = [tuple(r) for r in clean.station_files(lines_df(spark, rows)).collect()]
    assert got == [("wx_data/A1.txt", "A1.txt", "A1", 2, dt.datetime(2021, 1, 1))]


def test_no_python_in_cleaning_plan(spark):
    df = clean.parse_station_lines(lines_df(spark, [("wx_data/A1.txt", "20000101\t1\t2\t3")]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan

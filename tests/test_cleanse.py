"""Cleansing of raw lines: validity, field conversion, masking and the log reports."""

from decimal import Decimal

from helpers import log_lines, rows
from pyspark.sql import functions as F

from strata.functions import amount, int_field, mask_name, mask_phone, reg_source_name
from strata.functions.json_lines import valid_objects
from strata.operators.cleanse import ADS, MEMBERS, PAYMENTS, REGISTRATIONS, cleanse, invalid_lines, quality_report

# Made-up broken lines of the kinds a collector can deliver.
BAD_LINES = ["", "   ", "null", "42", '[{"a":1}]', '{"a":1', '{"a":1} junk', '{"a":1}{"a":2}', "-- log rotated --", '{"a":1}]']


def test_only_single_objects_survive(spark):
    lines = BAD_LINES + ['{"adid":3,"adname":"x","dn":"edu01"}', "{}", ' {"adid":"4","dn":"edu02"}\r\n']
    out = rows(cleanse(log_lines(spark, lines), ADS))
    assert out == [(0, None, None), (3, "x", "edu01"), (4, None, "edu02")]


def test_invalid_lines_are_exactly_the_rejects(spark):
    lines = BAD_LINES + ['{"adid":1,"dn":"edu01"}']
    df = log_lines(spark, lines).withColumn("log", F.lit("base_ad_log"))
    got = [r["line"] for r in invalid_lines(df).collect()]
    assert sorted(got) == sorted(BAD_LINES)


def test_int_fields(spark):
    df = spark.createDataFrame([("7",), ("",), (None,), ("abc",), ("-3",)], "v string")
    assert [r[0] for r in df.select(int_field(F.col("v"))).collect()] == [7, 0, 0, None, -3]


def test_masks_count_code_points(spark):
    df = spark.createDataFrame(
        [("Robin", "13800001234"), ("王小明", "1380000123499"), ("", "12345"), (None, None), (" a", "138-0000-1234")],
        "n string, p string",
    )
    got = [tuple(r) for r in df.select(mask_name(F.col("n")), mask_phone(F.col("p"))).collect()]
    assert got == [
        ("Rxx", "138*****1234"),
        ("王xx", "138*****1234"),
        (None, None),
        (None, None),
        (" xx", "138*****0-12"),
    ]


def test_reg_source_names(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("7",), (None,), ("",)], "v string")
    got = [r[0] for r in df.select(reg_source_name(F.col("v"))).collect()]
    assert got == ["PC", "Mobile", "App", "WeChat", "other", "other", "other"]


def test_amounts(spark):
    df = spark.createDataFrame([("1.00005",), ("999999.9999",), ("1000000",), ("abc",), ("1,200.00",), ("-5",)], "v string")
    got = [r[0] for r in df.select(amount(F.col("v"))).collect()]
    assert got == [Decimal("1.0001"), Decimal("999999.9999"), None, None, None, Decimal("-5.0000")]


def test_member_line_is_masked_and_stamped(spark):
    line = (
        '{"uid":"12","ad_id":null,"dn":" edu01","fullname":"Zoe","phone":"13912345678","password":"secret",'
        '"paymoney":12.50,"email":"z@example.test","extra":1}'
    )
    r = cleanse(log_lines(spark, [line], day="20261105"), MEMBERS).collect()[0]
    assert (r.uid, r.ad_id, r.fullname, r.phone, r.password) == (12, 0, "Zxx", "139*****5678", "******")
    assert (r.paymoney, r.email, r.time, r.website) == ("12.5", "z@example.test", "20261105", " edu01")


def test_registration_channel_from_number_or_text(spark):
    lines = ['{"uid":1,"regsource":2,"dn":"a"}', '{"uid":2,"regsource":"4","dn":"a"}', '{"uid":3,"dn":"a"}']
    out = rows(cleanse(log_lines(spark, lines), REGISTRATIONS), "uid", "regsource", "regsourcename")
    assert out == [(1, "2", "Mobile"), (2, "4", "WeChat"), (3, None, "other")]


def test_repeated_payment_lines_are_kept(spark):
    line = '{"uid":5,"paymoney":"10.00","siteid":1,"vip_id":2,"dn":"edu01"}'
    assert cleanse(log_lines(spark, [line, line, line + "\r"]), PAYMENTS).count() == 3


def test_quality_report_counts(spark):
    lines = ['{"uid":1,"dn":"a"}', '{"uid":1,"dn":"a"}', '{"uid":"","dn":""}', '{"uid":"x"}', "oops"]
    df = log_lines(spark, lines).withColumn("log", F.lit("member_log"))
    r = quality_report(df).collect()[0]
    assert (r.lines, r.valid, r.invalid, r.repeated, r.no_website, r.zero_uid, r.bad_uid) == (5, 4, 1, 1, 2, 1, 1)


def test_numbers_keep_their_exact_value(spark):
    lines = [
        '{"uid":10.0,"paymoney":12345678.90,"dn":"a"}', '{"uid":2,"paymoney":0.0001,"dn":"a"}', '{"uid":3,"paymoney":30.00,"dn":"a"}',
        '{"uid":4,"paymoney":30,"dn":"a"}', '{"uid":"5","paymoney":"1.50E1","dn":"a"}', '{"uid":6.5,"dn":"a"}',
    ]
    got = rows(cleanse(log_lines(spark, lines), PAYMENTS), "uid", "paymoney")
    assert got == [(None, None), (2, "0.0001"), (3, "30.0"), (4, "30"), (5, "1.50E1"), (10, "12345678.9")]


def test_values_keep_the_text_they_were_written_with(spark):
    cases = [
        ('{"a":{"b":1,  "a":2, "a":3.50},"n":12.50}', '{"b":1,  "a":2, "a":3.50}', "12.5"),
        ('{"a":0.1e-3,"n":12345678901234567890.12}', "0.0001", "12345678901234567890.12"),
        ('{"a":"0.1e-3","n":30.00}', "0.1e-3", "30.0"),
        ('{"a":[1, "x\\"}"] ,"n":1e400}', '[1, "x\\"}"]', "1e400"),
        ('{"\\u0061":{"x" : {}},"n":10000000.50,"z":"k\\\\"}', '{"x" : {}}', "10000000.5"),
        ('{"a":"p","a":{"q": 1},"n":{"q": 1},"n":"s"}', '{"q": 1}', "s"),
        ('{"x":{"a":{"y": 2}},"n":0.00012}', None, "0.00012"),
        ('{ "a" : [ ] , "n" : null }', "[ ]", None),
        ("{}", None, None),
    ]
    lines = spark.createDataFrame([(line,) for line, _, _ in cases], "line string")
    got = {r.line: (r.obj.a, r.obj.n) for r in valid_objects(lines, ["a", "n"]).collect()}
    assert got == {line: (a, n) for line, a, n in cases}

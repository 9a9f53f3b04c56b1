"""Parsers and text expressions on hand-built rows, including malformed ones."""

from eventide.functions import text
from eventide.functions.records import (parse_action_line, parse_code_label, parse_measure,
                                        parse_profile, parse_user_json)
from eventide.sources.syslog import parse_syslog

GOOD = "2024-03-04_10000004_65d5afb5fdd7ecae_14_2024-03-04 00:02:35_null_18_18574_null_null_null_null_7"


def one_col(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_action_line_shapes(spark):
    rows = [
        GOOD,
        GOOD + "\r",                                   # CRLF ending: still valid
        GOOD.replace("_18_18574_", "_07_18574_"),      # leading zero reads as 7
        GOOD.replace("_18_18574_", "_ 7_18574_"),      # padded category: invalid
        GOOD.replace("_18_18574_", "_n/a_18574_"),     # not a number: invalid
        GOOD.replace("_null_18_", "_two_words_18_"),   # keyword with `_` shifts fields
        GOOD + "\r\r",                                 # only one CR is dropped
        GOOD.replace("00:02:35", "00:02"),             # bad time
        GOOD.replace("2024-03-04 ", "2024-02-30 "),    # impossible date
        GOOD.replace("null_null_null_null", "6,19_49453,49584_null_null"),
        "",
        "   ",
        GOOD[:40],                                     # truncated
    ]
    got = parse_action_line(one_col(spark, rows)).select(
        "valid", "click_category", "order_categories").collect()
    assert [r.valid for r in got] == [True, True, True, False, False, False, False, False, False,
                                      True, False, False, False]
    assert got[2].click_category == 7
    assert got[9].order_categories == [6, 19]


def test_measure_reasons(spark):
    rows = ["k,1,p,extra", "k,x,p", "k,1", "", "k,-5,", "k, 21,p", "k,23.5,p", "k,2x,p"]
    got = parse_measure(one_col(spark, rows)).select("key", "reading", "payload", "reason").collect()
    assert [(r.reading, r.reason) for r in got] == [
        (1, None), (None, "bad_value"), (None, "short"), (None, "short"), (-5, None),
        (None, "bad_value"), (None, "bad_value"), (None, "bad_value")]
    assert got[4].payload == ""


def test_profile_and_label_lines(spark):
    prof = parse_profile(one_col(spark, ["1,Ann,12,Oslo", "id1,Ann,12,Oslo", "2,Bo", "3,Cy,7,Rome,x"]))
    assert [r.valid for r in prof.collect()] == [True, False, False, True]
    lab = parse_code_label(one_col(spark, ["code,label", " 12 , label ", "13,  ", "c14,x", "", "15,a,b"]))
    got = [(r.code, r.label, r.valid) for r in lab.collect()]
    assert got[1] == (12, "label", True)
    assert [g[2] for g in got] == [False, True, False, False, False, True]


def test_user_json_types(spark):
    rows = ['{"username": "a", "age": 33}', '{"username": " b ", "age": 33.0}',
            '{"username": "c", "age": 3e1}', '{"username": "d", "age": "33"}',
            '{"age": -4, "username": null}', '{"username": "e"', '[1, 2]',
            '  {"Username": "f", "age": 1}  ', '   ', '{"username": "g", "age": 1} x']
    got = parse_user_json(one_col(spark, rows)).select("skip", "valid", "username", "age").collect()
    assert [(r.valid, r.username, r.age) for r in got if not r.skip] == [
        (True, "a", 33), (True, " b ", None), (True, "c", None), (True, "d", None),
        (True, None, -4), (False, None, None), (False, None, None), (True, None, 1),
        (False, None, None)]
    assert got[8].skip


def test_syslog_prefix(spark):
    rows = ["<34>x", "plain", "<034>y", "<191>z", "<192>w", "<>v", "<12 u", " <1>t", "", "<1>"]
    got = parse_syslog(one_col(spark, rows, "line")).collect()
    assert [(r.facility, r.severity, r.body, r.valid) for r in got] == [
        (4, 2, "x", True), (None, None, "plain", False), (4, 2, "y", True), (23, 7, "z", True),
        (None, None, "<192>w", False), (None, None, "<>v", False), (None, None, "<12 u", False),
        (None, None, " <1>t", False), (None, None, "", False), (0, 1, "", True)]


def test_tokenizers(spark):
    df = one_col(spark, ["a  b ", "", "   ", "x\ty", "Hello  hello　you"])
    got = df.select(text.space_tokens("value").alias("s"),
                    text.whitespace_tokens("value").alias("w")).collect()
    assert [r.s for r in got] == [["a", "", "b"], [""], [], ["x\ty"], ["Hello", "", "hello　you"]]
    assert [r.w for r in got] == [["a", "b"], [], [], ["x", "y"], ["Hello", "hello　you"]]


def test_code_points_and_blank(spark):
    df = one_col(spark, ["a\U0001F600b", "", " \t", "　", "x"])
    got = df.select(text.code_points("value").alias("c"), text.is_blank("value").alias("b")).collect()
    assert got[0].c == ["a", "\U0001F600", "b"]
    assert got[1].c == []
    assert [r.b for r in got] == [False, True, True, False, False]


def test_utf8_repair(spark):
    # Invalid byte sequences made up for the test.
    samples = [b"ok", b"\xff\xfe", b"a\xc3", b"\xe2\x82", b"caf\xc3\xa9", b""]
    df = spark.createDataFrame([(s,) for s in samples], "body binary")
    got = [r[0] for r in df.select(text.utf8_text("body")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples]


def test_one_line(spark):
    got = one_col(spark, ["a\nb\r\nc"]).select(text.one_line("value")).first()[0]
    assert got == "a b  c"


def test_text_before(spark):
    got = [r[0] for r in one_col(spark, ["s1,2,p", "noComma", ""]).select(
        text.text_before("value", ",")).collect()]
    assert got == ["s1", "noComma", ""]


def test_drop_final_cr(spark):
    got = [r[0] for r in one_col(spark, ["a\r", "a\r\r", "a"]).select(
        text.drop_final_cr("value")).collect()]
    assert got == ["a", "a\r", "a"]

"""Line-level parsing of raw CSV drops."""

from pyspark.sql import functions as F

from tablewise.sources import csv_drops

HEADER = ",".join(csv_drops.EXPECTED_HEADER)
SWAPPED = HEADER.replace("Injury,", "TMP,").replace("Days,", "Injury,").replace("TMP,", "Days,")
# made-up delivery lines for the test
GOOD = '5000000001,11330,Oskar Galmann,1113,2022/23,31 years,Attacking Midfield,Illness,2023-03-05,2023-03-10,6 days,-,none,174 cm'
QUOTED = '5000000002,11330,"Galmann, Jr.",1113,2022/23,31,Goalkeeper,"illness (""suspected"")",2023-03-05,,6 days,1,NA,174 cm'
UNTERMINATED = '5000000003,1,"Name "unterminated,418,2021/22,19 years,Left Back,Flu,2021-09-18,2021-09-26,9 days,1,74kg,188 cm'
OPEN_QUOTE = '5000000004,1,"never closed,418'
SHORT = '5000000005,11663,Name,965,2021/22,31 years,Left Back,Groin strain,2021-09-06,2021-09-24,19 days'
BAD_ID = 'X12,1,Name,965,2021/22,31 years,Left Back,Groin strain,2021-09-06,2021-09-24,19 days,1,70kg,180 cm'
SWAPPED_ROW = '5000000006,2,Other,7,2019/20,20,Centre Back,12 days,2020-01-01,2020-01-12,Knee injury,2,80kg,190 cm'


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _all(spark):
    return _lines(spark, {
        "a.csv": [HEADER, GOOD, QUOTED, UNTERMINATED, "", OPEN_QUOTE, SHORT, HEADER.lower(), BAD_ID],
        "b.csv": [SWAPPED.replace("Case ID", '" Case ID"'), SWAPPED_ROW],
    })


def test_split_fields(spark):
    df = spark.createDataFrame([(QUOTED,), (UNTERMINATED,), (",,",), ('"a,b",c',)], "line string")
    got = [r[0] for r in df.select(csv_drops.split_fields(F.col("line"))).collect()]
    assert got[0][2] == "Galmann, Jr." and got[0][7] == 'illness ("suspected")' and got[0][9] == ""
    assert len(got[0]) == 14
    assert got[1] is None
    assert got[2] == ["", "", ""]
    assert got[3] == ["a,b", "c"]


def test_classification_reasons(spark):
    classified = csv_drops.classify_lines(_all(spark))
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in classified.collect()}
    assert got[("a.csv", 2)] == ("good", None)
    assert got[("a.csv", 3)] == ("good", None)
    assert got[("a.csv", 4)] == ("bad", "malformed_quote")
    assert got[("a.csv", 5)] == ("blank", None)
    assert got[("a.csv", 6)] == ("bad", "malformed_quote")
    assert got[("a.csv", 7)] == ("bad", "field_count")
    assert got[("a.csv", 8)] == ("bad", "header_repeat")
    assert got[("a.csv", 9)] == ("bad", "bad_case_id")
    assert got[("b.csv", 2)] == ("good", None)


def test_lines_add_up(spark):
    lines = _all(spark)
    classified = csv_drops.classify_lines(lines)
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    n_files = lines.select("file_name").distinct().count()
    assert counts["good"] + counts["blank"] + csv_drops.quarantine(classified).count() + n_files == lines.count()


def test_typed_rows_match_columns_by_name(spark):
    typed = {r.case_id: r for r in csv_drops.typed_rows(csv_drops.classify_lines(_all(spark))).collect()}
    assert set(typed) == {5000000001, 5000000002, 5000000006}
    assert typed[5000000002].player_name == "Galmann, Jr." and typed[5000000002].weight_kg is None
    assert typed[5000000002].injured_until is None
    assert typed[5000000001].games_missed == "-" and typed[5000000001].weight_kg == "none"
    assert typed[5000000006].injury == "Knee injury" and typed[5000000006].days == "12 days"
    assert typed[5000000006].source_file == "b.csv"


def test_header_variants(spark):
    got = {r.header: r for r in csv_drops.header_variants(_all(spark)).collect()}
    assert got[HEADER].names_match and got[HEADER].order_match and got[HEADER].first_file == "a.csv"
    swapped = [r for h, r in got.items() if h != HEADER][0]
    assert swapped.names_match and not swapped.order_match


def test_whole_files_from_a_folder(spark, tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    (folder / "x.csv").write_text("\n".join([HEADER, GOOD, "", SHORT]) + "\n", encoding="utf-8")
    lines = csv_drops.read_drop_lines(spark, str(folder))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [n for n, _ in got] == [1, 2, 3, 4] and got[2][1] == ""
    typed = csv_drops.typed_rows(csv_drops.classify_lines(lines)).collect()
    assert [r.case_id for r in typed] == [5000000001]


def test_lines_of_a_file_without_the_expected_header_are_quarantined(spark):
    lines = _lines(spark, {"c.csv": [HEADER.replace("Days", "Duration"), GOOD]})
    got = [(r.status, r.reason) for r in csv_drops.classify_lines(lines).collect()]
    assert got == [("bad", "bad_header")]
    assert not csv_drops.header_variants(lines).first().names_match


def test_very_long_quoted_field(spark):
    text = "x" * 200_000  # made up
    lines = spark.createDataFrame([(f'1,"{text}",3',), (f'1,"{text},3',)], "line string")
    good, bad = (r.f for r in lines.select(csv_drops.split_fields(F.col("line")).alias("f")).collect())
    assert good == ["1", text, "3"] and bad is None

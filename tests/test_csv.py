"""Headed CSV loading."""

import pytest

from tablewise.explorer import Explorer
from tablewise.sources.csv import load_csv


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_one_column_csv(spark, tmp_path):
    path = _write(tmp_path / "with spaces in it", "dummy.csv", "test\n1\n2\n3\n")
    df = load_csv(spark, path)
    assert (df.count(), len(df.columns)) == (3, 1)
    assert df.dtypes == [("test", "bigint")]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    missing = str(tmp_path / "non_existent.csv")
    with pytest.raises(FileNotFoundError, match="non_existent.csv"):
        load_csv(spark, missing)
    with pytest.raises(FileNotFoundError):
        Explorer.open(spark, missing)


def test_tokens_quotes_and_types(spark, tmp_path):
    # made-up rows for the test
    text = (
        'id,name,score,ratio,empty,note\n'
        '1,"Smith, Jr.",10,1.5,,none\n'
        '2,"He said ""hi""",NA,2,,Unknown\n'
        '3,#N/A,7,.5,,-\n'
        '4, padded ,n/a,1e3,,\n'
    )
    df = load_csv(spark, _write(tmp_path, "t.csv", text))
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "score": "bigint", "ratio": "double",
                               "empty": "double", "note": "string"}
    rows = {r.id: r for r in df.collect()}
    assert rows[1].name == "Smith, Jr." and rows[2].name == 'He said "hi"'
    assert rows[3].name is None and rows[4].name == " padded "
    assert rows[2].score is None and rows[4].ratio == 1000.0
    assert rows[1].note == "none" and rows[2].note == "Unknown" and rows[3].note == "-"


def test_plain_number_rule(spark, tmp_path):
    df = load_csv(spark, _write(tmp_path, "n.csv", "a,b\n10d,1\n3f,2\n"))
    assert dict(df.dtypes) == {"a": "string", "b": "bigint"}


def test_header_only(spark, tmp_path):
    df = load_csv(spark, _write(tmp_path, "h.csv", "a,b\n"))
    assert df.count() == 0 and df.columns == ["a", "b"]


def test_explorer_handle(spark, tmp_path):
    # made-up rows for the test
    path = _write(tmp_path / "my data", "x y.csv", "k,v\n1,2 days\n2,\n2,\n")
    ex = Explorer.open(spark, path)
    assert ex.df.count() == 3
    assert ex.preview(2).count() == 2
    report = {r.column_name: r for r in ex.report().collect()}
    assert report["v"].n_null == 2 and report["k"].n_duplicate == 1
    assert ex.view("summary").count() == 1   # only k is numeric
    with pytest.raises(ValueError):
        ex.view("pie")

"""Raw CSV drop files: line-level parsing, header checks, quarantine of bad lines.

Lines are parsed with Spark's regular expressions, one line per row, so a drop is
validated and typed by ordinary projections; the only shuffle joins each line with
its file's header (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.missing import MISSING_TOKENS

# The export's display names of its 14 columns, in canonical order, and the
# injury_records names they load into.
EXPECTED_HEADER = ("Case ID", "Player ID", "Player Name", "Club ID", "Season", "Player Age",
                   "Player Position", "Injury", "Injured From", "Injured Until", "Days",
                   "Games Missed", "Weight (kg)", "Height")
TARGET_COLUMNS = ("case_id", "player_id", "player_name", "club_id", "season", "player_age",
                  "player_position", "injury", "injured_from", "injured_until", "days",
                  "games_missed", "weight_kg", "height")
ID_COLUMNS = ("case_id", "player_id", "club_id")

# One CSV field: quoted (with "" for a quote inside) or unquoted without quotes or commas.
# Possessive repeats keep the matcher's stack flat, however long the field is.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WELL_QUOTED = "^" + FIELD + "(?:," + FIELD + ")*+$"
FIELD_AT = r"(?<=^|,)(" + FIELD + ")"
INTEGER = r"^[+-]?[0-9]+$"

REASONS = ("malformed_quote", "field_count", "header_repeat", "bad_case_id", "bad_header")


def read_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line, header`` for every line of every file in ``folder``.

    Each file is read whole (drops are small files), which keeps line numbers exact
    and gives every line its file's header without a join; files spread over tasks.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    return lines_of_files(files)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split ``file_name, text`` rows into numbered lines, each carrying the file's first line."""
    body = F.regexp_replace(F.col("text"), r"\r?\n$", "")
    split = F.split(body, r"\r?\n")
    exploded = files.select("file_name", F.get(split, 0).alias("header"),
                            F.posexplode(split).alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "header")


def _unquote(f: Column) -> Column:
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(f)


def split_fields(line: Column) -> Column:
    """The fields of a well-quoted line, unquoted; null for a badly quoted line."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_AT), 1)
    return F.when(line.rlike(WELL_QUOTED), F.transform(raw, _unquote))


def _folded(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.lower(F.trim(f)))


def expected_names() -> Column:
    return F.array(*[F.lit(n.lower()) for n in EXPECTED_HEADER])


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, folded names and whether they match."""
    heads = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"), split_fields(F.col("line")).alias("_hf"))
    folded = _folded(F.coalesce(F.col("_hf"), F.array().cast("array<string>")))
    expected = expected_names()
    names_match = (F.size(folded) == len(EXPECTED_HEADER)) & \
        (F.array_sort(folded) == F.array_sort(expected)) & (F.size(F.array_distinct(folded)) == F.size(folded))
    return heads.select("file_name", "header", folded.alias("header_names"),
                        names_match.alias("names_match"), (folded == expected).alias("order_match"))


def header_variants(lines: DataFrame) -> DataFrame:
    """``header, n_files, names_match, order_match, first_file`` per distinct header text."""
    return file_headers(lines).groupBy("header", "names_match", "order_match").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("file_name").alias("first_file")).select(
        "header", "n_files", "names_match", "order_match", "first_file")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``status`` (good, blank, bad), ``reason`` and parsed ``fields``.

    Lines carrying a ``header`` column (see :func:`lines_of_files`) need no join;
    otherwise each line is joined with its file's line 1.
    """
    if "header" in lines.columns:
        data = lines.where(F.col("line_no") > 1).withColumn(
            "header_names", _folded(F.coalesce(split_fields(F.col("header")), F.array().cast("array<string>"))))
    else:
        headers = file_headers(lines).select("file_name", "header_names")
        data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    fields = split_fields(F.col("line"))
    names = F.coalesce(F.col("header_names"), F.array().cast("array<string>"))
    case_pos = F.array_position(names, "case id")
    case_field = F.get(F.col("fields"), (case_pos - 1).cast("int"))
    case_ok = case_field.rlike(INTEGER) & case_field.try_cast("bigint").isNotNull() & \
        ~case_field.isin(*MISSING_TOKENS)
    expected = expected_names()
    header_ok = (F.size(names) == len(EXPECTED_HEADER)) & (F.array_sort(names) == F.array_sort(expected)) & \
        (F.size(F.array_distinct(names)) == F.size(names))
    reason = (F.when(F.col("fields").isNull(), "malformed_quote")
              .when(F.size("fields") != F.size(names), "field_count")
              .when(_folded(F.col("fields")) == names, "header_repeat")
              .when(~F.coalesce(case_ok, F.lit(False)), "bad_case_id")
              # a file whose header does not name the expected columns cannot be mapped
              .when(~header_ok, "bad_header"))
    blank = F.trim(F.col("line")) == ""
    return (data.withColumn("fields", fields)
            .withColumn("reason", F.when(~blank, reason))
            .withColumn("status", F.when(blank, "blank").when(F.col("reason").isNull(), "good").otherwise("bad")))


def quarantine(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, reason, line`` for every bad line."""
    return classified.where(F.col("status") == "bad").select("file_name", "line_no", "reason", "line")


def typed_rows(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good lines as typed injury rows, columns matched by header name, and the columns in ``keep``."""
    good = classified.where(F.col("status") == "good")
    out = []
    for display, target in zip(EXPECTED_HEADER, TARGET_COLUMNS):
        pos = F.array_position(F.col("header_names"), display.lower())
        value = F.get(F.col("fields"), (pos - 1).cast("int"))
        value = F.when(~value.isin(*MISSING_TOKENS), value)
        if target in ID_COLUMNS:
            value = F.when(value.rlike(INTEGER), value.try_cast("bigint")).cast("bigint")
        out.append(value.alias(target))
    return good.select(*out, F.col("file_name").alias("source_file"), *keep)

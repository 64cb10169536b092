"""Every job with reference SQL returns the same rows as the SQL at sf0.01."""

import pytest

from tablewise.plans import availability, cases, drops, exposure, profiles, records
from tablewise.plans.reference_sql import REFERENCE_SQL, TIE_ORDER
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

JOBS = {
    **{n: getattr(profiles, n) for n in ("table_shape", "null_counts", "duplicate_rows", "quality_report",
                                          "distinct_counts", "detect_unit_columns", "extract_numeric",
                                          "coerce_missing", "category_frequencies", "null_share_by_source",
                                          "histograms", "numeric_summary", "correlation_matrix",
                                          "missing_matrix", "eda_report", "standardize_columns",
                                          "column_types")},
    **{n: getattr(records, n) for n in ("clean_injury_records", "dedupe_injury_records")},
    **{n: getattr(cases, n) for n in ("canonical_injuries", "kpis", "holdout_split", "risk_category",
                                       "risk_index", "age_band_severity", "monthly_days_lost",
                                       "top_players_by_days_lost", "player_injury_history",
                                       "duration_mismatch", "out_of_range_values", "orphan_injury_records",
                                       "incidence_per_1000_hours", "refresh_dashboard_kpis",
                                       "season_trend_by_type", "injury_burden_by_type",
                                       "injury_burden_by_position", "enrich_injury_records",
                                       "conflicting_case_versions", "near_duplicate_injuries",
                                       "preview", "browse", "apply_record_updates",
                                       "unavailable_players_by_date", "reinjury_within_days",
                                       "days_lost_by_league", "load_latency_by_source",
                                       "reinjury_rate_by_type", "build_case_history", "publish_anonymous_cases")},
    **{n: getattr(availability, n) for n in ("return_to_play_curve", "squad_availability_share",
                                              "games_missed_consistency")},
    **{n: getattr(exposure, n) for n in ("injuries_by_rest_days", "build_case_features")},
    **{n: getattr(drops, n) for n in ("header_variants", "csv_quarantine_report", "merge_csv_drops")},
}


def test_every_reference_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, medium, con, name):
    df = JOBS[name](spark, medium)
    assert_same(rows_of_spark(df), rows_of_sql(con, REFERENCE_SQL[name], df.columns))


# In the odd tables versions of a case tie; the columns that a job reads, in order, then decide.
ODD_JOBS = {
    "header_variants": (), "csv_quarantine_report": (), "canonical_injuries": (),
    "apply_record_updates": None, "build_case_history": None, "merge_csv_drops": None,
    "return_to_play_curve": ("injury", "injured_from", "injured_until"),
    "squad_availability_share": ("player_id", "injured_from", "injured_until"),
    "games_missed_consistency": ("club_id", "injured_from", "injured_until", "games_missed"),
    "injuries_by_rest_days": ("club_id", "injured_from"),
    "build_case_features": ("player_id", "injured_from", "injured_until"),
    "publish_anonymous_cases": ("player_id", "season", "player_age", "player_position", "injury"),
    "unavailable_players_by_date": ("player_id", "club_id", "injured_from", "injured_until"),
}


@pytest.mark.parametrize("name", sorted(ODD_JOBS))
def test_job_matches_reference_on_odd_tables(spark, odd, name):
    sql, read = REFERENCE_SQL[name], ODD_JOBS[name]
    if read:
        sql = sql.replace(TIE_ORDER, ", ".join(f"{c} DESC NULLS LAST" for c in read))
    df = JOBS[name](spark, odd)
    assert_same(rows_of_spark(df), rows_of_sql(duck(odd), sql, df.columns))


def test_open_states_are_the_current_cases(spark, odd):
    columns = ["case_id", "injury", "injured_until", "days"]
    states = cases.build_case_history(spark, odd).where("valid_to is null").select(columns)
    assert_same(rows_of_spark(states), rows_of_spark(cases.apply_record_updates(spark, odd).select(columns)))


@pytest.fixture
def many_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    yield
    spark.conf.set(key, before)


def test_absences_do_not_depend_on_partitions(spark, medium, con, many_partitions):
    name = "unavailable_players_by_date"
    df = JOBS[name](spark, medium)
    assert_same(rows_of_spark(df), rows_of_sql(con, REFERENCE_SQL[name], df.columns))


def test_written_tables_stay_readable(spark, small):
    first = records.dedupe_injury_records(spark, small)
    n = first.count()
    cases.apply_record_updates(spark, small)
    assert len(first.collect()) == n

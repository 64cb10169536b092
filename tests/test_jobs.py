"""Every job runs on the small data folder with the documented columns and laws."""

import math

import pytest
from pyspark.sql import functions as F

from tablewise.plans import cases, drops, models, profiles, records
from tablewise.plans.records import cleaned_records

MODULES = (profiles, records, cases, drops, models)

# The documented output of each job: column names and SQL types, in order.
SCHEMAS = {
    "reinjury_rate_by_type": "injury_type_id bigint, injury_name string, n_at_risk bigint, n_followed bigint, "
                             "reinjury_rate double",
    "days_lost_by_league": "league string, season string, n_clubs bigint, n_cases bigint, n_with_days bigint, "
                           "days_lost double, days_lost_per_club double",
    "load_latency_by_source": "source_file string, n_rows bigint, n_dated bigint, median_delay_days double, "
                              "max_delay_days bigint, n_over_a_year bigint",
    "age_band_severity": "age_band string, risk_class string, n_cases bigint, share_of_band double",
    "apply_record_updates": "case_id bigint, player_id bigint, player_name string, club_id bigint, season string, player_age double, player_position string, injury string, injured_from string, injured_until string, days double, games_missed string, weight_kg double, height double, notes string, source_file string, loaded_at timestamp_ntz, empty double, updated_at timestamp_ntz",
    "approx_distinct_counts": "column_name string, estimated_distinct double",
    "approx_numeric_quantiles": "column_name string, p01 double, p25 double, p50 double, p75 double, p99 double",
    "approx_top_values": "column_name string, value string, estimated_count bigint",
    "browse": "case_id bigint, player_id bigint, player_name string, club_id bigint, season string, player_age double, player_position string, injury string, injured_from string, injured_until string, days double, games_missed string, weight_kg double, height double, notes string, source_file string, loaded_at timestamp_ntz, empty double",
    "canonical_injuries": "raw_injury string, injury_type_id bigint, injury_name string, n_rows bigint",
    "category_frequencies": "column_name string, value string, n_rows bigint, share double",
    "clean_injury_records": "case_id bigint, player_id bigint, player_name string, club_id bigint, season string, player_age double, player_position string, injury string, injured_from string, injured_until string, days double, games_missed string, weight_kg double, height double, notes string, source_file string, loaded_at timestamp_ntz, empty double",
    "coerce_missing": "column_name string, n_rows bigint, n_raw_null bigint, n_coerced bigint, n_numeric bigint",
    "column_types": "column_name string, data_type string, is_numeric boolean",
    "conflicting_case_versions": "case_id bigint, n_rows bigint, n_versions bigint, n_days_values bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz",
    "correlation_matrix": "column_a string, column_b string, n_pairs bigint, r double",
    "cross_validate_regressor": "fold int, n_rows bigint, rmse double",
    "csv_quarantine_report": "file_name string, line_no bigint, reason string, line string",
    "dedupe_injury_records": "case_id bigint, player_id bigint, player_name string, club_id bigint, season string, player_age double, player_position string, injury string, injured_from string, injured_until string, days double, games_missed string, weight_kg double, height double, notes string, source_file string, loaded_at timestamp_ntz, empty double, n_versions bigint",
    "detect_unit_columns": "column_name string, n_values bigint, n_matches bigint, match_share double, converted boolean",
    "distinct_counts": "column_name string, n_values bigint, n_distinct bigint",
    "duplicate_rows": "n_rows bigint, n_distinct bigint, n_duplicate bigint",
    "duration_mismatch": "case_id bigint, days double, span_days bigint, diff double",
    "eda_report": "column_name string, n_null bigint, null_share double, n_rows bigint, n_columns int, n_duplicate bigint",
    "enrich_injury_records": "case_id bigint, player_id bigint, club_id bigint, season string, player_age double, days double, birth_date date, nationality string, position string, club_name string, league string, injury_type_id bigint, body_part string, category string",
    "evaluate_classifier": "actual string, predicted string, n_rows bigint",
    "evaluate_regressor": "category string, n_rows bigint, rmse double, mae double, bias double",
    "extract_numeric": "column_name string, raw_value string, value double, n_rows bigint",
    "feature_drift": "feature string, n_train bigint, n_requests bigint, psi double",
    "feature_importance": "feature string, importance double",
    "fit_classifier": "case_id bigint, risk_category string, predicted_category string",
    "fit_regressor": "case_id bigint, days double, predicted_days double",
    "header_variants": "header string, n_files bigint, names_match boolean, order_match boolean, first_file string",
    "histograms": "column_name string, bin int, lower double, upper double, n bigint",
    "holdout_split": "case_id bigint, player_id bigint, bucket int, is_training boolean",
    "incidence_per_1000_hours": "club_id bigint, season string, n_cases bigint, minutes bigint, incidence double",
    "injury_burden_by_position": "position string, body_part string, n_cases bigint, n_with_days bigint, mean_days double, share_of_position double",
    "injury_burden_by_type": "injury_type_id bigint, injury_name string, body_part string, category string, n_cases bigint, n_with_days bigint, days_lost double, mean_days double, median_days double",
    "kpis": "position string, is_total boolean, n_rows bigint, n_days bigint, sum_days double, mean_days double, max_days double",
    "missing_matrix": "bucket int, column_name string, n_rows bigint, n_null bigint",
    "model_roundtrip": "case_id bigint, predicted_days double, risk_category string, reloaded_days double, reloaded_category string",
    "monthly_days_lost": "month date, n_cases bigint, n_with_days bigint, days_lost double, n_ongoing bigint",
    "near_duplicate_injuries": "player_id bigint, injury_type_id bigint, injured_from date, n_cases bigint, case_ids array<bigint>",
    "null_counts": "column_name string, n_null bigint, null_share double",
    "null_share_by_source": "source_file string, column_name string, n_rows bigint, n_null bigint, null_share double",
    "numeric_summary": "column_name string, n bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    "orphan_injury_records": "case_id bigint, reason string, player_id bigint, club_id bigint",
    "out_of_range_values": "case_id bigint, column_name string, value double, raw_value string",
    "player_injury_history": "case_id bigint, player_id bigint, injured_from date, case_number int, cumulative_days double, days_since_previous int",
    "preprocess_features": "feature string, kind string, level string, slot int, median double, center double, scale double",
    "preview": "case_id bigint, player_id bigint, player_name string, club_id bigint, season string, player_age double, player_position string, injury string, injured_from string, injured_until string, days double, games_missed string, weight_kg double, height double, notes string, source_file string, loaded_at timestamp_ntz, empty double",
    "quality_report": "column_name string, n_null bigint, null_share double, n_rows bigint, n_columns int, n_duplicate bigint",
    "refresh_dashboard_kpis": "level string, season string, club_id bigint, club_name string, n_cases bigint, n_with_days bigint, days_lost double, mean_days double, max_days double",
    "reinjury_within_days": "case_id bigint, player_id bigint, body_part string, previous_case_id bigint, gap_days int",
    "risk_category": "case_id bigint, days double, class_id int, risk_category string",
    "risk_index": "case_id bigint, category string, composite_risk_index double",
    "risk_probabilities": "case_id bigint, label string, probability double",
    "score_injury_records": "case_id bigint, predicted_days double, risk_category string, risk_probabilities map<string,double>, composite_risk_index double",
    "season_trend_by_type": "injury_type_id bigint, season string, n_cases bigint, prev_cases bigint, change bigint",
    "standardize_columns": "position int, original_name string, standard_name string",
    "stratified_sample": "case_id bigint, position string, days double",
    "table_shape": "n_rows bigint, n_columns int, is_empty boolean",
    "top_players_by_days_lost": "club_id bigint, rank int, player_id bigint, days_lost double, n_cases bigint",
    "train_risk_models": "model string, metric string, value double, n_rows bigint",
    "tune_classifier": "setting string, mean_accuracy double, chosen boolean",
    "unavailable_players_by_date": "club_id bigint, match_date date, n_unavailable bigint, n_cases bigint",
}


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def results(spark, small):
    return {"train_risk_models": models.train_risk_models(spark, small)}  # scoring needs stored models


def _run(spark, small, results, name):
    if name not in results:
        results[name] = _job(name)(spark, small)
    return results[name]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, small, results, name):
    df = _run(spark, small, results, name)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
    df.count()


def test_shares_add_up(spark, small, results):
    cats = _run(spark, small, results, "category_frequencies")
    for r in cats.groupBy("column_name").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    bands = _run(spark, small, results, "age_band_severity")
    for r in bands.groupBy("age_band").agg(F.sum("share_of_band").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    pos = _run(spark, small, results, "injury_burden_by_position")
    for r in pos.groupBy("position").agg(F.sum("share_of_position").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_counts_agree(spark, small, results):
    shape = _run(spark, small, results, "table_shape").first()
    assert shape.n_rows == cleaned_records(spark, small).count() and shape.n_columns == 18
    nulls = {r.column_name: r.n_null for r in _run(spark, small, results, "null_counts").collect()}
    dups = _run(spark, small, results, "duplicate_rows").first()
    for r in _run(spark, small, results, "quality_report").collect():
        assert r.n_null == nulls[r.column_name] and r.n_rows == shape.n_rows
        assert r.n_duplicate == dups.n_duplicate
    by_source = _run(spark, small, results, "null_share_by_source").groupBy("column_name").agg(
        F.sum("n_null").alias("n")).collect()
    assert {r.column_name: r.n for r in by_source} == nulls
    for r in _run(spark, small, results, "coerce_missing").collect():
        assert r.n_raw_null + r.n_coerced + r.n_numeric == r.n_rows == shape.n_rows


def test_kpi_total_row(spark, small, results):
    rows = _run(spark, small, results, "kpis").collect()
    total = [r for r in rows if r.is_total]
    assert len(total) == 1
    assert total[0].n_rows == sum(r.n_rows for r in rows if not r.is_total)
    assert total[0].n_days == sum(r.n_days for r in rows if not r.is_total)


def test_dashboard_levels(spark, small, results):
    rows = _run(spark, small, results, "refresh_dashboard_kpis").collect()
    total = [r for r in rows if r.level == "all"][0]
    assert total.n_cases == sum(r.n_cases for r in rows if r.level == "season")
    assert all(r.club_name is None for r in rows if r.level != "club")


def test_probabilities_and_confusion(spark, small, results):
    probs = _run(spark, small, results, "risk_probabilities")
    per_case = probs.groupBy("case_id").agg(F.sum("probability").alias("s"), F.count(F.lit(1)).alias("k"))
    assert per_case.where((F.abs(F.col("s") - 1) > 1e-9) | (F.col("k") != 4)).count() == 0
    confusion = _run(spark, small, results, "evaluate_classifier")
    assert confusion.count() == 16


def test_regressor_breakdown_adds_up(spark, small, results):
    rows = _run(spark, small, results, "evaluate_regressor").collect()
    fit = _run(spark, small, results, "fit_regressor")
    assert sum(r.n_rows for r in rows) == fit.count()


def test_tuning_chooses_one_best(spark, small, results):
    rows = _run(spark, small, results, "tune_classifier").collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) >= 3 and len(chosen) == 1
    assert chosen[0].mean_accuracy == max(r.mean_accuracy for r in rows)


def test_cross_validation_folds(spark, small, results):
    rows = _run(spark, small, results, "cross_validate_regressor").collect()
    assert sorted(r.fold for r in rows) == [0, 1, 2, 3, 4]
    assert all(r.rmse >= 0 for r in rows)


def test_approximate_quantiles_within_rank_error(spark, small, results):
    approx = {r.column_name: r for r in _run(spark, small, results, "approx_numeric_quantiles").collect()}
    cleaned = cleaned_records(spark, small)
    for column, r in approx.items():
        values = sorted(x for (x,) in cleaned.select(F.col(column).cast("double")).collect() if x is not None)
        n = len(values)
        for q, v in ((0.01, r.p01), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1
        assert r.p01 <= r.p25 <= r.p50 <= r.p75 <= r.p99


def test_top_values_find_the_hot_club(spark, small, results):
    rows = _run(spark, small, results, "approx_top_values").collect()
    assert ("club_id", "418") in {(r.column_name, r.value) for r in rows}


def test_stratified_sample_rate(spark, small, results):
    sample = _run(spark, small, results, "stratified_sample")
    strata = cases.current_cases(spark, small).groupBy(cases._position().alias("position")).count()
    kept = sample.groupBy("position").agg(F.count(F.lit(1)).alias("k"))
    for r in strata.join(kept, ["position"], "left").collect():
        k = r.k or 0
        assert abs(k - 0.1 * r["count"]) <= 4 * (0.09 * r["count"]) ** 0.5 + 1
    assert sorted(sample.collect()) == sorted(cases.stratified_sample(spark, small).collect())


def test_drift_is_non_negative(spark, small, results):
    assert all(r.psi >= 0 for r in _run(spark, small, results, "feature_drift").collect())


def test_roundtrip_is_exact(spark, small, results):
    df = _run(spark, small, results, "model_roundtrip")
    assert df.where((F.col("predicted_days") != F.col("reloaded_days"))
                    | (F.col("risk_category") != F.col("reloaded_category"))).count() == 0


def test_approx_distinct_within_five_percent(spark, small, results):
    exact = {r.column_name: r.n_distinct for r in _run(spark, small, results, "distinct_counts").collect()}
    for r in _run(spark, small, results, "approx_distinct_counts").collect():
        assert abs(r.estimated_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_feature_drift_matches_brute_force(spark, small, results):
    import math
    from tablewise.plans.models import _split, first_requests, request_features
    from tablewise.sources.tables import read_table
    train, _ = _split(spark, small)
    req = request_features(first_requests(read_table(spark, small, "score_requests")),
                           read_table(spark, small, "injury_types")).collect()
    tr = train.collect()
    got = {r.feature: r for r in _run(spark, small, results, "feature_drift").collect()}

    def psi(p_counts, q_counts):
        bins = set(p_counts) | set(q_counts)
        n_p, n_q = sum(p_counts.values()), sum(q_counts.values())
        total = 0.0
        for b in bins:
            p = max(p_counts.get(b, 0) / n_p, 0.0001)
            q = max(q_counts.get(b, 0) / n_q, 0.0001)
            total += (q - p) * math.log(q / p)
        return total, n_p, n_q

    for feature, t_col, r_col in (("player_age", "player_age", "_age"), ("weight", "weight_kg", "_weight"),
                                  ("height", "height", "_height")):
        xs = [r[t_col] for r in tr if r[t_col] is not None]
        lo, hi = min(xs), max(xs)

        def bin_of(x):
            return min(max(math.floor((x - lo) * 10 / (hi - lo)), 0), 9)
        p, q = {}, {}
        for x in xs:
            p[bin_of(x)] = p.get(bin_of(x), 0) + 1
        for r in req:
            if r[r_col] is not None:
                q[bin_of(r[r_col])] = q.get(bin_of(r[r_col]), 0) + 1
        value, n_p, n_q = psi(p, q)
        assert got[feature].psi == pytest.approx(value) and (got[feature].n_train, got[feature].n_requests) == (n_p, n_q)
    for feature in ("position", "injury_name"):
        p, q = {}, {}
        for r in tr:
            p[r[feature]] = p.get(r[feature], 0) + 1
        for r in req:
            q[r[feature]] = q.get(r[feature], 0) + 1
        value, n_p, n_q = psi(p, q)
        assert got[feature].psi == pytest.approx(value) and (got[feature].n_train, got[feature].n_requests) == (n_p, n_q)


def test_regressor_breakdown_recombines(spark, small, results):
    groups = _run(spark, small, results, "evaluate_regressor").collect()
    n = sum(r.n_rows for r in groups)
    mse = sum(r.n_rows * r.rmse ** 2 for r in groups) / n
    bias = sum(r.n_rows * r.bias for r in groups) / n
    fit = _run(spark, small, results, "fit_regressor")
    overall = fit.agg(F.avg((F.col("predicted_days") - F.col("days")) ** 2).alias("mse"),
                      F.avg(F.col("predicted_days") - F.col("days")).alias("bias"),
                      F.stddev_pop("days").alias("sd")).first()
    assert mse == pytest.approx(overall.mse) and bias == pytest.approx(overall.bias, abs=1e-9)
    assert math.sqrt(mse) <= 0.7 * overall.sd


def test_confusion_matrix_laws(spark, small, results):
    confusion = _run(spark, small, results, "evaluate_classifier").collect()
    fit = _run(spark, small, results, "fit_classifier").collect()
    actual = {}
    for r in fit:
        actual[r.risk_category] = actual.get(r.risk_category, 0) + 1
    by_actual = {}
    for r in confusion:
        by_actual[r.actual] = by_actual.get(r.actual, 0) + r.n_rows
    assert {k: v for k, v in by_actual.items() if v} == actual
    n = len(fit)
    diagonal = sum(r.n_rows for r in confusion if r.actual == r.predicted) / n
    assert diagonal >= max(actual.values()) / n + 0.05

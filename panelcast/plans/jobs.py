"""Jobs over a folder of contract tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``credit_contracts``, ``agencies`` and ``borrowers`` as
Parquet. Jobs that the forecasting process keeps (the feature table, the
current-contracts table) also write their table below the session's
checkpoint folder and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import digits_only
from panelcast.operators import (
    audit,
    baseline,
    design,
    drift,
    features,
    forecast,
    holdout,
    linear,
    panel,
    preprocess,
    profile,
    quality,
    quantiles,
    splits,
    tuning,
    vintages,
)
from panelcast.operators.features import FEATURE_COLUMNS
from panelcast.plans.modelling import (
    CALIBRATION_FACTOR,
    CATEGORICAL_COLUMNS,
    CODE_COLUMNS,
    MEASURE_COLUMNS,
    WARM_UP_END,
    WARM_UP_START,
    ForecastData,
    feature_panel,
)
from panelcast.plans.refresh import FeatureStore, load_cutoffs
from panelcast.sources.facts import CONTRACT_COLUMNS, CONTRACT_SCHEMA
from panelcast.sources.storage import materialize, output_table, scratch_path, write_table
from panelcast.streaming import feeds, snapshots

KEY = "issuer_category"


def _panel_columns(stat: str) -> list[str]:
    return [f"{stat}_{s}_{r}" for s in features.DEFAULT_SHIFTS for r in features.DEFAULT_WINDOWS]


# Panels and features ---------------------------------------------------------


def aggregate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed amount per issuer category and month, for the cells that occur."""
    return panel.aggregate_panel(ForecastData(spark, data_dir).facts, KEY)


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month start between the panel's first and last month."""
    return panel.month_calendar(panel.totals_with_all_keys(ForecastData(spark, data_dir).facts, KEY))


def panel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issuer category seen (with or without a period) times every calendar month."""
    totals = panel.totals_with_all_keys(ForecastData(spark, data_dir).facts, KEY)
    return panel.panel_grid(totals, totals, KEY)


def densify_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals spread over the full grid, gaps filled with zero."""
    return panel.dense_panel(ForecastData(spark, data_dir).facts, KEY, keys_from_all_rows=True)


def build_feature_panel(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The feature table per issuer category, written to ``path`` and read back."""
    table = feature_panel(ForecastData(spark, data_dir).facts, KEY)
    return write_table(table, path or output_table(spark, "feature_panel", data_dir))


def _feature_subset(spark: SparkSession, data_dir: str, wanted: list[str]) -> DataFrame:
    dense = panel.dense_panel(ForecastData(spark, data_dir).facts, KEY, keys_from_all_rows=True)
    return features.temporal_features(dense, KEY, "month", "total").select(KEY, "month", *wanted)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total of the same category one and twelve months earlier."""
    return _feature_subset(spark, data_dir, ["lag_1", "lag_12"])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means of lagged monthly totals."""
    return _feature_subset(spark, data_dir, _panel_columns("mean"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sample deviations of lagged monthly totals."""
    return _feature_subset(spark, data_dir, _panel_columns("volatility"))


def rolling_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean over lagged total plus 0.01."""
    return _feature_subset(spark, data_dir, _panel_columns("ratio"))


def rolling_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing deviation over trailing mean plus 0.01."""
    return _feature_subset(spark, data_dir, _panel_columns("variation"))


def rolling_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active months in the lagged frame, months before the series start inactive."""
    return _feature_subset(spark, data_dir, _panel_columns("frequency"))


def rolling_active_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active months in the lagged frame once the frame lies inside the series."""
    return _feature_subset(spark, data_dir, _panel_columns("active"))


def agency_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel keyed by booking agency."""
    return feature_panel(ForecastData(spark, data_dir).facts, "agency_code")


def borrower_activity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel per borrower (digits of the document) with lag, mean and activity counts."""
    facts = ForecastData(spark, data_dir).facts.withColumn("borrower", digits_only("borrower_doc"))
    dense = panel.dense_panel(facts, "borrower")
    w = Window.partitionBy("borrower").orderBy("month")
    cols = features.lag_columns("total", w, [1])
    cols += features.rolling_columns("total", w, 1, 3, stats=["mean"])
    cols += features.rolling_columns("total", w, 1, 12, stats=["frequency", "active"])
    return dense.select("borrower", "month", "total", *cols)


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract row with its category-month features."""
    return ForecastData(spark, data_dir).attached


def build_modelling_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Contract rows with features, minus the 2020 warm-up year, written and read back."""
    return write_table(ForecastData(spark, data_dir).modelling, path or output_table(spark, "modelling_table", data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month number and year of each contract row's period."""
    facts = ForecastData(spark, data_dir).facts
    return facts.select(
        "contract_id", "loaded_at", "period",
        F.month("period").alias("month_number"), F.year("period").alias("year"),
    )


# Feed quality -----------------------------------------------------------------


def latest_contract_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The most recently loaded version of every contract, written as the current-contracts table."""
    latest = quality.latest_versions(ForecastData(spark, data_dir).facts).select(*CONTRACT_COLUMNS)
    return write_table(latest, path or output_table(spark, "current_contracts", data_dir))


def duplicate_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated contract numbers and exact repeated rows."""
    return quality.duplicate_contract_rows(ForecastData(spark, data_dir).raw_facts)


def agency_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of missing, unknown and inconsistent organisation codes."""
    data = ForecastData(spark, data_dir)
    return quality.agency_code_audit(data.facts, data.agencies)


def unregistered_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract borrower documents that match no register entry by digits."""
    data = ForecastData(spark, data_dir)
    return quality.unregistered_borrowers(data.facts, data.borrowers)


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the removal of the 2020 warm-up year takes out."""
    return features.exclusion_counts(ForecastData(spark, data_dir).raw_facts, "period", WARM_UP_START, WARM_UP_END)


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per period month and months until loading."""
    return profile.load_delay_profile(ForecastData(spark, data_dir).facts)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three contract rows by contract number and load time, as stored."""
    return profile.preview(ForecastData(spark, data_dir).raw_facts, ["contract_id", "loaded_at"], 3)


# Profiles of the modelling table ---------------------------------------------------


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the contract rows with their features."""
    return profile.null_profile(ForecastData(spark, data_dir).attached)


def nulls_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows without a twelve-month lag per month."""
    return profile.nulls_by_period(ForecastData(spark, data_dir).attached, "period", "lag_12")


CORRELATION_COLUMNS = MEASURE_COLUMNS + FEATURE_COLUMNS


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower triangle of pairwise correlations of the measures and features."""
    return profile.correlation_matrix(ForecastData(spark, data_dir).modelling, CORRELATION_COLUMNS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each measure and feature with the amount."""
    return profile.target_correlation(ForecastData(spark, data_dir).modelling, "amount", CORRELATION_COLUMNS[1:])


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target and its lag and rolling-mean features ranked by correlation with it."""
    candidates = ["lag_1", "lag_12"] + _panel_columns("mean")
    return profile.top_correlated(ForecastData(spark, data_dir).modelling, "amount", candidates, 10)


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categories with the largest summed amount."""
    return profile.top_groups(ForecastData(spark, data_dir).modelling, KEY, "amount", 3)


def top_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, count and spread of the amounts of the three largest categories."""
    modelling = ForecastData(spark, data_dir).modelling
    top = profile.top_groups(modelling, KEY, "amount", 3)
    return profile.group_trend(profile.keep_top_groups(modelling, top, KEY), KEY, "period", "amount")


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of amounts per category."""
    return quantiles.exact_quantiles(ForecastData(spark, data_dir).facts, "amount", [0.5, 0.9], KEY)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of amounts per category."""
    return quantiles.approx_quantiles(ForecastData(spark, data_dir).facts, "amount", [0.5, 0.9], KEY)


# Splits --------------------------------------------------------------------------


def out_of_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and month range of the out-of-time and development splits."""
    return splits.split_summary(ForecastData(spark, data_dir).labelled)


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and role of every development row in the ordered 80/20 split."""
    return ForecastData(spark, data_dir).holdout.select("contract_id", "loaded_at", "position", "role")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and position range of the three expanding-window folds."""
    train = ForecastData(spark, data_dir).train
    bounds = splits.expanding_fold_bounds(train, 3)
    return splits.fold_summary(splits.assign_folds(train, bounds))


def split_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount of development, train and test rows."""
    return splits.split_target_means(ForecastData(spark, data_dir).holdout)


# Stand-in results and their audit ---------------------------------------------------------


def _holdout_results(data: ForecastData) -> DataFrame:
    return baseline.baseline_results(data.test, data.train, KEY)


def holdout_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the category-mean baseline prediction."""
    return _holdout_results(ForecastData(spark, data_dir))


def oot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time rows with the category-mean baseline fitted on training rows."""
    data = ForecastData(spark, data_dir)
    return baseline.baseline_results(data.oot, data.train, KEY)


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, absolute and percentage error of each holdout prediction."""
    res = holdout_results(spark, data_dir)
    return audit.row_errors(res).select(
        "contract_id", "loaded_at", "month", "actual", "predicted", "residual", "abs_error", "pct_error"
    )


def wmape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted absolute percentage error of the holdout predictions."""
    return audit.wmape(holdout_results(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline accuracy of the holdout predictions."""
    return audit.holdout_metrics(holdout_results(spark, data_dir))


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of each holdout row by its actual amount."""
    seg = audit.value_segments(holdout_results(spark, data_dir))
    return seg.select("contract_id", "loaded_at", "actual", "predicted", "segment")


def approx_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with sketch-based quantiles."""
    seg = audit.value_segments(holdout_results(spark, data_dir), approximate=True)
    return seg.select("contract_id", "loaded_at", "actual", "predicted", "segment")


def error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per band of actual value."""
    return audit.error_by_band(holdout_results(spark, data_dir))


def band_mean_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the band MAPEs."""
    return audit.band_mean_mape(error_by_band(spark, data_dir))


def monthly_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums of actual and predicted amounts and their gap."""
    return audit.monthly_closing(holdout_results(spark, data_dir))


def closing_wmape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted error of the monthly totals."""
    return audit.closing_wmape(monthly_closing(spark, data_dir))


def last_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest months of the monthly closing view."""
    return audit.last_periods(monthly_closing(spark, data_dir), "month", 5)


def calibrated_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and calibrated totals per out-of-time month."""
    return audit.calibrated_monthly(oot_results(spark, data_dir), CALIBRATION_FACTOR)


def agreement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 actual against predicted, with the identity line's bounds."""
    return audit.agreement_points(holdout_results(spark, data_dir))


def last_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last hundred holdout predictions in split order."""
    data = ForecastData(spark, data_dir)
    scored = baseline.predict_category_means(data.test.where(F.col("amount").isNotNull()), data.train, KEY)
    res = scored.select("position", F.col("amount").alias("actual"), "predicted")
    return audit.last_predictions(res)


def split_at_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows below and above 100,000."""
    res = audit.split_at_value(holdout_results(spark, data_dir))
    return res.select("contract_id", "loaded_at", "actual", "predicted", "side")


def oot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time accuracy before and after the 0.79 factor."""
    return audit.oot_metrics(oot_results(spark, data_dir), CALIBRATION_FACTOR)


def fit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multiplier minimising the holdout WMAPE."""
    return audit.fit_calibration(holdout_results(spark, data_dir))


def expanding_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest of the category-mean baseline over the last six months."""
    return baseline.expanding_window_backtest(ForecastData(spark, data_dir).modelling, KEY)



# Fitted preprocessing and linear models --------------------------------------------


RIDGE_FEATURES = ["lag_1", "mean_1_3"]


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians of the 40 numeric features over the training rows."""
    return preprocess.fit_medians(ForecastData(spark, data_dir).train, FEATURE_COLUMNS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population scale of the imputed features and the date parts over the training rows."""
    state = preprocess.fit_scaling(ForecastData(spark, data_dir).train, FEATURE_COLUMNS, design.date_part_columns())
    return preprocess.scaling_table(state, spark)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the categorical columns' training values."""
    return preprocess.fit_ordinal(ForecastData(spark, data_dir).train, CATEGORICAL_COLUMNS)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken target means of the organisation codes over the training rows."""
    table, _ = preprocess.fit_target_encoding(ForecastData(spark, data_dir).train, CODE_COLUMNS)
    return table


def target_encode_cross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold encodings of each training row's codes (five folds by contract number)."""
    enc = preprocess.cross_fit_target_encoding(ForecastData(spark, data_dir).train, CODE_COLUMNS)
    return enc.select("contract_id", "loaded_at", "fold", *[f"{c}_te" for c in CODE_COLUMNS])


def _design_state(data: ForecastData) -> design.DesignState:
    return design.fit_design(data.train, FEATURE_COLUMNS, CATEGORICAL_COLUMNS, CODE_COLUMNS)


def _design_rows(data: ForecastData, state: design.DesignState, role: str, keep: list[str]) -> DataFrame:
    """The rows of one ``role`` with their design as ``features``; panel features are scaled once per category and month."""
    scaled = materialize(design.scale_numeric(data.features, state, "scaled", [KEY, "month"]))
    rows = features.attach_features(data.ordered.where(F.col("role") == role), scaled, KEY)
    return design.apply_design_to_scaled(rows, state, "scaled", "features", keep)


def preprocess_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's numeric feature vector from transforms fitted on the training rows."""
    data = ForecastData(spark, data_dir)
    state = _design_state(data)
    return _design_rows(data, state, "test", ["contract_id", "loaded_at"])


def _ridge_inputs(data: ForecastData) -> tuple[preprocess.ScalingState, DataFrame, DataFrame]:
    state = preprocess.fit_scaling(data.train, RIDGE_FEATURES)
    cols = [state.scaled(c).alias(c) for c in RIDGE_FEATURES]
    keep = ["contract_id", "loaded_at", "amount"]
    return state, data.train.select(*keep, *cols), data.test.select(*keep, *cols)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1) of the amount on the scaled lag_1 and mean_1_3."""
    _, train, _ = _ridge_inputs(ForecastData(spark, data_dir))
    coefs = linear.fit_ridge(train, RIDGE_FEATURES, "amount", 1.0)
    return linear.coefficient_table(spark, coefs)


def log_target_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-feature ridge on log(1 + amount), predictions mapped back to amounts."""
    _, train, test = _ridge_inputs(ForecastData(spark, data_dir))
    logged = train.where(F.col("amount") >= 0).withColumn("_log_amount", F.log1p("amount"))
    coefs = linear.fit_ridge(logged, RIDGE_FEATURES, "_log_amount", 1.0)
    scored = test.where(F.col("amount").isNotNull())
    return scored.select(
        "contract_id", "loaded_at", F.col("amount").alias("actual"),
        F.expm1(linear.ridge_prediction(coefs, RIDGE_FEATURES)).alias("predicted"),
    )


def grid_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of ridge penalties 0.1, 1 and 10 on three expanding folds."""
    train = ForecastData(spark, data_dir).train
    return tuning.grid_search_ridge(train, RIDGE_FEATURES, "amount", (0.1, 1.0, 10.0), 3)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge penalty with the lowest mean fold error."""
    return tuning.best_candidate(grid_search_ridge(spark, data_dir))


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the chosen ridge model on the test rows, flagged above 0.98."""
    data = ForecastData(spark, data_dir)
    scores = tuning.grid_search_ridge(data.train, RIDGE_FEATURES, "amount", (0.1, 1.0, 10.0), 3)
    alpha = tuning.best_candidate(scores).first()["alpha"]
    _, train, test = _ridge_inputs(data)
    coefs = linear.fit_ridge(train, RIDGE_FEATURES, "amount", float(alpha))
    results = test.where(F.col("amount").isNotNull()).select(
        F.col("amount").alias("actual"), linear.ridge_prediction(coefs, RIDGE_FEATURES).alias("predicted")
    )
    return tuning.r2_alarm(results, 0.98)


# Forecasts, knowledge over time and drift ----------------------------------------------


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected total of every category for past months and for the month after the last."""
    sparse = materialize(panel.aggregate_panel(ForecastData(spark, data_dir).facts, KEY))
    return forecast.forecast_totals(forecast.features_with_next_month(sparse, KEY), KEY, "2021-01-01")


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel from what had been loaded when each month began."""
    return vintages.features_as_known(ForecastData(spark, data_dir).facts, KEY)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model's inputs and target differ between the training rows and the out-of-time months."""
    data = ForecastData(spark, data_dir)
    found = drift.column_drift(data.train, data.oot, ["amount", *FEATURE_COLUMNS], CATEGORICAL_COLUMNS + CODE_COLUMNS)
    return found.select("column_name", F.col("first_nulls").alias("train_nulls"), F.col("second_nulls").alias("oot_nulls"), "distance")


def feature_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature panels per issuer category, purpose and crop in one table, from one scan."""
    panels = panel.separate_panels(ForecastData(spark, data_dir).facts, [KEY, "purpose", "crop"])
    return features.temporal_features(panels, ["key_name", "key_value"])


def consolidate_contracts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Current contracts in one spelling; usable and quarantined rows are written as two tables."""
    root = folder or output_table(spark, "consolidated", data_dir)
    rows = materialize(quality.consolidate(quality.latest_versions(ForecastData(spark, data_dir).facts)))
    usable = write_table(rows.filter("reason is null"), f"{root}/contracts")
    return usable.union(write_table(rows.filter("reason is not null"), f"{root}/quarantine"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten design columns with the largest effect in a ridge model of the amount over the whole design."""
    data = ForecastData(spark, data_dir)
    state = _design_state(data)
    rows = _design_rows(data, state, "train", ["amount"])
    return linear.fit_wide_ridge(rows, "features", state.names, "amount").orderBy(F.desc(F.abs("effect")), "term").limit(10)


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accuracy report of the whole-design ridge model on the test rows, in one table."""
    data = ForecastData(spark, data_dir)
    state = _design_state(data)
    train = _design_rows(data, state, "train", ["amount"])
    test = _design_rows(data, state, "test", ["amount", "period"])
    model = linear.fit_wide_ridge(train, "features", state.names, "amount")
    scored = linear.predict_wide(test, train, "features", state.names, "amount", model)
    results = materialize(scored.select(F.col("period").alias("month"), F.col("amount").alias("actual"), "predicted"))
    return holdout.holdout_audit(results, model)


# Incremental and streaming jobs ----------------------------------------------------------


def refresh_feature_panel(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Feature table kept up to date run by run, one run per load year, until the whole feed is applied.

    Without ``store`` the runs start from a fresh, empty store.
    """
    facts = ForecastData(spark, data_dir).facts
    fs = FeatureStore(spark, store or scratch_path(spark, "feature_store"), KEY)
    last = fs.last_run()
    for cut in load_cutoffs(facts):
        if last is None or cut > last["loaded_through"]:
            last = fs.refresh(facts, cut)
    return fs.features().select(KEY, "month", "total", *FEATURE_COLUMNS)


def stream_panel_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running monthly totals and row counts per category over the streamed feed."""
    root = folder or scratch_path(spark, "stream_panel_totals")
    query = feeds.start_panel_totals(feeds.read_contract_stream(spark, data_dir), f"{root}/totals", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/totals").select(KEY, "month", "total", "rows")


def stream_latest_versions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The current-contracts table kept by streaming upserts of the feed."""
    root = folder or scratch_path(spark, "stream_latest_versions")
    query = feeds.start_latest_versions(feeds.read_contract_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return snapshots.read_snapshot(spark, f"{root}/table", CONTRACT_SCHEMA).select(*CONTRACT_COLUMNS)

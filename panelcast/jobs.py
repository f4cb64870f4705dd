"""Registry of the batch and streaming jobs exposed by the CLI, keyed by name."""

from panelcast.plans import (
    anomalies,
    aqi_files,
    calibration,
    correlations,
    county_panel,
    end_to_end,
    episodes,
    exposure,
    features,
    forecast_reports,
    forecasts,
    in_force,
    incremental,
    linear_models,
    promotion,
    quality,
    readings,
    reconciliation,
    runs,
    scenario_reports,
    sites,
    state_panel,
    trainers,
    unhealthy_days,
    what_if,
)
from panelcast.streaming.corrections import follow_reading_corrections
from panelcast.streaming.episodes import follow_pollution_episodes
from panelcast.streaming.forecasts import follow_county_forecasts
from panelcast.streaming.rolling_means import follow_rolling_means
from panelcast.streaming.silences import follow_site_silences
from panelcast.streaming.sites import follow_last_known_values, follow_latest_windows
from panelcast.streaming.state_means import follow_aqi_files, follow_pollution_means

_BATCH_JOB_FUNCTIONS = (
    aqi_files.aqi_file_gate,
    aqi_files.aqi_file_rows,
    state_panel.state_year_panel,
    state_panel.aqi_state_year,
    state_panel.cardio_state_year,
    state_panel.resp_code_year,
    state_panel.pollution_state_year,
    county_panel.county_name_lookup,
    county_panel.aligned_panel_export,
    county_panel.county_year_observed,
    county_panel.county_year_panel,
    sites.site_month_panel,
    sites.site_month_calendar,
    sites.site_summary,
    sites.site_lag_features,
    sites.site_sequence_windows,
    sites.site_latest_windows,
    sites.sample_split_exact,
    sites.approx_median_impute,
    readings.reading_gap_fill,
    readings.measure_stats,
    readings.constant_feature_screen,
    readings.impute_median,
    readings.impute_state_mean,
    readings.standardize_readings,
    readings.minmax_readings,
    readings.approx_measure_quantiles,
    readings.approx_site_coverage,
    quality.mortality_quarantine,
    quality.cleaning_audit,
    quality.unmatched_state_names,
    quality.source_coverage,
    quality.county_series_check,
    quality.copied_value_audit,
    anomalies.regional_anomalies,
    calibration.aqi_calibration,
    reconciliation.delivery_reconciliation,
    episodes.episode_overlaps,
    unhealthy_days.unhealthy_days_rollup,
    exposure.exposure_effects,
    incremental.county_aqi_upsert,
    incremental.site_day_upsert,
    incremental.state_panel_refresh,
    incremental.forecast_publish,
    features.county_training_samples,
    features.training_feature_stats,
    features.apply_saved_scaling,
    features.time_split_scaling,
    features.sample_split_stable,
    features.state_model_table,
    forecasts.state_forecast,
    forecasts.model_metrics_report,
    forecasts.county_forecast,
    forecasts.forecast_gap_report,
    forecasts.county_backtest,
    forecasts.county_forecast_intervals,
    forecasts.model_input_drift,
    what_if.pollutant_what_if,
    what_if.county_what_if,
    what_if.what_if_sweep,
    linear_models.county_ridge_forecaster,
    linear_models.saved_model_forecast,
    linear_models.further_measures_forecast,
    linear_models.pollutant_ablation,
    linear_models.trained_model_what_if,
    linear_models.ridge_penalty_search,
    linear_models.rolling_origin_backtest,
    linear_models.absolute_error_fit,
    trainers.train_resp_forecaster,
    trainers.train_cardio_forecaster,
    trainers.early_stopping_history,
    trainers.county_nonlinear_forecaster,
    trainers.site_ozone_forecaster,
    trainers.recurrent_forecaster,
    promotion.forecaster_promotion,
    promotion.promoted_forecast,
    promotion.candidate_what_if,
    correlations.pollutant_outcome_correlation,
    correlations.county_correlation_matrix,
    correlations.reading_correlation_by_state,
    correlations.lagged_exposure_correlation,
    correlations.state_correlation_matrix,
    forecast_reports.forecast_grids,
    forecast_reports.forecast_map_table,
    forecast_reports.archive_accuracy,
    in_force.forecast_in_force,
    scenario_reports.what_if_report,
    scenario_reports.family_effect_views,
    scenario_reports.family_effect_ranking,
    runs.forecast_run_reports,
    end_to_end.raw_to_forecast_run,
)
_STREAMING_JOB_FUNCTIONS = (
    follow_aqi_files,
    follow_pollution_means,
    follow_last_known_values,
    follow_latest_windows,
    follow_county_forecasts,
    follow_rolling_means,
    follow_pollution_episodes,
    follow_site_silences,
    follow_reading_corrections,
)

BATCH_JOBS = {job.__name__: job for job in _BATCH_JOB_FUNCTIONS}
STREAMING_JOBS = {
    job.__name__.removeprefix("follow_"): job for job in _STREAMING_JOB_FUNCTIONS
}

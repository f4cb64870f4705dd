"""Domain constants for the air-quality and mortality data: measures, targets, labels and panel specs."""

from panelcast.spec import PanelSpec

GASES = ("o3", "co", "so2", "no2")
GAS_MEASURES = {
    gas: (f"{gas}_mean", f"{gas}_1st_max_value", f"{gas}_1st_max_hour", f"{gas}_aqi")
    for gas in GASES
}
GAS_MEANS = tuple(f"{gas}_mean" for gas in GASES)
READING_MEASURES = tuple(measure for gas in GASES for measure in GAS_MEASURES[gas])
READING_ID_COLUMNS = ("row_no", "site_id")

# Maps each column of the yearly county table to the panel column that holds its mean.
AQI_PANEL_NAMES = {
    "median_aqi": "aqi_median",
    "days_with_aqi": "aqi_days",
    "pm25": "pm25",
    "ozone": "o3",
    "co": "co",
    "no2": "no2",
}
AQI_MEASURES = tuple(AQI_PANEL_NAMES.values())
AQI_REQUIRED = AQI_MEASURES[:2]
AQI_OPTIONAL = AQI_MEASURES[2:]

TARGETS = ("resp_rate", "cardio_rate")
FORECAST_COLUMNS = {target: f"pred_{target}" for target in TARGETS}
PANEL_MEASURES = (*AQI_MEASURES, *READING_MEASURES, "cardio_rate", "resp_rate")

UNKNOWN_STATE_FIPS = "00"

# Display names of the targets.
OUTCOME_LABELS = {
    "resp_rate": "Respiratory Mortality",
    "cardio_rate": "Cardiovascular Mortality",
}

# Maps a feature-name substring to its pollutant family; the first match wins.
POLLUTANT_FAMILIES = {
    "o3": "O₃ (Ozone)",
    "no2": "NO₂ (Nitrogen Dioxide)",
    "so2": "SO₂ (Sulfur Dioxide)",
    "co": "CO (Carbon Monoxide)",
}

STATE_YEAR_SPEC = PanelSpec(("state_fips",), "year", attrs=("state_abbr", "state"))
COUNTY_YEAR_SPEC = PanelSpec(("county_fips",), "year", attrs=("state_fips",))
SITE_MONTH_SPEC = PanelSpec(("site_id",), "month_start", unit="month")

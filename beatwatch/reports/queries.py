"""Reports exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch import datasets
from beatwatch.reports import cities, panels, rankings, severity, summaries, trends


def crime_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per offence type, sorted by count descending."""
    return summaries.CRIME_BY_TYPE.of(datasets.cleaned(spark, data_dir))


def crime_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour of day."""
    return summaries.CRIME_BY_HOUR.of(datasets.cleaned(spark, data_dir))


def crime_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, mean severity and arrest rate per district, sorted by volume descending."""
    return summaries.CRIME_BY_DISTRICT.of(datasets.cleaned(spark, data_dir))


def crime_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per time-of-day bucket, sorted by count descending."""
    return summaries.CRIME_BY_TIME_BUCKET.of(datasets.cleaned(spark, data_dir))


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per community area, with its volume and mean severity."""
    return summaries.CRIME_HOTSPOTS.of(datasets.cleaned(spark, data_dir))


def risk_summary_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk summary per district, sorted by mean risk score descending."""
    return summaries.RISK_BY_DISTRICT.of(datasets.incidents(spark, data_dir))


def risk_summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk score per hour of day."""
    return summaries.RISK_BY_HOUR.of(datasets.incidents(spark, data_dir))


def risk_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk score per offence type, sorted by incident count descending."""
    return summaries.RISK_BY_TYPE.of(datasets.incidents(spark, data_dir))


def dashboard_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district panel: mean risk and high-severity, arrest and domestic rates."""
    return summaries.DASHBOARD_DISTRICTS.of(datasets.incidents(spark, data_dir))


def dashboard_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time panel: mean risk and high-severity rate by hour."""
    return summaries.DASHBOARD_HOURS.of(datasets.incidents(spark, data_dir))


def dashboard_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offence panel: mean risk and high-severity rate by type."""
    return summaries.DASHBOARD_TYPES.of(datasets.incidents(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPIs shown at the top of the dashboard."""
    return panels.executive_kpis(datasets.incidents(spark, data_dir))


def risk_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each district's mean risk into severity, night, and district and area frequency."""
    return panels.risk_breakdown(datasets.incidents(spark, data_dir))


def dashboard_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of dashboard slicers."""
    return panels.slicer_totals(datasets.incidents(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and severity for each hour of the week."""
    return panels.weekday_hour_heatmap(datasets.incidents(spark, data_dir))


def area_rates_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community area's name and incident rate per 1,000 residents."""
    areas = datasets.table(spark, data_dir, "community_areas")
    return panels.area_rates(datasets.incidents(spark, data_dir), areas)


def adjusted_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's arrest rate with the rate expected from its offence mix."""
    return panels.adjusted_arrest_rates(datasets.incidents(spark, data_dir))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk score quantiles per offence type, for alert thresholds and colour scales."""
    return panels.risk_quantiles(datasets.incidents(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours by incident count, city-wide and per district."""
    return rankings.peak_hours(datasets.cleaned(spark, data_dir))


def top_risk_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five districts by mean risk score."""
    return rankings.top_risk_districts(datasets.incidents(spark, data_dir))


def persistent_risk_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how consistently each district ranks in the monthly top five by risk."""
    return rankings.persistent_risk_districts(datasets.incidents(spark, data_dir))


def top_types_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top three offence types, compared with their city-wide share."""
    return rankings.top_types_per_area(datasets.cleaned(spark, data_dir))


def riskiest_incidents_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk incidents per district for the drill-down view."""
    return rankings.riskiest_incidents(datasets.features(spark, data_dir))


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's monthly trend, with month-over-month and year-over-year changes."""
    return trends.monthly_risk_trend(datasets.incidents(spark, data_dir))


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per district, flagging spikes above the trailing four-week baseline."""
    return trends.daily_count_anomalies(datasets.cleaned(spark, data_dir))


def point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incident using only the data available when it occurred."""
    return trends.point_in_time_risk(datasets.incidents(spark, data_dir))


def severity_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of severity with hour, weekday, month, district and area."""
    return severity.severity_association(datasets.incidents(spark, data_dir))


def severity_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's severity metrics under the alternative tier schemes."""
    schemes = datasets.table(spark, data_dir, "severity_schemes")
    return severity.compare_severity_schemes(datasets.cleaned(spark, data_dir), schemes)


def multi_city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, severity and risk across four cities under the same rules."""
    return cities.compare_cities(datasets.cities(spark, data_dir))

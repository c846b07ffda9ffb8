"""One function per named job, taking a session and a folder of input tables.

Each function reads the tables it needs from ``tables_dir`` (``<name>.parquet``
datasets), runs the job with its default parameters and returns the result as a
DataFrame. Jobs that publish files write below the session's shared checkpoint
folder, in a fresh folder per run.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.latest import partitions_in_memory
from tarmac.plans import analytics
from tarmac.plans import current as current_plan
from tarmac.plans import airport_history, dashboard, deliveries, estimates, imputation, ingest, models, networks
from tarmac.plans import peers, periods, publishing, quality, reports, revisions
from tarmac.plans import star as star_plan
from tarmac.plans import star_refresh
from tarmac.session import new_run_dir, shared_dir
from tarmac.schemas import RAW_COLUMNS
from tarmac.sources import tables
from tarmac.sources.publish import write_table


def current_rows(spark: SparkSession, tables_dir: str, lead: int = 2) -> DataFrame:
    """The current reports. ``lead=0`` suits jobs that read most measures and ``lead=2`` those that read only the first two."""
    delivered = tables.delay_reports(spark, tables_dir)
    partitions = None if lead else partitions_in_memory(delivered)
    return current_plan.current_reports(delivered, tables.report_extracts(spark, tables_dir), lead, partitions)


def kept_tables(spark: SparkSession, job: str):
    """A function that writes a DataFrame as a table of this run and reads it back."""
    root, numbers = new_run_dir(spark, job), count(1)
    return lambda df: write_table(df, f"{root}/{next(numbers)}")


def star(
    spark: SparkSession, tables_dir: str, match: str = star_plan.MATCH_ATTRIBUTES, numbered: bool = True
) -> star_plan.Star:
    return star_plan.build_star(
        current_rows(spark, tables_dir, lead=0), match=match, materialize=kept_tables(spark, "star_parts"), numbered=numbered
    )


# Current rows and the star.


def current_reports_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all extracts into a stored current table and return the table."""
    return current_plan.upsert_extracts(
        tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir), new_run_dir(spark, "current")
    )


def stage_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staged and quarantined rows to separate tables; return the staged ones."""
    out = new_run_dir(spark, "staged")
    staged = star_plan.stage_raw(write_table(current_rows(spark, tables_dir, lead=0), f"{out}/current"))
    write_table(staged.quarantine, f"{out}/quarantine")
    return write_table(staged.rows, f"{out}/staged")


def staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_plan.stage_raw(current_rows(spark, tables_dir)).rows


def carrier_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_plan.carrier_dimension(staged_rows(spark, tables_dir))


def airport_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_plan.airport_dimension(staged_rows(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = kept_tables(spark, "staged_rows")(staged_rows(spark, tables_dir).select(*star_plan.MATCHED_COLUMNS))
    return star_plan.date_dimension(star_plan.matched_rows(staged, star_plan.airport_dimension(staged)))


def flights_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).flights


def flights_fact_code_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir, match=star_plan.MATCH_CODE).flights


def lost_airport_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = kept_tables(spark, "staged_rows")(staged_rows(spark, tables_dir).select(*star_plan.MATCHED_COLUMNS))
    return star_plan.lost_airport_rows(staged, star_plan.airport_dimension(staged))


# Reports over the star.


def busiest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_airports(star(spark, tables_dir, numbered=False))


def busiest_airports_each_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_airports_each_year(star(spark, tables_dir, numbered=False))


def busiest_airports_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_airports_by_code(star(spark, tables_dir, numbered=False))


def dominant_delay_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dominant_delay_cause(star(spark, tables_dir, numbered=False))


def airport_delay_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_delay_yoy(star(spark, tables_dir, numbered=False))


def shared_name_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_name_airports(airport_dimension(spark, tables_dir))


# Reports over current rows.


def carrier_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_on_time_rate(current_rows(spark, tables_dir))


def airport_on_time_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_on_time_ranking(current_rows(spark, tables_dir))


def carrier_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_monthly_performance(current_rows(spark, tables_dir, lead=0))


def delay_minutes_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_minutes_per_flight(current_rows(spark, tables_dir, lead=0))


def cause_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cause_share_by_year(current_rows(spark, tables_dir))


def cause_share_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cause_share_by_airport(current_rows(spark, tables_dir))


def dominant_cause_by_airport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dominant_cause_by_airport_year(current_rows(spark, tables_dir))


def airport_delay_yoy_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_delay_yoy_all(current_rows(spark, tables_dir))


def carrier_delay_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_delay_yoy(current_rows(spark, tables_dir))


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_seasonality(current_rows(spark, tables_dir))


def rolling_12_month_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_12_month_delay_rate(current_rows(spark, tables_dir))


def carrier_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_market_share(current_rows(spark, tables_dir))


def airport_carrier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_carrier_count(current_rows(spark, tables_dir))


def delay_rollup_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_rollup_carrier_year(current_rows(spark, tables_dir))


def monthly_national_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_national_series(current_rows(spark, tables_dir))


def ytd_delay_vs_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ytd_delay_vs_prior_year(current_rows(spark, tables_dir))


def hub_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hub_concentration(current_rows(spark, tables_dir))


def busiest_airport_each_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.busiest_airport_each_month(current_rows(spark, tables_dir))


def delay_cause_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_cause_trend(current_rows(spark, tables_dir))


def carrier_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_rank_changes(current_rows(spark, tables_dir))


def service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.service_gaps(current_rows(spark, tables_dir))


def carrier_entry_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_entry_exit(current_rows(spark, tables_dir))


def delay_anomaly_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_anomaly_months(current_rows(spark, tables_dir))


def largest_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.largest_delay_reports(current_rows(spark, tables_dir))


def month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.month_completeness(current_rows(spark, tables_dir))


def state_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.state_delay_summary(staged_rows(spark, tables_dir))


# Checks of names, labels, reference lists, measures and extracts.


def carrier_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.carrier_name_history(current_rows(spark, tables_dir))


def airport_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.airport_label_history(current_rows(spark, tables_dir))


def airport_rename_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.airport_rename_events(current_rows(spark, tables_dir))


def carrier_lookup_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.carrier_lookup_reconcile(current_rows(spark, tables_dir), tables.carrier_lookup(spark, tables_dir))


def airport_lookup_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.airport_lookup_reconcile(current_rows(spark, tables_dir), tables.airport_lookup(spark, tables_dir))


def delay_sum_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delay_sum_mismatch(current_rows(spark, tables_dir))


def cause_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cause_count_mismatch(current_rows(spark, tables_dir))


def measure_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.measure_range_violations(current_rows(spark, tables_dir, lead=0))


def extract_publication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.extract_publication_lag(
        tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir)
    )


def extract_row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.extract_row_count_check(
        tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir)
    )


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_restatements(
        tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir)
    )


def late_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_report_rows(tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir))


def duplicate_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_report_rows(tables.delay_reports(spark, tables_dir))


def raw_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_table_shape(tables.delay_reports(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.preview_rows(tables.delay_reports(spark, tables_dir))


def sorted_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sorted_reports(tables.delay_reports(spark, tables_dir))


def raw_quality_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined raw rows apart; return the quarantine."""
    _, quarantined = quality.raw_quality_quarantine(
        tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir), new_run_dir(spark, "raw_quality")
    )
    return quarantined


# Publishing, export and warehouse load.


def _publish(spark: SparkSession, tables_dir: str) -> str:
    """Publish a fresh star build below the shared folder and return its root."""
    root = new_run_dir(spark, "star")
    publishing.publish_star(current_rows(spark, tables_dir, lead=0), root)
    return root


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star under one root, where the new build replaces the one before."""
    root = f"{shared_dir(spark)}/tarmac/published_star"
    reports = tables.delay_reports(spark, tables_dir)
    publishing.require_columns(reports, RAW_COLUMNS)
    _, counts = publishing.publish_star(current_rows(spark, tables_dir, lead=0), root)
    return counts


def export_staging_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _publish(spark, tables_dir)
    return publishing.export_staging_csv(publishing.read_star(spark, root), f"{root}/staging_csv")


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _publish(spark, tables_dir)
    publishing.export_staging_csv(publishing.read_star(spark, root), f"{root}/staging_csv")
    csv_dir = publishing.latest_export(spark, f"{root}/staging_csv")
    run = root.rsplit("/", 1)[-1]
    database = "warehouse_" + "".join(ch if ch.isalnum() else "_" for ch in run)
    return publishing.load_warehouse(spark, csv_dir, database, f"{root}/warehouse", run)


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    star_tables = publishing.read_star(spark, _publish(spark, tables_dir))
    return publishing.constraint_audit(star_tables.carrier, star_tables.airport)


def extract_ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every extract into a fresh raw history table and report each extract's landing."""
    root = new_run_dir(spark, "raw_history")
    extracts = tables.report_extracts(spark, tables_dir)
    ingest.ingest_extracts(tables.delay_reports(spark, tables_dir), extracts, root)
    return ingest.ingest_report(extracts, root)


def carrier_airport_components(
    spark: SparkSession, tables_dir: str, year_from: int | None = None, year_to: int | None = None
) -> DataFrame:
    """Airports grouped into networks connected through shared carriers."""
    return networks.carrier_airport_components(
        current_rows(spark, tables_dir), kept_tables(spark, "carrier_networks"), year_from, year_to
    )


# Stored tables that follow deliveries, and tables on top of the star.


def faulty_extract_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver all extracts into a stored current table, take miscounted ones back out, and list what changed."""
    reports_, extracts = tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir)
    root = new_run_dir(spark, "deliveries")
    deliveries.deliver_extracts(reports_, extracts, root)
    return deliveries.withdraw_extracts(spark, deliveries.miscounted_extracts(reports_, extracts), root)


def incremental_star_refresh(spark: SparkSession, tables_dir: str, last: int = 3) -> DataFrame:
    """Refresh a star as the ``last`` extracts arrive one by one after all others; one row per refresh.

    ``months`` counts the data months whose facts were rewritten. The other counts are those of the star and of
    the members that it met for the first time.
    """
    reports_, extracts = tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir)
    run = new_run_dir(spark, "star_refresh")
    newest = [r.extract_id for r in extracts.orderBy(F.desc("published_at"), F.desc("extract_id")).limit(last).collect()][::-1]
    done = []
    for arrived in [~F.col("extract_id").isin(newest), *(F.col("extract_id") == e for e in newest)]:
        deliveries.deliver_extracts(reports_, extracts.where(arrived), f"{run}/reports")
        refresh = star_refresh.refresh_star(spark, f"{run}/reports", f"{run}/star")
        star_now = star_refresh.read_refreshed_star(spark, f"{run}/star")
        extract = newest[len(done) - 1] if done else None
        done.append((len(done) + 1, extract, len(refresh.periods), refresh.new_carriers, refresh.new_airports,
                     *(getattr(star_now, t).count() for t in publishing.STAR_TABLES)))
    counts = ", ".join(f"{t}_rows BIGINT" for t in publishing.STAR_TABLES)
    return spark.createDataFrame(done, f"refresh INT, extract_id BIGINT, months INT, new_carriers INT, new_airports INT, {counts}")


def monthly_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.monthly_total_revisions(tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir))


def missing_measure_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current reports with missing measures filled; return the estimates."""
    keep = kept_tables(spark, "filled_reports")
    rows = keep(current_rows(spark, tables_dir, lead=0))
    found = keep(imputation.missing_measure_estimates(rows))
    keep(imputation.fill_missing_measures(rows, found))
    return found


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard table, which replaces the earlier one, and return it."""
    metrics = dashboard.dashboard_metrics(star(spark, tables_dir, numbered=False))
    return dashboard.publish_dashboard(metrics, f"{shared_dir(spark)}/tarmac/dashboard")


def star_source_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = kept_tables(spark, "reconciled_star")
    rows = keep(current_rows(spark, tables_dir, lead=0))
    return dashboard.star_source_reconcile(rows, star_plan.build_star(rows, materialize=keep, numbered=False, stored=True))


def carrier_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.carrier_peer_comparison(current_rows(spark, tables_dir))


def delay_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.delay_change_drivers(current_rows(spark, tables_dir))


def airport_history_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a star with one airport version per name in force; return the versions with their totals."""
    keep = kept_tables(spark, "airport_history")
    return airport_history.version_totals(airport_history.history_star(keep(current_rows(spark, tables_dir, lead=0)), keep))


def month_total_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.month_total_nowcast(tables.delay_reports(spark, tables_dir), tables.report_extracts(spark, tables_dir))


def delay_rate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.delay_rate_periods(current_rows(spark, tables_dir))


# Approximate, sampled and learned reports.


def approx_distinct_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_airports(current_rows(spark, tables_dir))


def approx_delay_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_delay_rate_quantiles(current_rows(spark, tables_dir))


def approx_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_airports(current_rows(spark, tables_dir))


def sampled_cause_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = estimates.sample_reports(tables.delay_reports(spark, tables_dir))
    return estimates.sampled_cause_shares(current_plan.current_reports(sample, tables.report_extracts(spark, tables_dir)))


def airport_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.airport_profile_clusters(
        current_rows(spark, tables_dir, lead=0), materialize=kept_tables(spark, "airport_profiles")
    )


def delay_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.delay_rate_forecast(current_rows(spark, tables_dir), materialize=kept_tables(spark, "delay_rates"))


def cancellation_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cancellation_rate_model(
        current_rows(spark, tables_dir, lead=0), materialize=kept_tables(spark, "cancellation_rates")
    )


def anomalous_report_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.anomalous_report_detector(
        current_rows(spark, tables_dir, lead=0), materialize=kept_tables(spark, "report_shapes")
    )

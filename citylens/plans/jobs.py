"""Named jobs: each reads the tables under a folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``.  Jobs that deliver files (the reports) also take an output
folder; without one they write under a new folder in the session's checkpoint
directory, the shared storage of the cluster.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.people import REPORT_DATE, epoch_day
from citylens.operators import demographics as demo
from citylens.operators import extremes as ext
from citylens.operators import graph
from citylens.operators import models
from citylens.operators import price_history as hist
from citylens.operators import price_index as pidx
from citylens.operators import price_lines as pl
from citylens.operators import price_shifts
from citylens.operators import price_stats as ps
from citylens.operators import price_summaries as summ
from citylens.operators import profiles as prof
from citylens.operators import quality as qual
from citylens.operators import ranking as rk
from citylens.operators import similar_names
from citylens.operators import sketches as sk
from citylens.plans.backfill import monthly_reports
from citylens.plans.reports import Reports, report_drift, run_all_reports, run_staged_reports
from citylens.sources.reports import read_report, scratch_dir, write_report
from citylens.sources.tables import Tables, load_table, scan_countries
from citylens.streaming import jobs as st

_log = logging.getLogger(__name__)


def _report1(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables.from_dir(spark, base_dir)
    return ps.price_stat(t.price, t.watchlist)


def _report2(spark: SparkSession, base_dir: str, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    t = Tables.from_dir(spark, base_dir)
    r1 = ps.price_stat(t.price, t.watchlist)
    chosen = ps.cities_below_average(t.price, r1)
    return demo.city_demographics(demo.map_cities(chosen, t.crosswalk, t.city), t.users, as_of)


def price_stat_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report 1, written as one headed ';'-separated file; returns the rows of that file.

    The report holds only ids and numbers, which the file keeps exactly, so the
    written file is the result: the report is computed once, by the write.
    """
    path = out_dir or scratch_dir(spark, "price_stat")
    write_report(_report1(spark, base_dir), path)
    return read_report(spark, path, "price_stat")


def city_demography_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Report 2, written ordered by ``user_cnt`` descending; returns the report rows."""
    report = _report2(spark, base_dir, as_of).checkpoint()
    write_report(report, out_dir or scratch_dir(spark, "ok_dem"), order=demo.report2_order())
    return report


def city_price_extremes_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Report 3, written as one headed file; returns the report rows."""
    t = Tables.from_dir(spark, base_dir)
    report = ext.product_stat(_report2(spark, base_dir, as_of).checkpoint(),
                              t.city, t.price, t.product).checkpoint()
    write_report(report, out_dir or scratch_dir(spark, "product_stat"))
    return report


def all_reports_single_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """All three reports in one run, written under ``out_dir``; returns report 3's rows."""
    t = Tables.from_dir(spark, base_dir)
    reports = run_all_reports(t, out_dir or scratch_dir(spark, "reports"), as_of)
    return reports.product_stat


def reports_from_text_files(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """All three reports straight from delivered text files; returns report 3's rows.

    Here ``<base_dir>/<name>`` is the headerless text file of table ``name``, or a folder of such files.
    """
    t = Tables.from_delimited(spark, _delivered(base_dir))
    return run_all_reports(t, out_dir or scratch_dir(spark, "reports"), as_of).product_stat


def monthly_reports_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three reports for every month of delivered price files, resumable; returns report 3's rows by month.

    The text files are those of :func:`reports_from_text_files`.
    """
    return monthly_reports(spark, _delivered(base_dir), out_dir or scratch_dir(spark, "monthly"))


def _delivered(base_dir: str) -> dict[str, str]:
    """Where the delivered text of each table lies."""
    names = ("price", "products_for_stat", "city", "product", "rs_city", "demography")
    return {name: f"{base_dir.rstrip('/')}/{name}" for name in names}


def country_names_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean name per country id, from the delivered comma-separated file or folder ``<base_dir>/countries``."""
    return prof.country_names(scan_countries(spark, f"{base_dir.rstrip('/')}/countries"))


def staged_reports_with_restart(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                as_of: dt.date | str = REPORT_DATE, force: bool = False) -> DataFrame:
    """Reports as three file-handover stages, resumable; returns stage 3's rows as read back."""
    t = Tables.from_dir(spark, base_dir)
    return run_staged_reports(spark, t, out_dir or scratch_dir(spark, "staged"), as_of, force)


def cities_below_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey cities with a watchlist price strictly below the product's report-1 mean."""
    t = Tables.from_dir(spark, base_dir)
    return ps.cities_below_average(t.price, ps.price_stat(t.price, t.watchlist))


def survey_city_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The below-average cities translated to social-network ids and names."""
    t = Tables.from_dir(spark, base_dir)
    chosen = ps.cities_below_average(t.price, ps.price_stat(t.price, t.watchlist))
    return demo.map_cities(chosen, t.crosswalk, t.city)


def extreme_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-2 rows holding an age or gender-share extreme, with flags."""
    return ext.extreme_cities(_report2(spark, base_dir).checkpoint())


def city_price_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest and dearest product-id pairs in the extreme cities, before names."""
    t = Tables.from_dir(spark, base_dir)
    chosen = ext.extreme_cities(_report2(spark, base_dir).checkpoint()).select("city_name")
    return ext.city_price_extremes(chosen, t.city, t.price)


def user_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age in years of every profile row as of the report date."""
    return demo.user_ages(load_table(spark, base_dir, "demography"))


def city_demography_all_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """User count, mean age and gender mix for every survey city, without phantom users."""
    t = Tables.from_dir(spark, base_dir)
    return demo.city_demography_all_cities(t.city, t.crosswalk, t.users)


def price_stat_all_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-1 statistics for every priced product, with observation counts."""
    return ps.price_stat_all_products(load_table(spark, base_dir, "price"))


def product_city_price_stat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and exact mean price per product and city."""
    return ps.product_city_price_stat(load_table(spark, base_dir, "price"))


def city_cheap_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per below-average city: watchlist products below their mean, and products priced."""
    t = Tables.from_dir(spark, base_dir)
    return ps.city_cheap_product_counts(t.price, t.watchlist, ps.price_stat(t.price, t.watchlist))


def cheapest_cities_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities where each watchlist product reaches its lowest price."""
    t = Tables.from_dir(spark, base_dir)
    return ps.cheapest_cities_per_product(t.price, t.watchlist)


def product_price_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of each product's prices."""
    return ps.product_price_dispersion(load_table(spark, base_dir, "price"))


def city_basket_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of the watchlist basket per city."""
    t = Tables.from_dir(spark, base_dir)
    return ps.city_basket_cost(t.price, t.watchlist)


def watchlist_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How widely each watchlist product is observed, and whether the catalogue knows it."""
    t = Tables.from_dir(spark, base_dir)
    return ps.watchlist_coverage(t.price, t.watchlist, t.product)


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "demography")


def _price(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "price")


def users_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows per country, with the country's clean name."""
    return prof.users_by_country(_users(spark, base_dir), load_table(spark, base_dir, "countries"))


def users_by_region_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows per login region split into men, women and others."""
    return prof.users_by_region_gender(_users(spark, base_dir))


def user_age_histogram_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows per city and age in years."""
    return prof.user_age_histogram_by_city(_users(spark, base_dir))


def registrations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per calendar month."""
    return prof.registrations_by_month(_users(spark, base_dir))


def age_band_gender_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows by age band and gender with subtotals and a total."""
    return prof.age_band_gender_rollup(_users(spark, base_dir))


def top_cities_by_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten profile cities with the most rows, ties kept."""
    return prof.top_cities_by_users(_users(spark, base_dir))


def distinct_user_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile rows without exact repeats, written as a Parquet table that later jobs read."""
    path = out_dir or scratch_dir(spark, "distinct_user_profiles")
    prof.distinct_user_profiles(_users(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids with several profile rows, separating repeats from conflicting versions."""
    return prof.duplicate_user_ids(_users(spark, base_dir))


def unmapped_user_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile city ids missing from the crosswalk."""
    return prof.unmapped_user_cities(_users(spark, base_dir), load_table(spark, base_dir, "rs_city"))


def users_with_survey_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile row with its survey city id and name."""
    t = Tables.from_dir(spark, base_dir)
    return prof.users_with_survey_city(t.users, t.crosswalk, t.city)


def price_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality profile of the price observations."""
    t = Tables.from_dir(spark, base_dir)
    return qual.price_quality_summary(t.price, t.city, t.product)


def demography_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality profile of the profile rows."""
    t = Tables.from_dir(spark, base_dir)
    return qual.demography_quality_summary(t.users, t.crosswalk)


def crosswalk_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosswalk ids with several counterparts."""
    return qual.crosswalk_conflicts(load_table(spark, base_dir, "rs_city"))


def orphan_price_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-row ids unknown to the city or product tables."""
    t = Tables.from_dir(spark, base_dir)
    return qual.orphan_price_ids(t.price, t.city, t.product)


def product_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue ids listed under several names."""
    return qual.product_id_conflicts(load_table(spark, base_dir, "product"))


def enriched_price_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price row with city and product names."""
    t = Tables.from_dir(spark, base_dir)
    return qual.enriched_price_observations(t.price, t.city, t.product)


def normalized_city_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """City rows with canonical names and a changed flag."""
    return qual.normalized_city_names(load_table(spark, base_dir, "city"))


def city_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical city names shared by several city ids."""
    return qual.city_name_collisions(load_table(spark, base_dir, "city"))


def approx_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price quartiles per product."""
    return sk.approx_price_quartiles(_price(spark, base_dir))


def approx_distinct_users_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per profile city."""
    return sk.approx_distinct_users_per_city(_users(spark, base_dir))


def approx_distinct_products_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct products per survey city."""
    return sk.approx_distinct_products_per_city(_price(spark, base_dir))


def approx_median_age_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median age per profile city."""
    return sk.approx_median_age_by_city(_users(spark, base_dir))


def frequent_products_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products making up at least one percent of the price rows."""
    return sk.frequent_products(_price(spark, base_dir))


def top_products_by_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most observed products, ties kept."""
    return sk.top_products_by_observations(_price(spark, base_dir))


def price_sample_by_city(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """A one-percent random sample of the price rows, drawn within each survey city."""
    return sk.price_sample_by_city(_price(spark, base_dir), fraction, seed)


def price_histogram_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-of-magnitude histogram of each product's prices."""
    return sk.price_histogram_by_product(_price(spark, base_dir))


def product_price_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median price per product."""
    return rk.product_price_median(_price(spark, base_dir))


def price_percent_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent rank of every price row within its product."""
    return rk.price_percent_rank(_price(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows more than ten times off their product's median."""
    return rk.price_outliers(_price(spark, base_dir))


def product_price_rank_in_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of products by mean price within each city."""
    return rk.product_price_rank_in_city(_price(spark, base_dir))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "price_lines")


def ingest_price_lines(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse the raw price lines into a stored price table and a quarantine; returns the stored rows."""
    store = store_dir or scratch_dir(spark, "ingest")
    return pl.ingest_price_lines(spark, _lines(spark, base_dir), store)


def quarantine_price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw price lines that fail to parse."""
    return pl.quarantine_price_lines(_lines(spark, base_dir))


def late_price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price lines that landed a day or more after their file's delivery date."""
    return pl.late_price_lines(_lines(spark, base_dir))


def price_lines_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines, valid lines, landing times and greatest line number."""
    return pl.price_lines_file_summary(_lines(spark, base_dir))


def refresh_price_stat_with_lines(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Report 1 over the price table merged with the delivered lines, merged once by line id.

    The delivery is merged into a line store keyed by ``line_id`` (a second
    merge of the same lines adds nothing), then report 1 is rewritten.
    """
    t = Tables.from_dir(spark, base_dir)
    store = store_dir or scratch_dir(spark, "line_store")
    stored = pl.ingest_price_lines(spark, _lines(spark, base_dir), store)
    report = ps.price_stat(pl.merged_observations(t.price, stored), t.watchlist).checkpoint()
    write_report(report, out_dir or f"{store}/price_stat")
    return report


def streaming_price_stat(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Report 1 kept current while price rows stream in; returns the result after all rows arrived."""
    work = work_dir or scratch_dir(spark, "stream_price_stat")
    prices = st.table_stream(spark, base_dir, "price")
    return st.price_stat_stream(spark, prices, load_table(spark, base_dir, "products_for_stat"), work)


def streaming_price_lines_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Raw price lines parsed as they land; returns the appended price rows."""
    work = work_dir or scratch_dir(spark, "stream_ingest")
    return st.price_lines_ingest_stream(spark, st.table_stream(spark, base_dir, "price_lines"), work)


def streaming_user_counts_by_city(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running users, men and women per profile city."""
    work = work_dir or scratch_dir(spark, "stream_city_users")
    return st.user_counts_by_city_stream(spark, st.table_stream(spark, base_dir, "demography"), work)


def streaming_registrations_by_day(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily registrations kept current, late rows included."""
    work = work_dir or scratch_dir(spark, "stream_registrations")
    return st.registrations_by_day_stream(spark, st.table_stream(spark, base_dir, "demography"), work)


def streaming_price_lines_dedup(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct valid line texts with the least line id carrying each."""
    work = work_dir or scratch_dir(spark, "stream_dedup")
    return st.price_lines_dedup_stream(spark, st.table_stream(spark, base_dir, "price_lines"), work)


def streaming_late_line_monitor(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Lines flagged as they stream in when they land a day or more late."""
    work = work_dir or scratch_dir(spark, "stream_late")
    return st.late_line_monitor_stream(spark, st.table_stream(spark, base_dir, "price_lines"), work)


def streaming_daily_lines_with_watermark(spark: SparkSession, base_dir: str,
                                         work_dir: str | None = None) -> DataFrame:
    """Valid lines per landing day, each day final after a bounded wait."""
    work = work_dir or scratch_dir(spark, "stream_daily")
    return st.daily_valid_lines_with_watermark(spark, st.table_stream(spark, base_dir, "price_lines"), work)


def streaming_below_mean_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Watchlist prices that arrive below their product's running mean."""
    work = work_dir or scratch_dir(spark, "stream_alerts")
    prices = st.table_stream(spark, base_dir, "price", with_arrival=True)
    return st.below_mean_alerts_stream(spark, prices, load_table(spark, base_dir, "products_for_stat"), work)


def streaming_silent_cities(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """One alarm for each time that a city sends no prices for three whole days."""
    work = work_dir or scratch_dir(spark, "stream_silent")
    return st.silent_cities_stream(spark, st.table_stream(spark, base_dir, "price_lines"), work)


def streaming_resent_lines(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Resent price lines, each with the first landing of its text in the thirty days before."""
    work = work_dir or scratch_dir(spark, "stream_resent")
    return st.resent_lines_stream(spark, st.table_stream(spark, base_dir, "price_lines"), work)


def city_id_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosswalk ids grouped into linked components."""
    return graph.city_id_components(load_table(spark, base_dir, "rs_city"))


def city_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price level per survey city from the two-way fit of log prices."""
    return pidx.city_price_index(_price(spark, base_dir))


def price_level_correlation_with_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation between a city's mean user age and its price level."""
    t = Tables.from_dir(spark, base_dir)
    ages = demo.city_mean_age_unrounded(t.city, t.crosswalk, t.users)
    return pidx.price_level_correlation_with_age(ages, pidx.city_price_index(t.price))


def report_metrics(spark: SparkSession, name: str, metrics: dict, out_dir: str | None = None) -> str:
    """Write a model's held-out figures as a one-row JSON table and log them; returns the folder."""
    path = out_dir or scratch_dir(spark, f"{name}_metrics")
    row = {k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
           for k, v in metrics.items()}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)
    _log.info("%s held-out figures %s written to %s", name, metrics, path)
    return path


def gender_classifier(spark: SparkSession, base_dir: str, metrics_dir: str | None = None) -> DataFrame:
    """Predicted gender for profiles without one; reports the held-out accuracy."""
    result = models.gender_classifier(_users(spark, base_dir))
    report_metrics(spark, "gender_classifier", result.metrics, metrics_dir)
    return result.predictions


def missing_price_imputation(spark: SparkSession, base_dir: str, metrics_dir: str | None = None) -> DataFrame:
    """Imputed prices for rows with a missing or unusable price; reports both held-out errors."""
    result = models.price_imputation(_price(spark, base_dir))
    report_metrics(spark, "price_imputation", result.metrics, metrics_dir)
    return result.predictions


def price_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price row scored for how unusual it is for its product and city."""
    return models.price_anomaly_scores(_price(spark, base_dir))


def city_price_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities clustered by their watchlist price profiles."""
    t = Tables.from_dir(spark, base_dir)
    return models.city_price_clusters(t.price, t.watchlist)


def user_profile_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                        as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Store the profiles registered by ``as_of``, then upsert the later registrations into them.

    The stored table is written first; the merge result is written as the next
    version of the table and returned.
    """
    users = _users(spark, base_dir)
    cutoff = (epoch_day(as_of) + 1) * 86_400_000
    root = table_dir or scratch_dir(spark, "profiles")
    # An undated profile cannot be newer than a stored one, so it is stored first.
    later = F.coalesce(F.col("create_date") >= cutoff, F.lit(False))
    stored, updates = users.where(~later), users.where(later)
    prof.merge_profiles(stored, stored.limit(0)).write.mode("overwrite").parquet(f"{root}/v1")
    current = prof.merge_profiles(spark.read.parquet(f"{root}/v1"), updates)
    current.write.mode("overwrite").parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2")


def city_users_and_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per survey city: profile summary beside its basket cost."""
    t = Tables.from_dir(spark, base_dir)
    profile = demo.city_demography_all_cities(t.city, t.crosswalk, t.users)
    return prof.city_users_and_prices(profile, ps.city_basket_cost(t.price, t.watchlist))


def watchlist_monthly_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist price statistics per delivery month, from the raw price lines."""
    return pl.watchlist_monthly_prices(_lines(spark, base_dir),
                                       load_table(spark, base_dir, "products_for_stat"))


def price_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Periods of validity of every price, kept in a table that late deliveries correct."""
    return hist.update_price_history(spark, _lines(spark, base_dir), store_dir or scratch_dir(spark, "price_history"))


def basket_cost_at_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the watchlist cost in each user's city on the day they registered."""
    t = Tables.from_dir(spark, base_dir)
    return hist.basket_cost_at_registration(price_history(spark, base_dir), t.watchlist, t.crosswalk, t.users)


def price_duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product the share of prices still unchanged after a number of days."""
    last = hist.dated_prices(_lines(spark, base_dir)).agg(F.max("delivery_date")).first()[0]
    return hist.price_duration_curve(price_history(spark, base_dir), F.lit(last).cast("date"))


def rolling_price_stat(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Report 1 over the thirty days up to each delivery date, from stored daily statistics."""
    return summ.rolling_price_stat(spark, _lines(spark, base_dir), load_table(spark, base_dir, "products_for_stat"),
                                   store_dir or scratch_dir(spark, "rolling"))


def price_quartiles_by_period(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Approximate price quartiles per product and month, quarter and year, from stored monthly sketches."""
    return summ.price_quartiles_by_period(
        summ.refresh_monthly_sketches(spark, _lines(spark, base_dir), store_dir or scratch_dir(spark, "quartiles")))


def city_assortment_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many products any two survey cities have in common."""
    return sk.city_assortment_overlap(_price(spark, base_dir))


def price_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery dates on which the price level of a product shifts, with the size of each shift."""
    return price_shifts.price_level_shifts(_lines(spark, base_dir))


def report_settling_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How final the monthly watchlist means are after each number of days of waiting for late lines."""
    return pl.report_settling_time(_lines(spark, base_dir), load_table(spark, base_dir, "products_for_stat"))


def similar_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue entries under different ids whose names are nearly the same."""
    return similar_names.similar_product_names(load_table(spark, base_dir, "product"))


def watchlist_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly price change of the watchlist and its chained index."""
    return hist.watchlist_inflation(_lines(spark, base_dir), load_table(spark, base_dir, "products_for_stat"))


def city_price_index_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price level of each survey city and delivery month, comparable across both."""
    return hist.city_price_index_by_month(_lines(spark, base_dir))


def city_demography_history(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE, first_year: int = 2006) -> DataFrame:
    """Users, mean age and gender mix of every survey city on the report's day of each year up to ``as_of``."""
    t = Tables.from_dir(spark, base_dir)
    days = [as_of.replace(year=y) for y in range(first_year, as_of.year + 1)]
    return demo.city_demography_history(t.city, t.crosswalk, t.users, days)


def watchlist_prices_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price of every watchlist product in the cities where users of each age band live."""
    t = Tables.from_dir(spark, base_dir)
    return demo.watchlist_prices_by_age_band(t.price, t.watchlist, t.crosswalk, t.users)


def single_and_staged_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows in which the run in memory and the run through files differ."""
    t = Tables.from_dir(spark, base_dir)
    single = run_all_reports(t, scratch_dir(spark, "single"))
    path = scratch_dir(spark, "staged")
    last = run_staged_reports(spark, t, path)
    staged = Reports(read_report(spark, f"{path}/price_stat", "price_stat"), read_report(spark, f"{path}/ok_dem", "ok_dem"), last)
    return report_drift(single, staged)

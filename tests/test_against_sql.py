"""Each job against its DuckDB statement, on the smallest tables and on the odd ones.

The odd tables carry NULL keys, repeated rows, repeated dimension keys, NaN and
infinite prices, so these comparisons pin the NULL, tie and rounding rules.
"""

from __future__ import annotations

import pytest

from citylens.operators import demographics as demo
from citylens.operators import extremes as ext
from citylens.operators import graph
from citylens.operators import price_history as hist
from citylens.operators import price_lines as pl
from citylens.operators import price_stats as ps
from citylens.operators import price_summaries as summ
from citylens.operators import profiles as prof
from citylens.operators import quality as qual
from citylens.operators import ranking as rk
from citylens.operators import similar_names
from citylens.operators import sketches as sk
from citylens.plans import jobs
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "price_stat": (jobs.price_stat_report, ps.PRICE_STAT_SQL),
    "cities_below_average": (jobs.cities_below_average, ps.CITIES_BELOW_AVERAGE_SQL),
    "survey_city_mapping": (jobs.survey_city_mapping, demo.SURVEY_CITY_MAPPING_SQL),
    "city_demography": (jobs.city_demography_report, demo.CITY_DEMOGRAPHY_SQL),
    "extreme_cities": (jobs.extreme_cities, ext.EXTREME_CITIES_SQL),
    "city_price_extremes": (jobs.city_price_extremes, ext.CITY_PRICE_EXTREMES_SQL),
    "product_stat": (jobs.city_price_extremes_report, ext.PRODUCT_STAT_SQL),
    "all_reports": (jobs.all_reports_single_run, ext.PRODUCT_STAT_SQL),
    "staged_reports": (jobs.staged_reports_with_restart, ext.STAGED_PRODUCT_STAT_SQL),
    "user_ages": (jobs.user_ages, demo.USER_AGES_SQL),
    "city_demography_all_cities": (jobs.city_demography_all_cities, demo.CITY_DEMOGRAPHY_ALL_CITIES_SQL),
    "price_stat_all_products": (jobs.price_stat_all_products, ps.PRICE_STAT_ALL_PRODUCTS_SQL),
    "product_city_price_stat": (jobs.product_city_price_stat, ps.PRODUCT_CITY_PRICE_STAT_SQL),
    "city_cheap_product_counts": (jobs.city_cheap_product_counts, ps.CITY_CHEAP_PRODUCT_COUNTS_SQL),
    "cheapest_cities_per_product": (jobs.cheapest_cities_per_product, ps.CHEAPEST_CITIES_PER_PRODUCT_SQL),
    "product_price_dispersion": (jobs.product_price_dispersion, ps.PRODUCT_PRICE_DISPERSION_SQL),
    "city_basket_cost": (jobs.city_basket_cost, ps.CITY_BASKET_COST_SQL),
    "watchlist_coverage": (jobs.watchlist_coverage, ps.WATCHLIST_COVERAGE_SQL),
    "users_by_region_gender": (jobs.users_by_region_gender, prof.USERS_BY_REGION_GENDER_SQL),
    "user_age_histogram_by_city": (jobs.user_age_histogram_by_city, prof.USER_AGE_HISTOGRAM_BY_CITY_SQL),
    "registrations_by_month": (jobs.registrations_by_month, prof.REGISTRATIONS_BY_MONTH_SQL),
    "age_band_gender_rollup": (jobs.age_band_gender_rollup, prof.AGE_BAND_GENDER_ROLLUP_SQL),
    "top_cities_by_users": (jobs.top_cities_by_users, prof.TOP_CITIES_BY_USERS_SQL),
    "duplicate_user_ids": (jobs.duplicate_user_ids, prof.DUPLICATE_USER_IDS_SQL),
    "unmapped_user_cities": (jobs.unmapped_user_cities, prof.UNMAPPED_USER_CITIES_SQL),
    "users_with_survey_city": (jobs.users_with_survey_city, prof.USERS_WITH_SURVEY_CITY_SQL),
    "price_quality_summary": (jobs.price_quality_summary, qual.PRICE_QUALITY_SUMMARY_SQL),
    "demography_quality_summary": (jobs.demography_quality_summary, qual.DEMOGRAPHY_QUALITY_SUMMARY_SQL),
    "crosswalk_conflicts": (jobs.crosswalk_conflicts, qual.CROSSWALK_CONFLICTS_SQL),
    "orphan_price_ids": (jobs.orphan_price_ids, qual.ORPHAN_PRICE_IDS_SQL),
    "product_id_conflicts": (jobs.product_id_conflicts, qual.PRODUCT_ID_CONFLICTS_SQL),
    "enriched_price_observations": (jobs.enriched_price_observations, qual.ENRICHED_PRICE_OBSERVATIONS_SQL),
    "price_histogram_by_product": (jobs.price_histogram_by_product, sk.PRICE_HISTOGRAM_BY_PRODUCT_SQL),
    "top_products_by_observations": (jobs.top_products_by_observations, sk.TOP_PRODUCTS_BY_OBSERVATIONS_SQL),
    "product_price_median": (jobs.product_price_median, rk.PRODUCT_PRICE_MEDIAN_SQL),
    "price_percent_rank": (jobs.price_percent_rank, rk.PRICE_PERCENT_RANK_SQL),
    "price_history": (jobs.price_history, hist.PRICE_HISTORY_SQL),
    "price_duration_curve": (jobs.price_duration_curve, hist.PRICE_DURATION_CURVE_SQL),
    "basket_cost_at_registration": (jobs.basket_cost_at_registration, hist.BASKET_COST_AT_REGISTRATION_SQL),
    "rolling_price_stat": (jobs.rolling_price_stat, summ.ROLLING_PRICE_STAT_SQL),
    "watchlist_inflation": (jobs.watchlist_inflation, hist.WATCHLIST_INFLATION_SQL),
    "city_demography_history": (jobs.city_demography_history, demo.CITY_DEMOGRAPHY_HISTORY_SQL),
    "watchlist_prices_by_age_band": (jobs.watchlist_prices_by_age_band, demo.WATCHLIST_PRICES_BY_AGE_BAND_SQL),
    "price_outliers": (jobs.price_outliers, rk.PRICE_OUTLIERS_SQL),
    "product_price_rank_in_city": (jobs.product_price_rank_in_city, rk.PRODUCT_PRICE_RANK_IN_CITY_SQL),
    "watchlist_monthly_prices": (jobs.watchlist_monthly_prices, pl.WATCHLIST_MONTHLY_PRICES_SQL),
    "ingest_price_lines": (jobs.ingest_price_lines, pl.INGEST_PRICE_LINES_SQL),
    "quarantine_price_lines": (jobs.quarantine_price_lines, pl.QUARANTINE_PRICE_LINES_SQL),
    "price_lines_file_summary": (jobs.price_lines_file_summary, pl.PRICE_LINES_FILE_SUMMARY_SQL),
    "late_price_lines": (jobs.late_price_lines, pl.LATE_PRICE_LINES_SQL),
    "report_settling_time": (jobs.report_settling_time, pl.REPORT_SETTLING_TIME_SQL),
    "similar_product_names": (jobs.similar_product_names, similar_names.SIMILAR_PRODUCT_NAMES_SQL),
    "refresh_price_stat_with_lines": (jobs.refresh_price_stat_with_lines, pl.REFRESH_PRICE_STAT_SQL),
    "users_by_country": (jobs.users_by_country, prof.USERS_BY_COUNTRY_SQL),
    "frequent_products": (jobs.frequent_products_approx, sk.FREQUENT_PRODUCTS_SQL),
    "city_id_components": (jobs.city_id_components, graph.CITY_ID_COMPONENTS_SQL),
    "city_users_and_prices": (jobs.city_users_and_prices,
                              prof.city_users_and_prices_sql(demo.CITY_DEMOGRAPHY_ALL_CITIES_SQL,
                                                             ps.CITY_BASKET_COST_SQL)),
    "distinct_user_profiles": (jobs.distinct_user_profiles, prof.DISTINCT_USER_PROFILES_SQL),
    "normalized_city_names": (jobs.normalized_city_names, qual.NORMALIZED_CITY_NAMES_SQL),
    "city_name_collisions": (jobs.city_name_collisions, qual.CITY_NAME_COLLISIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)

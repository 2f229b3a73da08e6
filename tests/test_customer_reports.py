import pytest

from skewer.plans import customer_reports as cr
from tests.conftest import sf_dir
from tests.oracle import check_against_sql

CASES = [
    (cr.customers_age_20_50, cr.CUSTOMERS_AGE_20_50_SQL, False),
    (cr.customer_age_bands, cr.CUSTOMER_AGE_BANDS_SQL, False),
    (cr.customer_spend_totals, cr.CUSTOMER_SPEND_TOTALS_SQL, False),
    (cr.customer_spend_export, cr.CUSTOMER_SPEND_EXPORT_SQL, False),
    (cr.customer_summary_outer, cr.CUSTOMER_SUMMARY_OUTER_SQL, False),
    (cr.customer_summary_inner, cr.CUSTOMER_SUMMARY_INNER_SQL, False),
    (cr.country_customer_totals, cr.COUNTRY_CUSTOMER_TOTALS_SQL, False),
    (cr.age_gender_spend, cr.AGE_GENDER_SPEND_SQL, False),
    (cr.age_gender_spend_pig, cr.AGE_GENDER_SPEND_PIG_SQL, False),
    (cr.customers_by_activity, cr.CUSTOMERS_BY_ACTIVITY_SQL, True),
    (cr.countries_outside_band, cr.COUNTRIES_OUTSIDE_BAND_SQL, False),
    (cr.basket_size_stats, cr.BASKET_SIZE_STATS_SQL, False),
    (cr.customer_counts_above, cr.CUSTOMER_COUNTS_ABOVE_SQL, False),
    (cr.low_ratio_customers, cr.LOW_RATIO_CUSTOMERS_SQL, False),
    (cr.purchases_min_total, cr.PURCHASES_MIN_TOTAL_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf, query, sql, ordered):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql, ordered)

"""Every report agrees with its reference SQL on the sample tables and the odd tables."""

import pytest

from salesfloor.plans import jobs, reports
from tests.oracle import check_against_sql, data_dir

CASES = [
    ("it_data", reports.IT_DATA_SQL, True),
    ("marketing_address_info", reports.MARKETING_ADDRESS_INFO_SQL, False),
    ("marketing_postcode_regex", reports.MARKETING_POSTCODE_REGEX_SQL, False),
    ("department_breakdown", reports.DEPARTMENT_BREAKDOWN_SQL, False),
    ("department_breakdown_sql", reports.DEPARTMENT_BREAKDOWN_SQL, False),
    ("top_3", reports.TOP_3_SQL, False),
    ("top_3_numeric_order", reports.TOP_3_NUMERIC_ORDER_SQL, False),
    ("top_3_above_threshold", reports.TOP_3_ABOVE_THRESHOLD_SQL, False),
    ("top_3_most_sold_per_department_netherlands", reports.TOP_3_MOST_SOLD_PER_DEPARTMENT_NETHERLANDS_SQL, False),
    ("top_3_products_per_country_department", reports.TOP_3_PRODUCTS_PER_COUNTRY_DEPARTMENT_SQL, False),
    ("best_salesperson", reports.BEST_SALESPERSON_SQL, True),
    ("extra_insight_one", reports.EXTRA_INSIGHT_ONE_SQL, False),
    ("extra_insight_two", reports.EXTRA_INSIGHT_TWO_SQL, True),
    ("top_sellers_per_department", reports.TOP_SELLERS_PER_DEPARTMENT_SQL, False),
    ("address_components", reports.ADDRESS_COMPONENTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql, ordered):
    tables = data_dir(folder)
    check_against_sql(getattr(jobs, name)(spark, tables), tables, sql, ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_tables_match_sql(spark, folder):
    tables = data_dir(folder)
    check_against_sql(jobs.mailing_list_all_departments(spark, tables), tables, reports.MAILING_LIST_ALL_DEPARTMENTS_SQL)
    check_against_sql(jobs.employee_view(spark, tables), tables, reports.EMPLOYEE_VIEW_SQL)

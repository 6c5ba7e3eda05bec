import pytest

from martflow.plans import warehouse as w
from tests.oracle import duck, rows_equal

CASES = [
    (w.stage_dispatch_extract, w.STAGE_DISPATCH_EXTRACT_SQL),
    (w.stage_facility_master, w.STAGE_FACILITY_MASTER_SQL),
    (w.parse_dispatch_dates, w.PARSE_DISPATCH_DATES_SQL),
    (w.coerce_amounts, w.COERCE_AMOUNTS_SQL),
    (w.build_calendar, w.BUILD_CALENDAR_SQL),
    (w.role_playing_dates, w.ROLE_PLAYING_DATES_SQL),
    (w.lead_time_days, w.LEAD_TIME_DAYS_SQL),
    (w.risk_band_of_facts, w.RISK_BAND_SQL),
    (w.star_join_facts, w.STAR_JOIN_FACTS_SQL),
    (w.load_dim_date, w.LOAD_DIM_DATE_SQL),
    (w.load_dim_supplier, w.LOAD_DIM_SUPPLIER_SQL),
    (w.load_dim_warehouse, w.LOAD_DIM_WAREHOUSE_SQL),
    (w.distinct_dimension_members, w.DISTINCT_DIMENSION_MEMBERS_SQL),
    (w.load_dim_product, w.LOAD_DIM_PRODUCT_SQL),
    (w.load_dim_location, w.LOAD_DIM_LOCATION_SQL),
    (w.load_dim_strategy, w.LOAD_DIM_STRATEGY_SQL),
    (w.request_business_key, w.REQUEST_BUSINESS_KEY_SQL),
    (w.cold_chain_warehouse_id, w.COLD_CHAIN_WAREHOUSE_ID_SQL),
    (w.cold_chain_label_of_batches, w.COLD_CHAIN_LABEL_SQL),
    (w.cast_strict_integers, w.CAST_STRICT_INTEGERS_SQL),
    (w.lookup_dimension_ids, w.LOOKUP_DIMENSION_IDS_SQL),
    (w.upsert_facts_by_request, w.UPSERT_FACTS_BY_REQUEST_SQL),
    (w.upsert_dispatch_facts, w.UPSERT_DISPATCH_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    rows_equal(job(spark, data_dir), duck(data_dir), sql)

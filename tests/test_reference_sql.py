"""Jobs against the reference SQL statements, over the smallest tables."""

import pytest

from ledgerline.plans import queries as Q
from ledgerline.plans import reference_sql as R
from ledgerline.plans.compare import differences

CASES = [
    (Q.count_facts, R.FACT_ROW_COUNT_SQL),
    (Q.find_duplicate_keys, R.REPEATED_FACT_IDS_SQL),
    (Q.list_unmasked, R.UNMASKED_FACT_CPFS_SQL),
    (Q.check_masked, R.UNMASKED_FACT_CPF_COUNT_SQL),
    (Q.check_unique_key, R.FACT_ID_UNIQUENESS_SQL),
    (Q.extract_digits, R.SALES_DIGITS_SQL),
    (Q.standardize_cpf, R.STANDARD_CPF_SQL),
    (Q.mask_taxpayer_ids, R.MASKED_CPF_SQL),
    (Q.standardize_postal_codes, R.STANDARD_POSTAL_CODE_SQL),
    (Q.standardize_dates, R.STANDARD_SALE_DATE_SQL),
    (Q.standardize_amounts, R.STANDARD_AMOUNT_SQL),
    (Q.clean_transactions, R.CLEAN_SALES_SQL),
    (Q.reject_invalid_rows, R.REJECTED_FILES_SQL),
    (Q.batch_duplicate_ids, R.FILE_REPEATED_IDS_SQL),
    (Q.distinct_postal_codes, R.SALE_POSTAL_CODES_SQL),
    (Q.distinct_years, R.SALE_YEARS_SQL),
    (Q.missing_lookup_keys, R.MISSING_LOOKUP_KEYS_SQL),
    (Q.clean_engagement, R.NEWEST_ENGAGEMENT_SQL),
    (Q.dedup_keep_last, R.NEWEST_ENGAGEMENT_SQL),
    (Q.sales_with_engagement, R.SALES_WITH_ENGAGEMENT_SQL),
    (Q.engagement_coverage_by_month, R.ENGAGEMENT_COVERAGE_SQL),
    (Q.late_sales, R.LATE_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    import os

    data_dir = os.path.join(data_root, folder)
    assert differences(job(spark, data_dir), data_dir, sql) == []

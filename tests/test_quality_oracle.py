"""Quality audits against their reference SQL on the sf0.01 extracts."""

import pytest

from tierhouse.jobs import audits
from tierhouse.plans import quality_sql as Q
from tests.oracle import assert_same_rows

CASES = [
    (audits.extract_manifest_reconcile, Q.EXTRACT_MANIFEST_RECONCILE_SQL),
    (audits.sales_lines_deduplicated, Q.SALES_LINES_DEDUPLICATED_SQL),
    (audits.sales_amount_sources, Q.SALES_AMOUNT_SOURCES_SQL),
    (audits.late_arriving_lines, Q.LATE_ARRIVING_LINES_SQL),
    (audits.customer_version_ties, Q.CUSTOMER_VERSION_TIES_SQL),
    (audits.code_map_coverage, Q.CODE_MAP_COVERAGE_SQL),
    (audits.fact_orphan_report, Q.FACT_ORPHAN_REPORT_SQL),
    (audits.amount_reconciliation, Q.AMOUNT_RECONCILIATION_SQL),
    (audits.basket_size_distribution, Q.BASKET_SIZE_DISTRIBUTION_SQL),
    (audits.fact_suffix_collisions, Q.FACT_SUFFIX_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_reference_sql(spark, small_dir, star_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir, star_dir)

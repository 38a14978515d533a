"""Job runners publish their tables and report what they did."""

import tempfile

from comarca.plans import jobs
from comarca.sources.tables import read_table


def root():
    return tempfile.mkdtemp(prefix="comarca-jobs-")


def test_routing_job_view_matches_parts(spark, odd_dir):
    out = jobs.run_routing(spark, odd_dir, root(), purge_up_to=2024)
    assert out["consistent"] and out["view_rows"] > 0 and out["unrouted"] > 0
    lines = read_table(spark, odd_dir, "invoice_lines")
    assert out["staging_left"] == lines.where("sale_date is null or year(sale_date) > 2024").count()


def test_purge_keeps_lines_without_a_date(spark, odd_dir):
    out = jobs.run_routing(spark, odd_dir, root(), purge_up_to=1990)
    assert out["staging_left"] == read_table(spark, odd_dir, "invoice_lines").count()


def test_customer_master_job(spark, odd_dir):
    sheet = read_table(spark, odd_dir, "customer_master")
    out = jobs.run_customer_master_load(spark, sheet, root())
    assert out["total_rows"] == sheet.count()
    assert set(out["truncated"]) >= {"customer_code", "tax_id"}


def test_quota_job_reports_discards(spark, sf_small):
    out = jobs.run_quota_load(spark, sf_small, root())
    assert out["discarded"] == sorted(out["discarded"]) and len(out["discarded"]) <= 10
    assert out["warnings"] == []


def test_validation_appends_audit_rows(spark, sf_small):
    r = root()
    once = jobs.run_sales_load_validation(spark, sf_small, r).count()
    twice = jobs.run_sales_load_validation(spark, sf_small, r).count()
    assert twice == 2 * once > 0


def test_duplicate_merge_job_logs_decisions(spark, sf_small):
    log = jobs.run_duplicate_merge(spark, sf_small, root())
    assert log.where("paused = merge").count() == 0

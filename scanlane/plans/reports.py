"""Report jobs over a snapshot folder: ``run_<report>(spark, path)``.

Each job reads the tables it needs from ``path`` with declared schemas and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.operators import analysis, baskets, lookups, reports
from scanlane.schemas import DEFAULT_AS_OF
from scanlane.sources.lake import lake_path
from scanlane.sources.requests import read_api_requests
from scanlane.sources.store import load_store
from scanlane.sources.versions import version_label, write_once


def run_product_movement(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = load_store(spark, path)
    return reports.product_movement(s.products, s.cart_lines, s.shop_sessions, as_of)


def run_live_sessions(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return reports.live_sessions(s.shop_sessions, s.accounts, s.cart_lines, s.products)


def run_completed_today(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = load_store(spark, path)
    return reports.completed_today(s.shop_sessions, s.accounts, s.payments, s.cart_lines, as_of)


def run_store_kpis(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = load_store(spark, path)
    return reports.store_kpis(s.shop_sessions, s.cart_lines, s.payments, as_of)


def run_user_spend(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return reports.user_spend(s.accounts, s.shop_sessions, s.payments)


def run_daily_revenue(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.daily_revenue(load_store(spark, path).payments, as_of)


def run_open_alerts(spark: SparkSession, path: str) -> DataFrame:
    return reports.open_alerts(load_store(spark, path).alerts)


def run_recent_alerts(spark: SparkSession, path: str) -> DataFrame:
    return reports.recent_alerts(load_store(spark, path).alerts)


def run_dashboard_snapshot(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build the dashboard of a report day and write it as one table."""
    label = version_label(spark, "dashboard", path, str(as_of))
    return write_once(reports.dashboard_snapshot(load_store(spark, path), as_of), lake_path(spark, "dashboards", label))


def run_approx_user_sessions(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return reports.approx_user_sessions(s.accounts, s.shop_sessions)


def run_approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return reports.approx_top_products(s.cart_lines, s.shop_sessions)


def run_catalog_in_stock(spark: SparkSession, path: str) -> DataFrame:
    return lookups.catalog_in_stock(load_store(spark, path).products)


def run_barcode_lookup(spark: SparkSession, path: str) -> DataFrame:
    return lookups.barcode_lookup(read_api_requests(spark, path), load_store(spark, path).products)


def run_users_by_phone(spark: SparkSession, path: str) -> DataFrame:
    return lookups.users_by_phone(read_api_requests(spark, path), load_store(spark, path).accounts)


def run_user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return lookups.user_profiles(read_api_requests(spark, path), load_store(spark, path).accounts)


def run_session_visibility(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return lookups.session_visibility(read_api_requests(spark, path), s.shop_sessions, s.accounts)


def run_session_headers(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return lookups.session_headers(s.shop_sessions, s.accounts)


def run_session_lines(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return lookups.session_lines(s.cart_lines, s.products)


def run_cart_totals(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return baskets.cart_totals(s.cart_lines, s.products)


def run_live_session_items(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return baskets.live_session_items(s.shop_sessions, s.cart_lines, s.products)


def run_session_detail(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return baskets.session_detail(s.shop_sessions, s.accounts, s.cart_lines, s.products)


def run_shopper_history(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return baskets.shopper_history(s.shop_sessions, s.cart_lines, s.payments)


def run_sales_report(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return analysis.sales_report(s.shop_sessions, s.cart_lines, s.products)


def run_shopper_retention(spark: SparkSession, path: str) -> DataFrame:
    return analysis.shopper_retention(load_store(spark, path).payments)


def run_products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return analysis.products_bought_together(s.shop_sessions, s.cart_lines, s.products)


def run_peak_shoppers(spark: SparkSession, path: str) -> DataFrame:
    return analysis.peak_shoppers(load_store(spark, path).shop_sessions)


def run_reconcile_payments_job(spark: SparkSession, path: str) -> DataFrame:
    """Match payments with trips and carts, and write the findings as a report."""
    s = load_store(spark, path)
    findings = analysis.reconcile_payments(s.shop_sessions, s.cart_lines, s.products, s.payments)
    return write_once(findings, lake_path(spark, "reconciliation", version_label(spark, "reconcile_payments", path)))

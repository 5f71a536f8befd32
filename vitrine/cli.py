"""Command line: run any job over a folder of raw tables.

    python -m vitrine list
    python -m vitrine run daily_revenue /data/shop --show 20
    python -m vitrine run sales_report /data/shop --out /data/reports/history

``--out`` writes the result as Parquet to a new folder; ``--show`` prints the first rows.
Spark settings come from the usual places (spark-submit, spark-defaults.conf, --conf).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import audit, carts, catalog, checkout, master_data, merging, mining, models, report, sales, shop_day, storage

# Jobs by name; each takes (spark, root) and returns a DataFrame.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in (
        (report, ["sales_report", "sales_summary", "total_revenue", "sale_items", "format_brl", "format_percent",
                  "format_sale_time"]),
        (sales, ["daily_revenue", "hourly_profile", "basket_stats", "category_revenue", "walkin_share",
                 "monthly_theme_revenue", "customer_value", "discount_mix", "rfm_scores",
                 "monthly_cohort_retention", "purchase_intervals", "cumulative_monthly_revenue",
                 "top_products_by_revenue", "revenue_by_state", "person_type_mix", "occasion_category_revenue"]),
        (catalog, ["effective_prices", "price_list", "format_brl_markdown", "active_product_names", "customer_names",
                   "inventory_value_by_category", "low_stock_alerts", "dormant_products", "price_drift",
                   "next_ids", "duplicate_registry_names"]),
        (audit, ["check_domains", "replayed_lines", "orphan_lines", "late_lines", "total_mismatch_lines"]),
        (shop_day, ["run_shop_day"]),
        (carts, ["suggest_cart_customers", "resolve_cart_customer", "resolve_product_name", "admit_cart_requests", "available_stock",
                 "quantity_bounds", "price_cart_lines", "apply_cart_edits", "cart_totals", "assign_sale_ids",
                 "decrement_stock"]),
        (checkout, ["checkout_carts", "serve_carts_in_turn", "replay_checkout_batch"]),
        (master_data, ["apply_product_edits", "apply_customer_edits", "validate_products", "validate_customers",
                       "prepare_product_save", "prepare_customer_save", "save_products", "save_customers"]),
        (storage, ["import_products", "import_customers", "import_sales", "partition_ledger_by_month",
                   "export_snapshot", "backup_restore_check"]),
        (mining, ["product_pair_affinity", "frequent_itemsets", "approx_monthly_distinct_customers",
                  "approx_line_total_quantiles", "approx_top_products", "customer_identity_clusters",
                  "customer_merge_preview", "product_price_history"]),
        (merging, ["merge_customers"]),
        (models, ["product_recommendations", "demand_forecast", "reorder_plan", "customer_segments"]),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine", description="Run the shop's Spark jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    from vitrine.session import build_session

    spark = build_session(app_name=f"vitrine-{args.job}")
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

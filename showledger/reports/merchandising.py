"""Performance reports for BDs, the merchandisers who source suppliers and products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, expr, lit

from showledger.functions.money import YUAN, count_where, ratio, total
from showledger.functions.text import split_first
from showledger.functions.times import week_start_monday, month_text
from showledger.operators.lookups import with_names
from showledger.operators.totals import union_by_name, sum_by, sum_with_totals
from showledger.plans.people import user_names
from showledger.plans.sales import SALE_VALUES
from showledger.plans.sheets import code_list
from showledger.plans.warehouse import Warehouse
from showledger.sources.store import Store

# Product status filters: failed cost review, passed and waiting to be stored, stored, and any post-cost-review status.
IS_COST_FAILED = "status_code = 9"
IS_WAITING = "status_code = 10"
IS_STORED = "status_code = 11"
IS_COST_REVIEWED = "status_code in (9, 10, 11, 12)"
# Supplier status filter.
IS_APPROVED = "status_code = 5"
# Minimum daily GMV, in yuan, for a product to count as placed with an anchor.
PLACEMENT_GMV = 200


def product_intake(bd_products: DataFrame, teams: DataFrame) -> DataFrame:
    """Count reviewed products per month and team member.

    Members with no reviewed products are zero-filled. Team subtotal rows have a null `bd_name`.
    """
    aggregations = {
        "product_count": count("*"),
        "stored_count": count_where(IS_STORED),
        "waiting_count": count_where(IS_WAITING),
        "cost_failed": count_where(IS_COST_FAILED),
        "cost_reviewed": count_where(IS_COST_REVIEWED),
    }
    reviewed_products = bd_products.filter("reviewed_at is not null")
    bd_counts = reviewed_products.groupBy(
        month_text("reviewed_at").alias("month_text"), "bd_name"
    ).agg(*(aggregate.alias(name) for name, aggregate in aggregations.items()))
    months = bd_counts.agg(collect_set("month_text")).scalar()
    monthly_roster = teams.withColumn("months", months).selectExpr(
        "explode(months) as month_text", "team", "bd_name"
    )
    member_counts = monthly_roster.join(bd_counts, ["month_text", "bd_name"], "left")
    report = sum_with_totals(
        member_counts,
        ["month_text", "team", "bd_name"],
        list(aggregations),
        totals=[["month_text", "team"]],
    )
    return report.drop("is_total").withColumns(
        {
            "stored_rate": ratio("stored_count", "product_count", on_zero=0),
            "cost_fail_rate": ratio("cost_failed", "product_count", on_zero=0),
        }
    )


def bd_product_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly product intake and cost-review rejections per BD and BD team."""
    return product_intake(*Warehouse(spark, data_dir).tables("bd_products", "bd_teams"))


def _with_attainment(totals: DataFrame) -> DataFrame:
    return totals.withColumn("attainment", ratio("final_gmv", "gmv_target"))


def target_attainment(
    owned_sales: DataFrame, targets: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute GMV target attainment per month and BD, including rows with only sales or only a target."""
    gmv_cols = ["origin_gmv", "final_gmv"]
    bd_sales = owned_sales.filter("bd_name is not null").withColumn(
        "month_text", month_text("order_date")
    )
    bd_totals = sum_by(
        union_by_name(bd_sales, targets),
        ["month_text", "bd_name"],
        [*gmv_cols, "gmv_target"],
    )
    totals_with_team = bd_totals.join(teams, "bd_name", "left")
    return _with_attainment(
        totals_with_team.select(
            "month_text", "bd_name", "team", *gmv_cols, "gmv_target"
        )
    )


def bd_target_attainment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly target attainment per BD, and publish a team-level rollup."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    bd_attainment = target_attainment(
        *warehouse.tables("dws_sales_owned", "bd_targets", "bd_teams")
    )
    report = store.save("bd_target_attainment", bd_attainment)
    measures = ["origin_gmv", "final_gmv", "gmv_target"]
    team_totals = sum_by(
        report.filter("team is not null"), ["month_text", "team"], measures
    )
    store.sheet("bd_team_attainment").replace(
        _with_attainment(team_totals), ["month_text", "team"]
    )
    return report


def weekly_gmv_by_source(owned_sales: DataFrame) -> DataFrame:
    """Aggregate weekly sales by source (each BD, anchor-sourced, or no matching product), with a total row per week."""
    week_start = week_start_monday("order_date").alias("week_start")
    weekly_totals = sum_by(
        owned_sales,
        [week_start, "bd_name", expr("product_id is null as unprocessed")],
        SALE_VALUES,
    )
    # A BD sale with no matching product is counted under both 'bd' and 'no_process'.
    stack_expr = """stack(2, case when bd_name is not null then 'bd' when not unprocessed then 'self_sourced' end, bd_name,
                        case when unprocessed then 'no_process' end, null) as (row_kind, bd_name)"""
    detail_rows = weekly_totals.selectExpr(
        "week_start", stack_expr, *SALE_VALUES
    ).filter("row_kind is not null")
    report = sum_with_totals(
        detail_rows,
        ["week_start", "row_kind", "bd_name"],
        SALE_VALUES,
        totals=[["week_start"]],
    )
    return report.withColumns(
        {
            "row_kind": expr("if(is_total, 'total', row_kind)"),
            "commission_rate": ratio("commission", "final_gmv"),
        }
    ).drop("is_total")


def bd_weekly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly GMV and commission per BD, with rows for anchor-sourced goods, unreviewed goods and the total."""
    return weekly_gmv_by_source(Warehouse(spark, data_dir)["dws_sales_owned"])


def mentored_anchors(accounts: DataFrame) -> DataFrame:
    """Return the distinct anchors with a mentor on any account. BDs are expected to supply these anchors."""
    return (
        accounts.filter("mentor is not null and anchor_name is not null")
        .select("anchor_name")
        .distinct()
    )


def anchor_coverage(owned_sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count products placed per week, BD and anchor, and add each BD's weekly apprentice coverage."""
    apprentices = mentored_anchors(accounts)
    placements = (
        owned_sales.filter(f"bd_name is not null and origin_gmv >= {PLACEMENT_GMV}")
        .groupBy(
            week_start_monday("order_date").alias("week_start"),
            "bd_name",
            "anchor_name",
        )
        .agg(
            count_distinct("product_id").alias("product_count"),
            F.max("origin_gmv").alias("best_day"),
        )
    )
    covered_count = count_where(f"is_apprentice and best_day > {PLACEMENT_GMV}")
    return (
        placements.join(
            apprentices.withColumn("is_apprentice", lit(True)), "anchor_name", "left"
        )
        .withColumn(
            "covered_count",
            covered_count.over(Window.partitionBy("week_start", "bd_name")),
        )
        .select(
            "week_start", "bd_name", "anchor_name", "product_count", "covered_count"
        )
        .withColumn("apprentice_count", apprentices.agg(count("*")).scalar())
        .withColumn("cover_rate", ratio("covered_count", "apprentice_count", on_zero=0))
    )


def bd_anchor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly product placements per BD and anchor, with each BD's apprentice coverage rate."""
    return anchor_coverage(
        *Warehouse(spark, data_dir).tables("dws_sales_owned", "dim_accounts")
    )


def new_suppliers(suppliers: DataFrame, staff: DataFrame) -> DataFrame:
    """Count approved suppliers, and the subset with contract files, per registration week and BD."""
    return (
        with_names(suppliers, user_names(staff), {"bd_name": "commerce"})
        .filter("created_at is not null and bd_name is not null")
        .groupBy(week_start_monday("created_at").alias("week_start"), "bd_name")
        .agg(
            count_where(IS_APPROVED).alias("entered_count"),
            count_where(f"{IS_APPROVED} and contract != '[]'").alias("contract_count"),
        )
    )


def bd_supplier_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved new suppliers and signed contracts per week and BD."""
    return new_suppliers(
        *Warehouse(spark, data_dir).tables("supplier_firms", "staff_users")
    )


def stored_by_category(bd_products: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count stored and waiting products per review week, BD and top-level category."""
    accepted_products = bd_products.filter(
        f"({IS_STORED} or {IS_WAITING}) and reviewed_at is not null and bd_name is not null"
    )
    categorized_products = accepted_products.withColumn(
        "first_class", split_first("class_codes", ",")
    )
    return (
        with_names(
            categorized_products,
            code_list(code_lists, "category"),
            {"category_name": "first_class"},
        )
        .groupBy(
            week_start_monday("reviewed_at").alias("week_start"),
            "bd_name",
            "category_name",
        )
        .agg(
            count_where(IS_STORED).alias("stored_count"),
            count_where(IS_WAITING).alias("waiting_count"),
        )
    )


def bd_category_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and waiting products per week, BD and top-level category."""
    return stored_by_category(
        *Warehouse(spark, data_dir).tables("bd_products", "ods_code_lists")
    )


def bd_weekly_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and waiting products per week and BD."""
    return sum_by(
        bd_category_stored(spark, data_dir),
        ["week_start", "bd_name"],
        ["stored_count", "waiting_count"],
    )


def payable_sales(owned_sales: DataFrame, offline_items: DataFrame) -> DataFrame:
    """Aggregate sales by day, anchor and BD, excluding items settled offline."""
    eligible_sales = owned_sales.filter("bd_name is not null").join(
        offline_items, "item_id", "left_anti"
    )
    return sum_by(eligible_sales, ["order_date", "anchor_name", "bd_name"], SALE_VALUES)


def bd_commission_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily sales that count toward each BD's commission."""
    return payable_sales(
        *Warehouse(spark, data_dir).tables("dws_sales_owned", "offline_items")
    )


def external_share(owned_sales: DataFrame) -> DataFrame:
    """Aggregate final GMV by month, split into BD-owned and external items."""
    return (
        owned_sales.groupBy(month_text("order_date").alias("month_text"))
        .agg(
            total("final_gmv", YUAN).alias("final_gmv"),
            total("final_gmv", YUAN, "bd_name is not null").alias("bd_gmv"),
            total("final_gmv", YUAN, "bd_name is null").alias("external_gmv"),
        )
        .withColumn("external_share", ratio("external_gmv", "final_gmv"))
    )


def external_gmv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of final GMV from goods not sourced by a BD."""
    return external_share(Warehouse(spark, data_dir)["dws_sales_owned"])

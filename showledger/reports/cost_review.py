"""Reports on cost review (product price and commission negotiation): pass rates, turnaround and price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from showledger.functions.money import count_where, ratio
from showledger.functions.times import month_text, seconds_between, week_start_sunday
from showledger.functions.values import in_list_sql
from showledger.operators.lookups import with_names
from showledger.operators.sequences import ordered_groups
from showledger.operators.totals import union_by_name
from showledger.operators.versions import first_per_key
from showledger.plans.catalogue import PRODUCT_VERSION
from showledger.plans.labels import SOURCING
from showledger.plans.people import user_names, exclude_admin_actions
from showledger.plans.sheets import code_list
from showledger.plans.warehouse import Warehouse
from showledger.session import run_in_parallel
from showledger.sources.store import Store

# Cost review result codes, which also become the product's status code.
REJECTED_CODES = (9, 20, 25)
PASSED_CODES = (10, 22)
_REJECTED = in_list_sql("result_code", REJECTED_CODES)
_PASSED = in_list_sql("result_code", PASSED_CODES)
# A "returned" result (20) does not count as a verdict when the action code is final cost review (3) or null.
_NO_VERDICT = "result_code = 20 and coalesce(act_code, 3) = 3"
# Product statuses where the current terms are agreed, and those where the terms are not a cost review outcome.
AGREED_STATES = (10, 11)
OPEN_STATES = (1, 8, *REJECTED_CODES)

DAY_SECONDS = 24 * 3600


def _staff_reviews(action_log: DataFrame, staff: DataFrame) -> DataFrame:
    """Return product reviews by non-admin users, with the reviewer's name."""
    product_actions = action_log.filter(
        "target_kind = 'product' and user_id is not null"
    )
    reviews = with_names(
        exclude_admin_actions(product_actions, staff),
        user_names(staff),
        {"reviewer": "user_id"},
    )
    return reviews.withColumnRenamed("target_id", "product_id")


def pass_rates(
    action_log: DataFrame, products: DataFrame, suppliers: DataFrame, staff: DataFrame
) -> DataFrame:
    """Compute first-review failure and last-review pass rates by week (starting Sunday), owner and reviewer.

    Pre-aggregates to each reviewer's first and last review per product, so the window processes only those rows.
    """
    verdicts = (
        _staff_reviews(action_log, staff)
        .filter(
            f"created_at is not null and ({_REJECTED} or {_PASSED}) and not ({_NO_VERDICT})"
        )
        .withColumn("review", expr(f"struct(created_at, log_id, {_PASSED} as passed)"))
    )
    product_window = "over (partition by week_start, product_id)"
    product_reviews = (
        verdicts.groupBy(
            week_start_sunday("created_at").alias("week_start"),
            "product_id",
            "reviewer",
        )
        .agg(F.min("review").alias("first"), F.max("review").alias("last"))
        .withColumn(
            "failed_first",
            expr(f"first = min(first) {product_window} and not first.passed"),
        )
        .withColumn(
            "passed_last", expr(f"last = max(last) {product_window} and last.passed")
        )
    )
    product_sellers = products.withColumn(
        "seller_id", coalesce("anchor_live", "anchor_id")
    )
    owners = (
        with_names(product_sellers, user_names(staff), {"anchor_name": "seller_id"})
        .join(suppliers.select("supplier_id", "bd_name"), "supplier_id", "left")
        .selectExpr(
            "product_id",
            "sourcing",
            "if(sourcing = 'bd', bd_name, anchor_name) as owner_name",
        )
    )
    return (
        product_reviews.join(owners, "product_id")
        .groupBy("week_start", "sourcing", "owner_name", "reviewer")
        .agg(
            count("*").alias("product_count"),
            count_where("failed_first").alias("first_failed"),
            count_where("passed_last").alias("last_passed"),
        )
        .withColumn("first_fail_rate", ratio("first_failed", "product_count"))
        .withColumn("last_pass_rate", ratio("last_passed", "product_count"))
    )


def cost_audit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly first-time failure and final pass rates for cost review, by owner (BD or anchor) and reviewer."""
    return pass_rates(
        *Warehouse(spark, data_dir).tables(
            "action_log", "dwd_products", "dwd_suppliers", "staff_users"
        )
    )


def review_waits(
    action_log: DataFrame, versions: DataFrame, products: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return each review or save by cost staff, with the seconds elapsed since the product's previous event."""
    reviews = action_log.filter(
        "target_kind = 'product' and result_code != 20 and act_code != 15"
    ).selectExpr(
        "target_id as product_id",
        "created_at as event_time",
        "'review' as event_kind",
        "log_id as event_id",
        "user_id",
    )
    saves = versions.selectExpr(
        "product_id",
        "updated_at as event_time",
        "'save' as event_kind",
        "version_id as event_id",
        "editor_id user_id",
    )
    events = reviews.unionByName(saves).filter(
        "product_id is not null and event_time is not null"
    )
    # Submissions have a null event_time, so they sort before all events, even those with earlier timestamps.
    submissions = products.selectExpr("product_id", "created_at as happened_at")
    timeline = union_by_name(
        events.withColumn("happened_at", col("event_time")), submissions
    )
    histories = ordered_groups(
        timeline, ["product_id"], ["event_time", "event_kind", "event_id"]
    )
    cost_staff = staff.filter("user_role = 'cost'").selectExpr(
        "user_id", "user_name as reviewer"
    )
    return (
        histories.with_previous({"waiting_since": "happened_at"})
        .rows()
        .join(cost_staff, "user_id")
        .select(
            "event_time",
            "product_id",
            "event_kind",
            "event_id",
            "reviewer",
            seconds_between("waiting_since", "event_time").alias("wait_seconds"),
        )
    )


def monthly_turnaround(wait_times: DataFrame) -> DataFrame:
    """Compute the event count, share handled within a day, and mean wait in hours by month and reviewer."""
    within_day_count = f"count_if(wait_seconds <= {DAY_SECONDS})"
    return wait_times.groupBy(
        month_text("event_time").alias("month_text"), "reviewer"
    ).agg(
        count("*").alias("audit_count"),
        expr(f"{within_day_count} as within_day"),
        ratio(within_day_count, "count(*)").alias("within_day_rate"),
        expr("avg(wait_seconds) / 3600 as avg_hours"),
    )


def reviewer_turnaround(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly turnaround for each cost reviewer, and publish individual wait times in chronological order."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    inputs = warehouse.tables(
        "action_log", "product_versions", "ods_products", "staff_users"
    )
    wait_times = store.save("cost_review_waits", review_waits(*inputs))
    store.sheet("cost_review_waits").replace(
        wait_times, ["event_time", "event_kind", "event_id"]
    )
    return monthly_turnaround(wait_times)


def price_changes(
    action_log: DataFrame,
    versions: DataFrame,
    products: DataFrame,
    code_lists: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Return reviewers, severity grades, and rejected and current terms for products ever rejected in cost review."""
    rejections = (
        _staff_reviews(action_log, staff)
        .filter(_REJECTED)
        .groupBy("product_id")
        .agg(
            expr(
                "listagg(reviewer, ',') within group (order by created_at, log_id) as reviewers"
            ),
            expr("min_by(deny_type_1, (created_at, log_id)) as first_code"),
            expr("max_by(deny_type_1, (created_at, log_id)) as last_code"),
        )
    )
    grades = code_list(code_lists, "review_cost", "grade")
    graded_rejections = with_names(
        rejections, grades, {"first_grade": "first_code", "last_grade": "last_code"}
    )
    rejected_versions = versions.filter(in_list_sql("status_code", REJECTED_CODES))
    first_rejected = first_per_key(
        rejected_versions, ["product_id"], PRODUCT_VERSION
    ).selectExpr(
        "product_id", "price_sale as rejected_price", "com_ratio as rejected_ratio"
    )
    is_agreed = in_list_sql("status_code", AGREED_STATES)
    is_open = in_list_sql("status_code", OPEN_STATES)
    return (
        products.filter("by_anchor in (0, 1)")
        .join(graded_rejections, "product_id")
        .join(first_rejected, "product_id", "left")
        .selectExpr(
            "product_id",
            "by_anchor",
            "reviewers",
            f"coalesce(rejected_price, if(not {is_agreed}, price_sale, null)) as price_before",
            f"coalesce(rejected_ratio, if(not {is_agreed}, com_ratio, null)) as ratio_before",
            f"if({is_open}, null, price_sale) as price_after",
            f"if({is_open}, null, com_ratio) as ratio_after",
            "first_grade",
            f"if({is_open} or price_sale is null, last_grade, null) as last_grade",
        )
    )


def _load_price_changes(warehouse: Warehouse) -> DataFrame:
    table_names = (
        "action_log",
        "product_versions",
        "ods_products",
        "ods_code_lists",
        "staff_users",
    )
    return price_changes(*warehouse.tables(*table_names))


def cost_review_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price and commission before and after cost review for every product that was ever rejected."""
    return _load_price_changes(Warehouse(spark, data_dir))


def changes_by_owner(
    changes: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    staff: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Attribute price changes to the product's BD or, for anchor-sourced products, its alias-resolved submitter."""
    # The alias table is small and manually maintained, so pass it as a scalar subquery and match each user once.
    alias_list = aliases.agg(
        expr("sort_array(collect_list((row_id, fragment, reported_as)))")
    ).scalar()
    first_match = "get(filter(alias_list, entry -> contains(user_name, entry.fragment)), 0).reported_as"
    submitters = staff.withColumn("alias_list", alias_list).selectExpr(
        "user_id", f"coalesce({first_match}, user_name) as submitter"
    )
    return (
        changes.join(
            products.select("product_id", "product_name", "supplier_id", "user_id"),
            "product_id",
        )
        .join(suppliers.select("supplier_id", "bd_name"), "supplier_id", "left")
        .join(submitters, "user_id", "left")
        .selectExpr(
            "product_id",
            "by_anchor",
            "product_name",
            "if(by_anchor = 0, bd_name, submitter) as owner_name",
            "price_before",
            "ratio_before",
            "price_after",
            "ratio_after",
        )
    )


def cost_review_owner_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cost review price changes by owner, with separate sheets for BD-sourced and anchor-sourced products."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    inputs = warehouse.tables(
        "ods_products", "dwd_suppliers", "staff_users", "submitter_aliases"
    )
    report = store.save(
        "cost_review_changes", changes_by_owner(_load_price_changes(warehouse), *inputs)
    )

    def publish_sheet(by_anchor: int) -> None:
        sheet_df = report.filter(col("by_anchor") == by_anchor)
        store.sheet(f"cost_review_{SOURCING[by_anchor]}").replace(
            sheet_df, ["owner_name", "product_id"]
        )

    run_in_parallel(spark, publish_sheet, SOURCING)
    return report

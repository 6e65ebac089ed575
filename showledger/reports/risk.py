"""Weekly risk report of product review outcomes per BD, and the list of products to withdraw."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, expr, split

from showledger.functions.money import count_where
from showledger.functions.values import decode, literal
from showledger.plans.labels import GRADE
from showledger.plans.sheets import code_list
from showledger.plans.warehouse import Warehouse
from showledger.session import run_in_parallel
from showledger.sources.store import Store

LINE_KEYS = ["week_start", "bd_name"]
HAS_LINE_KEYS = "week_start is not null and bd_name is not null"

_IS_REJECTED = "verdict in ('fail', 'barred')"
_IS_LAST_QUALITY_REVIEW = "audit_role = 'quality' and role_desc_num = 1"
# When a return is waived, the product keeps the status from its previous review.
_IS_WAIVED = "step in ('return', 'quality_return') and verdict = 'pass'"

# A product counts toward a funnel stage if any of its audit journey rows matches the condition.
FUNNEL_STAGES = {
    "submitted": "true",
    "before_quality": "verdict is null",
    "in_quality": "verdict = 'in_quality'",
    "quality_rejected": f"{_IS_LAST_QUALITY_REVIEW} and {_IS_REJECTED}",
    "quality_passed": f"{_IS_LAST_QUALITY_REVIEW} and verdict = 'pass'",
    "whitelisted": "step = 'whitelist'",
    "in_cost": "desc_num = 1 and roles_count = 1 and verdict = 'pass'",
    "cost_rejected": f"""desc_num = 1 and (
        (audit_role in ('cost', 'admin') and verdict = 'fail')
        or (({_IS_WAIVED} or step = 'whitelist') and last_role = 'cost' and last_verdict = 'fail'))""",
    "cost_passed": f"""desc_num = 1 and (
        (audit_role = 'cost' and verdict = 'pass') or ({_IS_WAIVED} and last_role = 'cost' and last_verdict = 'pass'))""",
}

# Reconciliation checks, numbered from 1: pairs of expressions that must be equal in each report row.
CHECKS = (
    (
        "submitted",
        "before_quality + in_quality + quality_rejected + quality_passed + whitelisted",
    ),
    ("quality_passed + whitelisted", "in_cost + cost_rejected + cost_passed"),
    ("reviewed", "first_rejected + first_passed"),
    ("reviewed", "last_rejected + last_passed"),
    ("quality_rejected", "last_rejected"),
    ("quality_passed", "last_passed"),
    ("first_rejected", "first_s + first_a + first_b + first_c"),
    ("last_rejected", "last_s + last_a + last_b + last_c"),
)

# Product status codes for "returned by quality review" and "returned by cost review".
RETURN_KIND = {14: "quality", 20: "cost"}
# Products submitted on or before this date are assumed to have samples in storage, even without a log entry.
ASSUMED_STORED_UNTIL = date(2024, 4, 6)


def audit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product review with its role, step and position in the product's review history."""
    return Warehouse(spark, data_dir)["audit_steps"].drop("advice")


def audit_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every BD product with its reviews and their derived verdicts."""
    return Warehouse(spark, data_dir)["audit_journey"]


def funnel(journey_df: DataFrame) -> DataFrame:
    """Count products per week, BD and funnel stage. Pre-aggregating by product avoids nine distinct counts."""
    product_flags = (
        journey_df.filter(HAS_LINE_KEYS)
        .groupBy(*LINE_KEYS, "product_id")
        .agg(
            *(
                expr(f"bool_or({condition}) as {stage}")
                for stage, condition in FUNNEL_STAGES.items()
            )
        )
    )
    return product_flags.groupBy(*LINE_KEYS).agg(
        *(count_where(stage).alias(stage) for stage in FUNNEL_STAGES)
    )


def audit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly funnel of each BD's submitted products through quality and cost review."""
    return funnel(Warehouse(spark, data_dir)["audit_journey"])


def quality_verdicts(journey_df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count products' first and last quality reviews per week and BD, by verdict and most severe rejection code."""
    graded_reviews = (
        journey_df.filter(
            f"{HAS_LINE_KEYS} and audit_role = 'quality' and 1 in (role_num, role_desc_num)"
        )
        .withColumn("ref_id", explode_outer(split("deny_list", ",")))
        .join(code_list(code_lists, "review_qc", "severity"), "ref_id", "left")
        .groupBy(*LINE_KEYS, "product_id", "role_num", "role_desc_num", "verdict")
        .agg(F.min("severity").alias("severity"))
    )
    outcome_conditions = {
        "rejected": _IS_REJECTED,
        "passed": "verdict = 'pass'",
        **{
            grade.lower(): f"severity = {severity}" for severity, grade in GRADE.items()
        },
    }
    count_cols = [
        count_where(f"{rank_col} = 1 and {condition}").alias(f"{prefix}_{outcome}")
        for prefix, rank_col in (("first", "role_num"), ("last", "role_desc_num"))
        for outcome, condition in outcome_conditions.items()
    ]
    return graded_reviews.groupBy(*LINE_KEYS).agg(
        count_where("role_num = 1").alias("reviewed"), *count_cols
    )


def audit_quality_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly first and last quality verdicts per BD, with the most severe rejection code of each review."""
    return quality_verdicts(
        *Warehouse(spark, data_dir).tables("audit_journey", "ods_code_lists")
    )


def consistency_checks(report_df: DataFrame) -> DataFrame:
    """Return one result per report row and check. Rows without quality reviews get only the funnel checks."""
    stack_args = ", ".join(
        f"{check_no}, {left}, {right}"
        for check_no, (left, right) in enumerate(CHECKS, start=1)
    )
    return (
        report_df.selectExpr(
            *LINE_KEYS,
            f"stack({len(CHECKS)}, {stack_args}) as (check_no, left_value, right_value)",
        )
        .filter("right_value is not null")
        .withColumn("passed", expr("left_value = right_value"))
    )


def audit_consistency_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the funnel and quality sheets and publish only the rows that pass every check.

    Failing rows are quarantined in a third sheet that lists their failed checks. Returns all check results.
    """
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    [journey_df] = warehouse.pinned("audit_journey")
    funnel_df = funnel(journey_df)
    verdicts_df = quality_verdicts(journey_df, warehouse["ods_code_lists"])
    failure_exprs = ", ".join(
        f"if({left} != {right}, '{check_no}', null)"
        for check_no, (left, right) in enumerate(CHECKS, start=1)
    )
    checked_df = funnel_df.join(verdicts_df, LINE_KEYS, "left").withColumn(
        "failed_checks", expr(f"concat_ws(',', {failure_exprs})")
    )
    report_df = store.save("risk_report_lines", checked_df)
    sheets = {
        "risk_funnel": report_df.filter("failed_checks = ''").select(
            *funnel_df.columns
        ),
        "risk_quality": report_df.filter(
            "failed_checks = '' and reviewed is not null"
        ).select(*verdicts_df.columns),
        "risk_withheld": report_df.filter("failed_checks != ''"),
    }
    run_in_parallel(
        spark, lambda name: store.sheet(name).replace(sheets[name], LINE_KEYS), sheets
    )
    return consistency_checks(report_df)


def products_to_pull(bd_products: DataFrame, action_log: DataFrame) -> DataFrame:
    """Select products on sale that were returned by review and have logged or assumed sample storage."""
    stored_products = (
        action_log.filter(
            "target_kind = 'product' and act_code = 4 and result_code = 11"
        )
        .selectExpr("target_id as product_id", "true as was_stored")
        .distinct()
    )
    is_assumed_stored = f"date(created_at) <= {literal(ASSUMED_STORED_UNTIL)}"
    return (
        bd_products.withColumn("return_kind", decode("status_code", RETURN_KIND))
        .filter("is_sale = 1 and return_kind is not null and created_at is not null")
        .join(stored_products, "product_id", "left")
        .filter(f"{is_assumed_stored} or (was_stored and bd_name is not null)")
        .select(
            "product_id",
            "product_name",
            "wh_count",
            "supplier_name",
            "bd_name",
            "return_kind",
            "updated_at",
        )
    )


def returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products on sale that were returned by quality or cost review, so their samples can be withdrawn."""
    return products_to_pull(
        *Warehouse(spark, data_dir).tables("bd_products", "action_log")
    )

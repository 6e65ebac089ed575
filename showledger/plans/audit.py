"""Product quality and cost review history, used by the weekly risk report."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from showledger.functions.times import week_start_monday
from showledger.functions.values import decode, in_list_sql
from showledger.operators.lookups import join_lookup
from showledger.operators.sequences import ordered_groups
from showledger.operators.totals import union_by_name

# Result codes for each product review verdict.
VERDICTS = {"fail": (3, 9, 13, 14, 20, 25), "barred": (4,), "pass": (5, 10, 18, 22, 23)}
# Storing (4) and data migration (8) are logged like reviews but are not review decisions.
CLERICAL_ACTS = (4, 8)
# The product status "waiting for quality review".
IN_QUALITY_STATUS = 2

_BY_ADMIN = "user_id = 'admin'"
_BY_STAFF = "user_id != 'admin'"


class StepRule(NamedTuple):
    """A rule that maps a log entry to a role and step by its action code, result code and user."""

    role: str
    step: str
    acts: tuple[int, ...]
    results: tuple[int, ...]
    user: str = "true"


# Rules are evaluated in order and the first match applies.
STEP_RULES = (
    StepRule("quality", "review", acts=(1,), results=(3, 4, 5, 13)),
    StepRule("quality", "return", acts=(0, 1, 13), results=(14,), user=_BY_STAFF),
    StepRule("quality", "return", acts=(0, 13), results=(4,)),
    StepRule("cost", "review", acts=(3, 12, 15), results=(9, 10, 22, 25)),
    StepRule("cost", "return", acts=(1, 12, 14), results=(20,)),
    StepRule("admin", "quality_return", acts=(1,), results=(14,), user=_BY_ADMIN),
    StepRule("admin", "cost_return", acts=(3,), results=(20,), user=_BY_ADMIN),
    StepRule("admin", "whitelist", acts=(12,), results=(23,)),
)


def _classify_log_entry(field: str) -> Column:
    """Return the `role` or `step` of the first rule that matches a log entry."""

    def build_predicate(rule: StepRule) -> str:
        return " and ".join(
            [
                in_list_sql("act_code", rule.acts),
                in_list_sql("result_code", rule.results),
                rule.user,
            ]
        )

    when_clauses = " ".join(
        f"when {build_predicate(rule)} then '{getattr(rule, field)}'"
        for rule in STEP_RULES
    )
    return expr(f"case {when_clauses} else 'unknown' end")


def steps(action_log: DataFrame) -> DataFrame:
    """Classify active product reviews and number them chronologically per product."""
    verdict_by_code = {
        code: verdict for verdict, codes in VERDICTS.items() for code in codes
    }
    reviews_df = (
        action_log.filter(
            "target_kind = 'product' and status_code = 1 and target_id is not null"
        )
        .filter(
            ~col("act_code").isin(*CLERICAL_ACTS)
            & col("result_code").isin(*verdict_by_code)
        )
        .select(
            "log_id",
            expr("target_id as product_id"),
            _classify_log_entry("role").alias("audit_role"),
            _classify_log_entry("step").alias("step"),
            decode("result_code", verdict_by_code).alias("raw_verdict"),
            expr(
                "if('' in (deny_type_1, deny_type_2), deny_type_1, deny_type_1 || ',' || deny_type_2) deny_list"
            ),
            "created_at",
            "advice",
        )
    )
    numbered_reviews = (
        ordered_groups(reviews_df, ["product_id"], ["created_at", "log_id"])
        .numbered("audit_num", from_end="desc_num")
        .with_previous({"last_role": "audit_role", "last_verdict": "raw_verdict"})
        .with_label_count("roles_count", "audit_role")
        .numbered("role_num", from_end="role_desc_num", within=["audit_role"])
    )
    return numbered_reviews.rows().select(
        "log_id",
        "product_id",
        "audit_role",
        "step",
        "raw_verdict",
        "deny_list",
        "audit_num",
        "desc_num",
        "role_num",
        "role_desc_num",
        "roles_count",
        "last_role",
        "last_verdict",
        "created_at",
        "advice",
    )


def journey(step_rows: DataFrame, bd_products: DataFrame) -> DataFrame:
    """Return each BD product's review steps and effective verdicts. Unreviewed products get one placeholder row.

    A quality review return with no rejection code is waived and counts as a pass if another role has also reviewed
    the product.
    """
    products_df = bd_products.select(
        "product_id",
        week_start_monday("created_at").alias("week_start"),
        "bd_name",
        "status_code",
    )
    # An outer join could not split the skewed partition of a product with many steps, so add placeholder rows first.
    reviewed_df = step_rows.select("product_id").distinct()
    unreviewed_df = products_df.select("product_id").join(
        reviewed_df, "product_id", "left_anti"
    )
    verdict_expr = f"""
        case when log_id is null then if(status_code = {IN_QUALITY_STATUS}, 'in_quality', null)
             when step = 'quality_return' then if(roles_count > 1, 'pass', 'unknown')
             when step = 'cost_return' then if(roles_count > 1, 'fail', 'unknown')
             when step != 'return' or audit_role != 'quality' or roles_count = 1 then raw_verdict
             when deny_list is null then 'unknown'
             when deny_list = '' then 'pass'
             else raw_verdict end"""
    return join_lookup(
        union_by_name(step_rows, unreviewed_df), products_df, ["product_id"], "inner"
    ).selectExpr(
        "product_id",
        "log_id",
        "week_start",
        "bd_name",
        "audit_role",
        "step",
        f"{verdict_expr} as verdict",
        "deny_list",
        r"replace(advice, '\n', ';') as advice",
        "desc_num",
        "role_num",
        "role_desc_num",
        "roles_count",
        "last_role",
        "last_verdict",
    )

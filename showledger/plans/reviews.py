"""The product and supplier review log, and the review history tables used by dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from showledger.functions.text import split_first, split_last
from showledger.functions.values import decode
from showledger.operators.lookups import join_lookup, with_names
from showledger.operators.sequences import ordered_groups
from showledger.plans import labels
from showledger.plans.people import user_names, exclude_admin_actions
from showledger.plans.sheets import code_list

_REVIEW_COLUMNS = (
    "audit_role",
    "stage",
    "audit_result",
    "advice",
    "audit_num",
    "audit_time",
)


def reviews(action_log: DataFrame, staff: DataFrame) -> DataFrame:
    """Return all reviews with decoded labels and the reviewer's name."""
    review_actions = action_log.filter("target_kind in ('product', 'supplier')")
    return with_names(
        review_actions, user_names(staff), {"user_name": "user_id"}
    ).select(
        "log_id",
        "target_kind",
        "target_id",
        "user_id",
        expr(f"coalesce(user_name, '{labels.UNKNOWN}') as reviewer"),
        decode("coalesce(special, 0)", labels.AUDIT_TYPE, labels.UNKNOWN).alias(
            "audit_type"
        ),
        decode("act_code", labels.AUDIT_ACT, labels.UNKNOWN).alias("audit_act"),
        decode("result_code", labels.AUDIT_RESULT, labels.UNKNOWN).alias(
            "audit_result"
        ),
        "advice",
        "created_at",
        "updated_at",
    )


def _review_history(review_rows: DataFrame, staff: DataFrame, kind: str) -> DataFrame:
    """Return non-admin reviews of one target kind, keyed by `<kind>_id` and numbered per target and reviewer role."""
    target_reviews = review_rows.filter(
        f"target_kind = '{kind}' and target_id is not null"
    )
    history = exclude_admin_actions(target_reviews, staff).select(
        "log_id",
        expr(f"target_id as {kind}_id"),
        "audit_type",
        split_last("audit_act", "_").alias("audit_role"),
        split_first("audit_act", "_").alias("stage"),
        "audit_result",
        "advice",
        expr("created_at as audit_time"),
        "reviewer",
    )
    return (
        ordered_groups(history, [f"{kind}_id", "audit_role"], ["audit_time", "log_id"])
        .numbered("audit_num")
        .rows()
    )


def _with_product_category(
    products: DataFrame, code_lists: DataFrame, sourcing: str
) -> DataFrame:
    filtered_products = products.filter(f"sourcing = '{sourcing}'").withColumnRenamed(
        "created_at", "submit_time"
    )
    return with_names(
        filtered_products,
        code_list(code_lists, "category"),
        {"product_category": "first_class"},
    )


def bd_product_history(
    review_rows: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    code_lists: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Return reviews of BD-sourced products, with each product's supplier and BD."""
    supplier_details = suppliers.select(
        "supplier_id", "supplier_name", "contact_name", "bd_name"
    )
    enriched = _with_product_category(products, code_lists, "bd").join(
        supplier_details, "supplier_id", "left"
    )
    return join_lookup(
        _review_history(review_rows, staff, "product"),
        enriched,
        ["product_id"],
        "inner",
    ).select(
        "log_id",
        "product_id",
        "product_name",
        "brand",
        "product_category",
        "audit_type",
        *_REVIEW_COLUMNS,
        "supplier_name",
        "contact_name",
        "bd_name",
        "reviewer",
        "submit_time",
    )


def anchor_product_history(
    review_rows: DataFrame, products: DataFrame, code_lists: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return reviews of anchor-sourced products.

    Special approvals are attributed to the sourcing anchor, and all other reviews to the selling anchor.
    """
    role_columns = {
        "submitter": "user_id",
        "sourcing_anchor": "anchor_id",
        "selling_anchor": "anchor_live",
    }
    enriched = with_names(
        _with_product_category(products, code_lists, "anchor"),
        user_names(staff),
        role_columns,
    )
    return join_lookup(
        _review_history(review_rows, staff, "product"),
        enriched,
        ["product_id"],
        "inner",
    ).selectExpr(
        "log_id",
        "product_id",
        "product_name",
        "product_category",
        "audit_type",
        *_REVIEW_COLUMNS,
        "submitter",
        "if(audit_type = 'special', sourcing_anchor, selling_anchor) as anchor_name",
        "reviewer",
        "submit_time",
    )


def supplier_history(
    review_rows: DataFrame,
    suppliers: DataFrame,
    firms: DataFrame,
    code_lists: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Return supplier reviews, with each supplier's trade classes as a sorted, comma-separated string."""
    class_names = (
        firms.select("supplier_id", explode("class_ids").alias("ref_id"))
        .join(code_list(code_lists, "supplier_class"), "ref_id")
        .groupBy("supplier_id")
        .agg(
            expr("listagg(caption, ',') within group (order by caption) as class_names")
        )
    )
    enriched = suppliers.join(class_names, "supplier_id", "left")
    return join_lookup(
        _review_history(review_rows, staff, "supplier"),
        enriched,
        ["supplier_id"],
        "inner",
    ).selectExpr(
        "log_id",
        "supplier_id",
        "supplier_name",
        "firm_type",
        "class_names",
        *_REVIEW_COLUMNS,
        "contact_name",
        "bd_name",
        "reviewer",
        "created_at as submit_time",
    )

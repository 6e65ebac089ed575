"""Suppliers, their products, and the links that map shop items to products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from showledger.functions.text import split_first, split_last
from showledger.functions.values import decode
from showledger.operators.versions import latest_per_key
from showledger.plans import labels

PRODUCT_VERSION = ("updated_at", "version_id")
PRODUCT_COLUMNS = (
    "product_id",
    "version_id",
    "supplier_id",
    "user_id",
    "by_anchor",
    "product_name",
    "brand",
    "mfr_name",
    "class_codes",
    "anchor_id",
    "anchor_live",
    "is_sale",
    "settle_way",
    "status_code",
    "price_sale",
    "com_ratio",
    "wh_count",
    "detail_text",
    "reviewed_at",
    "created_at",
    "updated_at",
)


def current_products(versions: DataFrame) -> DataFrame:
    """Return the latest timestamped version of each product.

    Empty strings are normalized to null because platform extracts do not distinguish the two.
    """
    dtypes = dict(versions.dtypes)
    columns = [
        f"nullif({name}, '') as {name}" if dtypes[name] == "string" else name
        for name in PRODUCT_COLUMNS
    ]
    timestamped_df = versions.filter("updated_at is not null")
    return latest_per_key(timestamped_df, ["product_id"], PRODUCT_VERSION).selectExpr(
        *columns
    )


def products(current: DataFrame) -> DataFrame:
    """Return products sourced by a BD's supplier or an anchor, with the review status decoded."""
    return current.filter("by_anchor in (0, 1)").select(
        "product_id",
        decode("by_anchor", labels.SOURCING).alias("sourcing"),
        expr("if(by_anchor = 0, supplier_id, null) as supplier_id"),
        "user_id",
        "product_name",
        "brand",
        "mfr_name",
        split_first("class_codes", ",").alias("first_class"),
        split_last("class_codes", ",").alias("last_class"),
        "anchor_id",
        "anchor_live",
        decode("status_code", labels.PRODUCT_STATUS, labels.UNKNOWN).alias(
            "product_status"
        ),
        "price_sale",
        "com_ratio",
        "created_at",
        "updated_at",
    )


def links(item_links: DataFrame) -> DataFrame:
    """Resolve each link's product: either the anchor's own or one the anchor selected from the BD catalogue."""
    return item_links.select(
        "link_id",
        expr("if(by_anchor = 1, product_id, selected_product_id) as product_id"),
        "item_id",
        "activity_id",
        "user_id",
        decode("status_code", labels.LINK_STATUS, labels.UNKNOWN).alias("link_status"),
        "by_anchor",
        "created_at",
        "updated_at",
    )


def get_latest_links(links_df: DataFrame) -> DataFrame:
    """Return the most recently updated link for each item."""
    return latest_per_key(
        links_df.filter("item_id is not null"), ["item_id"], ["updated_at", "link_id"]
    )


def suppliers(firms: DataFrame, staff: DataFrame) -> DataFrame:
    """Enrich each supplier with its contact person and current BD."""
    contacts_df = staff.selectExpr(
        "user_id",
        "user_name as contact_name",
        "mobile as contact_mobile",
        "status_code as contact_code",
    )
    bd_df = staff.selectExpr(
        "user_id as commerce", "user_name as bd_name", "status_code as bd_code"
    )
    return (
        firms.join(contacts_df, "user_id", "left")
        .join(bd_df, "commerce", "left")
        .select(
            "supplier_id",
            "supplier_name",
            decode("firm_type", labels.FIRM_TYPE, labels.UNKNOWN).alias("firm_type"),
            decode("status_code", labels.SUPPLIER_STATUS, labels.UNKNOWN).alias(
                "supplier_status"
            ),
            "contact_name",
            "contact_mobile",
            decode("contact_code", labels.SUPPLIER_USER_STATUS, labels.UNKNOWN).alias(
                "contact_status"
            ),
            expr("commerce as bd_id"),
            "bd_name",
            decode("bd_code", labels.SUPPLIER_USER_STATUS, labels.UNKNOWN).alias(
                "bd_status"
            ),
            "created_at",
            "updated_at",
        )
    )


def sourced_by(sourcing: str, all_products: DataFrame) -> DataFrame:
    """Filter products by sourcing channel: a BD's supplier ('bd') or an anchor ('anchor')."""
    return all_products.filter(col("sourcing") == sourcing)


def bd_products(current: DataFrame, supplier_rows: DataFrame) -> DataFrame:
    """Return current BD-sourced products with their supplier's name and current BD."""
    supplier_lookup_df = supplier_rows.select("supplier_id", "supplier_name", "bd_name")
    return current.filter("by_anchor = 0").join(
        supplier_lookup_df, "supplier_id", "left"
    )

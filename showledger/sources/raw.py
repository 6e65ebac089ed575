"""Schemas, readers and validation for the warehouse's twelve raw sources."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showledger.files import Location
from showledger.session import run_in_parallel

SCHEMAS = {
    # Affiliate orders, one row per polled version. Amounts are cents, times epoch milliseconds, rates per mille.
    "cps_orders": """
        oid bigint, arrival_no bigint, fetched_at timestamp_ntz, distributor_id bigint, buyer_open_id string,
        settlement_biz_type int, settlement_amount bigint, cps_order_status int, send_status int,
        order_trade_amount bigint, order_create_time bigint, pay_time bigint, send_time bigint, recv_time bigint,
        settlement_success_time bigint, update_time bigint,
        product_view array<struct<item_id string, item_title string, item_price bigint, num int, seller_id string,
                                  seller_nick_name string, commission_rate int, estimated_income bigint>>""",
    # Orders that earn the agency a service fee, also one row per polled version.
    "leader_orders": """
        oid bigint, arrival_no bigint, fetched_at timestamp_ntz, activity_id string, promotion_id bigint,
        promotion_type int, regimental_promotion_rate int, regimental_promotion_amount bigint,
        settlement_amount bigint, expend_regimental_settle_amount bigint, cps_order_status int, send_status int,
        order_trade_amount bigint, order_create_time bigint, send_time bigint, settlement_success_time bigint,
        update_time bigint, product_view array<struct<item_id string, item_title string, item_price bigint>>""",
    # Rows from the daily order exports, with amounts and timestamps as strings.
    "crawled_orders": """
        arrival_no bigint, feed string, file_path string, oid bigint, author_id bigint, author_name string,
        mcn_id string, order_status string, item_title string, order_create_time string, order_trade_amount string,
        estimated_income string, settlement_amount string""",
    # Campaigns and their listed items, one JSON object per row.
    "activity_payloads": "arrival_no bigint, feed string, fetched_at timestamp_ntz, payload string",
    "supplier_firms": """
        supplier_id bigint, supplier_name string, firm_type string, user_id string, commerce string,
        class_ids array<string>, contract string, status_code int, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "product_versions": """
        version_id bigint, product_id bigint, user_id string, editor_id string, supplier_id bigint, by_anchor int,
        product_name string, brand string, mfr_name string, class_codes string, anchor_id string, anchor_live string,
        is_sale int, settle_way int, status_code int, price_sale decimal(18,2), com_ratio decimal(18,2), wh_count int,
        detail_text string, reviewed_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz""",
    # Reviews of products and suppliers, and handovers of suppliers between BDs.
    "action_log": """
        log_id bigint, target_kind string, target_id bigint, user_id string, taker_id string, act_code int,
        result_code int, special int, status_code int, deny_type_1 string, deny_type_2 string, advice string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "item_links": """
        link_id bigint, item_id string, activity_id string, user_id string, by_anchor int, product_id bigint,
        selected_product_id bigint, selected_settle int, status_code int, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "staff_users": """
        user_id string, user_name string, user_role string, mobile string, status_code int,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "shop_accounts": """
        account_id bigint, status_code int, updated_at timestamp_ntz, anchor_id string, anchor_type string,
        anchor_status int, line_code int, group_leader string, specific_bd string, specific_op string,
        other_commission_belong string, anchor_commission_rate decimal(10,4),
        organization_commission_rate decimal(10,4), anchor_updated_at timestamp_ntz""",
    # Live shows as planned and as recorded afterwards.
    "live_sessions": """
        session_id bigint, feed string, account_id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
        live_name string, status_code int, live_anchor string, live_staff string, live_operate string""",
    # Rows from all manually maintained spreadsheets. `sheet` identifies the source; each uses a subset of the columns.
    "sheet_rows": """
        row_id bigint, sheet string, month_text string, sheet_date date, person string, account_id bigint,
        ref_id string, caption string, start_serial double, end_serial double, amount1 decimal(18,4),
        amount2 decimal(18,4)""",
}


class SourceError(ValueError):
    """Raised when a raw source is missing or lacks declared columns."""


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a raw source: a Parquet file or directory named `<name>.parquet`."""
    return f"{data_dir}/{name}.parquet"


def source_columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).names


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw source with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def check_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(SCHEMAS)
) -> None:
    """Raise a SourceError listing all missing sources and columns. Missing columns would otherwise be read as null."""

    def validate_source(name: str) -> str | None:
        path = source_path(data_dir, name)
        if not Location(spark, path).exists():
            return f"{name} is missing"
        actual_cols = spark.read.parquet(path).columns
        missing_cols = [
            column for column in source_columns(name) if column not in actual_cols
        ]
        return f"{name} lacks {', '.join(missing_cols)}" if missing_cols else None

    if errors := [
        error for error in run_in_parallel(spark, validate_source, names) if error
    ]:
        raise SourceError(f"unusable input in {data_dir}: {'; '.join(errors)}")

"""Typed tables built from manually maintained spreadsheets. Deduplication keeps the first row in sheet order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from showledger.functions.money import YUAN, total
from showledger.functions.times import from_serial, month_text, serial_to_date
from showledger.functions.values import decode
from showledger.operators.totals import sum_by
from showledger.plans import labels

CODE_LISTS = (
    "category",
    "supplier_class",
    "review_qc",
    "review_cost",
    "slice_activity",
)
MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])\z"
# GMV targets are entered in units of 10,000 yuan.
TARGET_UNIT = 10_000


def _rows(sheet_rows: DataFrame, sheet: str, *required_cols: str) -> DataFrame:
    """Return the rows of one sheet where all required columns are non-null."""
    return sheet_rows.filter(
        " and ".join(
            [f"sheet = '{sheet}'", *(f"{name} is not null" for name in required_cols)]
        )
    )


def _first_sheet_row_per_key(
    df: DataFrame, keys: Sequence[str], **named_exprs: str
) -> DataFrame:
    """Deduplicate by key, selecting the named expressions from the row with the lowest `row_id`."""
    aggregations = [
        F.expr(f"min_by({expr}, row_id) as {name}")
        for name, expr in named_exprs.items()
    ]
    return df.groupBy(*map(F.expr, keys)).agg(*aggregations)


def targets(sheet_rows: DataFrame) -> DataFrame:
    """Sum paid and final GMV targets per month and anchor, in yuan. Rows with a malformed month are dropped."""
    return (
        _rows(sheet_rows, "gmv_target", "person")
        .filter(col("month_text").rlike(MONTH_PATTERN))
        .groupBy("month_text", F.expr("person as anchor_name"))
        .agg(
            total(f"amount1 * {TARGET_UNIT}", YUAN).alias("origin_target"),
            total(f"amount2 * {TARGET_UNIT}", YUAN).alias("final_target"),
        )
    )


def item_owners(sheet_rows: DataFrame) -> DataFrame:
    """Return the BD credited with each item on each day.

    A BD's corrections for a month replace their entire item list, so they are unassigned from all other items that
    month.
    """
    entries = _first_sheet_row_per_key(
        _rows(sheet_rows, "item_owner", "sheet_date", "ref_id"),
        ["sheet_date as order_date", "ref_id as item_id"],
        item_title="caption",
        person="person",
    )
    corrections = _rows(sheet_rows, "owner_fix", "month_text", "person", "ref_id")
    corrected_bds = _first_sheet_row_per_key(
        corrections, ["month_text", "person"], corrected="true"
    )
    corrected_items = _first_sheet_row_per_key(
        corrections,
        ["month_text", "substring(ref_id, 2) as item_id"],
        true_owner="person",
    )
    return (
        entries.withColumn("month_text", month_text("order_date"))
        .join(corrected_bds, ["month_text", "person"], "left")
        .join(corrected_items, ["month_text", "item_id"], "left")
        .selectExpr(
            "order_date",
            "item_id",
            "item_title",
            "coalesce(true_owner, if(corrected, null, person)) bd_name",
        )
    )


def slice_periods(sheet_rows: DataFrame) -> DataFrame:
    """Return the periods in which an account or clip author is classified as agency staff."""
    return _rows(sheet_rows, "slice_account", "account_id").select(
        "row_id",
        "account_id",
        from_serial("start_serial").alias("start_time"),
        from_serial("end_serial").alias("end_time"),
    )


def code_lists(sheet_rows: DataFrame) -> DataFrame:
    """Combine all static lookups into one table, keyed by list and code."""
    code_rows = sheet_rows.filter(col("sheet").isin(*CODE_LISTS)).filter(
        "ref_id is not null"
    )
    severity = "case when amount1 in (1, 2, 3, 4) then try_cast(amount1 as int) end"
    codes = _first_sheet_row_per_key(
        code_rows, ["sheet", "ref_id"], caption="caption", severity=severity
    )
    return codes.withColumn("grade", decode("severity", labels.GRADE))


def code_list(all_lists: DataFrame, name: str, value_col: str = "caption") -> DataFrame:
    """Return one lookup table from `code_lists`, with `ref_id` and the given value column."""
    return all_lists.filter(f"sheet = '{name}'").select("ref_id", value_col)


def special_rates(sheet_rows: DataFrame) -> DataFrame:
    """Return overrides of the agency's commission share, per day and account."""
    overrides = _rows(sheet_rows, "special_rate", "sheet_date", "account_id", "amount1")
    return _first_sheet_row_per_key(
        overrides,
        ["sheet_date as order_date", "account_id"],
        special_rate="amount1",
        row_id="row_id",
    )


def bd_teams(sheet_rows: DataFrame) -> DataFrame:
    """Return each BD's team."""
    return _first_sheet_row_per_key(
        _rows(sheet_rows, "bd_team", "person", "caption"),
        ["person as bd_name"],
        team="caption",
    )


def bd_targets(sheet_rows: DataFrame) -> DataFrame:
    """Return each BD's monthly target for final GMV."""
    target_rows = _rows(sheet_rows, "bd_target", "month_text", "person")
    return _first_sheet_row_per_key(
        target_rows,
        ["month_text", "person as bd_name"],
        gmv_target=f"cast(amount1 as {YUAN})",
    )


def anchor_merges(sheet_rows: DataFrame) -> DataFrame:
    """Return the name mapping for anchors who are reported under another anchor's name."""
    merges = _rows(sheet_rows, "anchor_merge", "person", "caption")
    return _first_sheet_row_per_key(
        merges, ["person as anchor_name"], reported_as="caption"
    )


def submitter_aliases(sheet_rows: DataFrame) -> DataFrame:
    """Map user name substrings to reporting names. Earlier rows take precedence."""
    aliases = _rows(sheet_rows, "submitter_alias", "caption").filter("person != ''")
    return aliases.selectExpr("row_id", "person as fragment", "caption as reported_as")


def report_starts(sheet_rows: DataFrame) -> DataFrame:
    """Return the reporting start date for each monitored account."""
    start_dates = _rows(sheet_rows, "report_start", "account_id", "sheet_date")
    return start_dates.groupBy("account_id").agg(
        F.min("sheet_date").alias("report_start")
    )


def offline_items(sheet_rows: DataFrame) -> DataFrame:
    """Return items whose commission is settled outside the platform."""
    return _rows(sheet_rows, "offline_item", "ref_id").selectExpr("ref_id as item_id")


def contest_sales(sheet_rows: DataFrame) -> DataFrame:
    """Return livestream contest sales, which are absent from the order feeds and count as both paid and final GMV."""
    amount = f"cast(amount1 as {YUAN})"
    return _rows(sheet_rows, "contest_sales", "sheet_date", "person").selectExpr(
        "sheet_date as order_date",
        "person as anchor_name",
        f"{amount} as origin_gmv",
        f"{amount} as final_gmv",
    )


def event_days(sheet_rows: DataFrame) -> DataFrame:
    """Return scheduled livestream events with their account and date."""
    events = _rows(sheet_rows, "event_session").select(
        "row_id",
        "account_id",
        serial_to_date("start_serial").alias("live_date"),
        F.expr("caption as event_name"),
    )
    return events.filter("live_date is not null")


def ad_spend(sheet_rows: DataFrame) -> DataFrame:
    """Sum ad spend and attributed GMV per month and account."""
    daily_spend = _rows(sheet_rows, "ad_spend", "account_id").select(
        month_text(serial_to_date("start_serial")).alias("month_text"),
        "account_id",
        F.expr("amount1 as spend"),
        F.expr("amount2 as ad_gmv"),
    )
    return sum_by(
        daily_spend.filter("month_text is not null"),
        ["month_text", "account_id"],
        ["spend", "ad_gmv"],
    )


def ad_awards(sheet_rows: DataFrame) -> DataFrame:
    """Sum ad spend rebates per month and account."""
    rebates = _rows(
        sheet_rows, "ad_award", "month_text", "account_id"
    ).withColumnRenamed("amount1", "award")
    return sum_by(rebates, ["month_text", "account_id"], ["award"])

"""Sales roll-ups over the multi-level mentor-apprentice hierarchy of anchors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from showledger.functions.money import YUAN, total
from showledger.operators.hierarchy import find_ancestors
from showledger.operators.totals import sum_by
from showledger.plans.people import mentor_links
from showledger.plans.warehouse import Warehouse


def aggregate_downline_sales(shop_accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each anchor's own final GMV and the size, depth and GMV of their downline.

    Sales are pre-aggregated by anchor, so the hierarchy traversal runs on anchors rather than on sales rows.
    """
    edges = mentor_links(shop_accounts)
    self_edges = edges.selectExpr("member", "member as ancestor", "0 as steps")
    account_sales = sum_by(sales, ["account_id"], ["final_gmv"]).join(
        shop_accounts, "account_id"
    )
    anchor_sales = sum_by(account_sales, [expr("anchor_id as member")], ["final_gmv"])
    return (
        find_ancestors(edges)
        .unionByName(self_edges)
        .join(anchor_sales, "member", "left")
        .groupBy(expr("ancestor as anchor_id"))
        .agg(
            expr("count_if(steps > 0) as downline_count"),
            F.max("steps").alias("downline_depth"),
            total("final_gmv", YUAN, "steps = 0").alias("own_gmv"),
            total("final_gmv", YUAN, "steps > 0").alias("downline_gmv"),
            expr("min(steps) = 0 as is_anchor"),
        )
        .filter("is_anchor")
        .drop("is_anchor")
    )


def apprentice_lineage_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the mentor hierarchy: each anchor's own GMV and their apprentices' GMV at any depth."""
    return aggregate_downline_sales(
        *Warehouse(spark, data_dir).tables("shop_accounts", "dws_sales_daily")
    )

"""Scoring functions that determine ad buyers' pay. Null inputs produce null scores."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def roi_score(roi: str) -> Column:
    """Score ROI (GMV per yuan of ad spend) with a step function. An ROI in [8, 10) scores 1."""
    return expr(f"""case when {roi} < 6 then 0d
                 when {roi} < 8 then 0.8d
                 when {roi} < 10 then 1d
                 when {roi} < 11 then 1.1d
                 when {roi} >= 11 then 1.2d end""")


def share_score(share: str) -> Column:
    """Score the share of GMV attributed to ads: 1.5 below 0.2, 1 at 0.3, and 0 at 0.6 or above."""
    return expr(f"""round(case when {share} < 0.2 then 1.5d
                       when {share} <= 0.3 then 1 + 50 * pow({share} - 0.3, 2)
                       when {share} <= 0.6 then 1 - pow({share} - 0.3, 2) / 0.09
                       when {share} > 0.6 then 0d end, 6)""")


def traffic_kpi(roi: str, target: str, share: str) -> Column:
    """Compute the ad-buying KPI as the weighted mean of the ROI, target and share scores."""
    return expr(f"0.6d * {roi} + 0.15d * {target} + 0.25d * {share}")

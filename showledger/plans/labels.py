"""Mappings from source system codes to the labels stored in the warehouse."""

UNKNOWN = "unknown"
# Placeholder anchor name for accounts without an anchor.
UNASSIGNED = "unassigned"
# Name used for the whole slice business in targets and reports.
SLICES = "slices"

# Orders
ORDER_STATUS = {30: "paid", 40: "shipped", 50: "received", 60: "settled", 80: "invalid"}
INVALID_ORDER_CODE = 80
SEND_STATUS = {0: "unsent", 1: "sent"}
BIZ_TYPE = {1: "quick", 2: "plan"}
PROMOTION_TYPE = {0: "none", 1: "anchor", 2: "leader"}

# Campaigns and their listings
ACTIVITY_TYPE = {1: "ordinary", 2: "exclusive", 3: "joint"}
ACTIVITY_STATUS = {1: "unpublished", 2: "published", 3: "promoting", 4: "expired"}
EXPIRED_ACTIVITY_CODE = 4
LISTING_STATUS = {1: "waiting", 2: "passed", 3: "refused", 5: "expired"}

# Accounts and anchors
ACCOUNT_STATUS = {0: "unauthorized", 1: "authorized"}
ANCHOR_STATUS = {1: "active", 2: "ending", 3: "ended"}
LINE = {0: "special", 1: "ecommerce", 2: "slice", 3: "other"}

# Users. Disabled users are coded as 0 in the user list but as 2 in supplier records.
USER_STATUS = {0: "disabled", 1: "active"}
SUPPLIER_USER_STATUS = {1: "active", 2: "disabled"}

# Suppliers, products and links
FIRM_TYPE = {"dealer": "dealer", "manufacturer": "manufacturer"}
SUPPLIER_STATUS = {
    -1: "editing",
    0: "waiting",
    1: "first_failed",
    2: "first_passed",
    3: "second_failed",
    4: "barred",
    5: "approved",
    13: "sent_back",
    14: "returned",
}
PRODUCT_STATUS = {
    -1: "editing",
    0: "waiting",
    1: "first_failed",
    2: "first_passed",
    3: "quality_failed",
    4: "quality_barred",
    5: "quality_passed",
    6: "cost_waiting",
    7: "special_failed",
    8: "special_passed",
    9: "cost_failed",
    10: "cost_passed",
    11: "stored",
    12: "store_refused",
    13: "sent_back",
    14: "returned",
}
SOURCING = {0: "bd", 1: "anchor"}
LINK_STATUS = {0: "waiting", 1: "passed", 2: "refused"}
PRODUCT_SETTLE_WAY = {0: "online", 1: "offline", 2: "cash"}
SELECTION_SETTLE_WAY = {0: "online", 1: "offline"}

# Reviews. Action labels use the format <stage>_<role>.
AUDIT_TYPE = {0: "regular", 1: "special"}
AUDIT_ACT = {
    0: "first_bd",
    1: "second_quality",
    2: "second_head",
    3: "final_cost",
    4: "store",
    5: "sample_out",
    6: "sample_back",
    7: "link",
    8: "migration",
    9: "shelf",
}
AUDIT_RESULT = {
    -1: "editing",
    0: "waiting",
    1: "fail",
    2: "pass",
    3: "fail",
    4: "barred",
    5: "pass",
    6: "cost_waiting",
    7: "fail",
    8: "pass",
    9: "fail",
    10: "pass",
    11: "pass",
    12: "fail",
    13: "sent_back",
    14: "returned",
    15: "barred",
    16: "special_fail",
    17: "special_fail",
    18: "escalated",
    19: "special_waiting",
}
# Severity of a rejection code, worst first.
GRADE = {1: "S", 2: "A", 3: "B", 4: "C"}

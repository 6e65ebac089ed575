"""Definitions of the six merchandising platform tables and their row versioning rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, struct

from showledger.operators.lookups import with_keys_of
from showledger.operators.versions import first_per_key
from showledger.plans.catalogue import PRODUCT_COLUMNS


@dataclass(frozen=True)
class PlatformTable:
    """A raw source and the target table of its latest rows. Versions are ordered by change time, then tie-breakers."""

    source: str
    target: str
    key: str
    changed_at: str = "updated_at"
    tie_breakers: tuple[str, ...] = ()
    columns: tuple[str, ...] = ("*",)

    @property
    def source_key(self) -> str:
        """The column that identifies a record in the raw source."""
        return (self.key, *self.tie_breakers)[-1]

    def version(self) -> Column:
        return struct(expr(self.changed_at).alias("changed_at"), *self.tie_breakers)

    def newer_than(self, updates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
        """Return the updates whose `key` is new or whose version is newer than the stored one."""
        stored_versions = with_keys_of(
            stored.select(key, self.version().alias("_stored")), updates, key
        )
        joined = updates.join(stored_versions, key, "left")
        return joined.filter(
            isnull("_stored") | (self.version() > col("_stored"))
        ).drop("_stored")


PRODUCTS = PlatformTable(
    "product_versions",
    "ods_products",
    "product_id",
    tie_breakers=("version_id",),
    columns=PRODUCT_COLUMNS,
)
PLATFORM_TABLES = (
    PRODUCTS,
    PlatformTable("item_links", "ods_links", "link_id"),
    PlatformTable("supplier_firms", "ods_suppliers", "supplier_id"),
    PlatformTable("action_log", "ods_actions", "log_id"),
    PlatformTable("staff_users", "ods_users", "user_id"),
    PlatformTable(
        "shop_accounts",
        "ods_accounts",
        "account_id",
        "greatest(updated_at, anchor_updated_at)",
    ),
)
# Raw sources that redeliver an updated row under the same key.
CHANGING_SOURCES = {
    **{table.source: table.source_key for table in PLATFORM_TABLES},
    "live_sessions": "session_id",
}


def deduplicate_source(source: str, df: DataFrame) -> DataFrame:
    """Deduplicate one of the `CHANGING_SOURCES` by key, keeping the latest version and breaking ties by latest file."""
    version_order = [
        table.version().desc() for table in PLATFORM_TABLES if table.source == source
    ]
    with_metadata = df.withColumn(
        "_landed", struct("_metadata.file_modification_time", "_metadata.file_path")
    )
    return first_per_key(
        with_metadata, [CHANGING_SOURCES[source]], [*version_order, desc("_landed")]
    ).drop("_landed")

"""Parse complete JSON payloads as variants and detect schema drift against the fields that the loads expect."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from showledger.functions.values import decode
from showledger.operators.totals import union_by_name
from showledger.operators.versions import latest_per_key
from showledger.scratch import materialize

# Maps each feed to the JSON type of every field that its load reads. Nested fields use dot-separated paths.
DeclaredFields = Mapping[str, Mapping[str, str]]


def _fields(**names_by_type: str) -> dict[str, str]:
    return {
        name: json_type
        for json_type, names in names_by_type.items()
        for name in names.split()
    }


DECLARED_FIELDS: DeclaredFields = {
    "activity": _fields(
        number="""activityId activityType activityStatus activityBeginTime activityEndTime minItemCommissionRate
                  activityItemDataView.applyItemCount activityItemDataView.waitAuditItemCount
                  activityItemDataView.auditPassItemCount""",
        string="activityTitle tips",
        array="promoterId",
        object="activityItemDataView",
    ),
    "listing": _fields(
        number="""activityId itemId sellerId preActivityId itemPrice itemCommissionRate investmentPromotionRate
                  itemAuditStatus itemStock itemApplyTime""",
        string="itemTitle itemCategoryName",
        array="contact",
    ),
}
LISTING_KEYS = ("activity_id", "item_id")
# Without this setting, payloads with duplicate keys fail to parse. With it, the last value of each key is kept.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Only payloads nested deeper than this are processed in additional passes.
_LEVELS_PER_PASS = 3
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Parse `payload` into the variant column `body`, which is null unless the text is exactly one JSON object.

    The parser stops at the end of the outermost value, so the payload is wrapped in an array, followed by its hash as
    a sentinel. Trailing content either makes the array invalid or shifts the hash out of position.
    """
    wrapped = payloads.withColumn(
        "_list",
        expr("try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"),
    )
    is_single_value = try_variant_get("_list", "$[1]", "bigint") == xxhash64("payload")
    is_object = try_variant_get("_list", "$[0]", "map<string, variant>").isNotNull()
    return wrapped.withColumn(
        "body", when(is_single_value & is_object, expr("variant_get(_list, '$[0]')"))
    ).drop("_list")


def extract_listing_details(payloads: DataFrame) -> DataFrame:
    """Extract the seller name and leaf category from each listing's latest payload.

    Fields that are missing or have an unexpected type are null.
    """

    def extract_field(name: str, variant_type: str, alias: str) -> str:
        value = f"variant_get(body, '$.{name}')"
        return f"case when schema_of_variant({value}) = '{variant_type}' then string({value}) end as {alias}"

    details = payloads.filter("feed = 'listing'").selectExpr(
        extract_field("activityId", "BIGINT", "activity_id"),
        extract_field("itemId", "BIGINT", "item_id"),
        extract_field("sellerNickName", "STRING", "seller_nick_name"),
        extract_field("itemLeafCategoryId", "BIGINT", "leaf_category_id"),
        "arrival_no",
    )
    return latest_per_key(
        details.dropna(subset=list(LISTING_KEYS)), LISTING_KEYS, ["arrival_no"]
    )


def count_payload_fields(payloads: DataFrame, schemas: DeclaredFields) -> DataFrame:
    """Count payloads by feed, `fetch_day`, `field_path` and `json_type`, with the schema check result in `verdict`.

    A missing declared top-level field is 'absent'. A payload with a null body is reported as 'unreadable' under the
    empty path. Any other field is 'undeclared', 'ok' if it has its declared type or is null, or 'type_changed'.
    """

    def case_by_feed(build_expr: Callable[[Mapping[str, str]], Column]) -> Column:
        return coalesce(
            *(
                when(col("feed") == feed, build_expr(fields))
                for feed, fields in schemas.items()
            )
        )

    required = case_by_feed(
        lambda fields: lit([path for path in fields if "." not in path])
    )
    missing = transform(
        array_except(required, "fields.field_path"),
        lambda path: _field_struct(path, "absent"),
    )
    all_fields = coalesce(
        array_union("fields", missing), array(_field_struct(lit(""), "unreadable"))
    )
    exploded = _flatten_fields(payloads.select("feed", "fetch_day", "body")).select(
        "feed", "fetch_day", inline(all_fields)
    )
    counts = exploded.groupBy(*exploded.columns).agg(count("*").alias("payload_count"))

    verdict_expr = """case when json_type in ('unreadable', 'absent') then json_type
                      when expected is null then 'undeclared'
                      when json_type in (expected, 'null') then 'ok'
                      else 'type_changed' end as verdict"""
    with_expected_type = counts.withColumn(
        "expected", case_by_feed(lambda fields: decode("field_path", fields))
    )
    return with_expected_type.selectExpr(
        *exploded.columns, verdict_expr, "payload_count"
    )


def with_first_seen(counts: DataFrame) -> DataFrame:
    """Add the first date each field and type appeared in a feed. Window partitions hold at most one row per day."""
    field_window = Window.partitionBy("feed", "field_path", "json_type")
    return counts.withColumn("first_seen", F.min("fetch_day").over(field_window))


def _flatten_fields(payloads: DataFrame) -> DataFrame:
    """Replace `body` with `fields`, the paths and types of its fields at any depth, or null if `body` is null.

    Arrays are not traversed. Objects are flattened level by level within one row per payload, which avoids a shuffle.
    """
    empty_fields = "cast(array() as array<struct<field_path string, json_type string>>)"
    pending = payloads.selectExpr(
        "* except (body)",
        f"if(body is null, null, {empty_fields}) as fields",
        "if(body is null, null, array(('' as prefix, body as object))) as unopened",
    )
    flattened = []
    while not flattened or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _flatten_one_level(pending)
        pending = materialize(pending)
        flattened.append(
            pending.filter("(size(unopened) > 0) is not true").drop("unopened")
        )
        pending = pending.filter("size(unopened) > 0")
    return union_by_name(*flattened)


def _flatten_one_level(df: DataFrame) -> DataFrame:
    type_cases = " ".join(
        f"when '{variant}' then '{json}'" for variant, json in _JSON_TYPES.items()
    )
    json_type = f"case substring_index(schema_of_variant(member.value), '<', 1) {type_cases} else 'number' end"
    member = f"(concat(parent.prefix, member.key) as field_path, {json_type} as json_type, member.value as value)"
    members = f"transform(map_entries(cast(parent.object as map<string, variant>)), member -> {member})"
    # Use a generator (explode) so that `members` is evaluated once, although it is referenced twice below.
    expanded = df.selectExpr(
        "*",
        f"explode(array(flatten(transform(unopened, parent -> {members})))) as members",
    )
    return expanded.selectExpr(
        "* except (fields, unopened, members)",
        "concat(fields, transform(members, m -> (m.field_path as field_path, m.json_type as json_type))) as fields",
        """transform(filter(members, m -> m.json_type = 'object'),
                     m -> (concat(m.field_path, '.') as prefix, m.value as object)) as unopened""",
    )


def _field_struct(path: Column, json_type: str) -> Column:
    return struct(path.alias("field_path"), lit(json_type).alias("json_type"))

"""Parsing the raw lines of billing export files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from emberline.operators.ranking import get_latest_per_key
from emberline.operators.sizes import repartition_if_small
from emberline.sources.json_members import select_json_members
from emberline.sources.schemas import SCHEMAS

# The members of a line, which mean the same as in usage_records. Others are ignored.
RECORD_COLUMNS = (
    "record_id",
    "account_id",
    "usage_date",
    "billing_origin_product",
    "sku_name",
    "usage_unit",
    "usage_quantity",
)
OPTIONAL_COLUMNS = ("billing_origin_product", "usage_unit", "usage_quantity")

# Of several lines for one record, the one that is greatest in these columns counts.
LINE_ORDER = ("received_at", "line_id")

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Turn every line into a record, or else say why it is not ``accepted``.

    A line is accepted if its body is exactly one JSON object whose members have the declared
    types. Other members may hold anything. Nothing is coerced: the text "12" is not a number. A
    rejected line keeps its file name and body, and has a ``reason`` that names every faulty member.
    No line makes the job fail.
    """
    kinds = {name: SCHEMAS["usage_records"][name].dataType for name in RECORD_COLUMNS}
    as_members = "struct<" + ", ".join(f"{name}: variant" for name in kinds) + ">"
    is_sealed = F.try_variant_get("parsed", "$[1]", "bigint") == F.xxhash64("body")
    members = F.when(is_sealed, F.try_variant_get("parsed", "$[0]", as_members))
    # The few lines that the parser refuses, or reads only to a double's precision, are looked at
    # again.
    decimals = {
        name: kind for name, kind in kinds.items() if isinstance(kind, DecimalType)
    }
    is_inexact = [
        F.schema_of_variant(f"members.{name}") == "DOUBLE" for name in decimals
    ]
    reduced = F.try_parse_json(select_json_members(F.col("body"), kinds, decimals))
    is_doubtful = reduce(or_, is_inexact, F.isnull("members"))
    again = F.when(is_doubtful, F.try_variant_get(reduced, "$", as_members))
    typed = (
        repartition_if_small(lines)
        .withColumn("parsed", _parse_with_sentinel("body"))
        .withColumn("members", members)
        .withColumn("members", again.otherwise(F.col("members")))
        .withColumns(
            {
                name: _cast_member(f"members.{name}", kind)
                for name, kind in kinds.items()
            }
        )
    )

    faults = F.concat_ws(
        "; ", *[_validation_error(name, kind) for name, kind in kinds.items()]
    )
    reason = F.when(F.isnull("members"), "the body is not one JSON object").otherwise(
        faults
    )
    accepted = F.col("reason") == ""
    return typed.withColumn("reason", reason).select(
        "line_id",
        "received_at",
        accepted.alias("accepted"),
        *[
            F.when(~accepted, F.col(name)).alias(name)
            for name in ("file_name", "body", "reason")
        ],
        *[F.when(accepted, F.col(name)).alias(name) for name in RECORD_COLUMNS],
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("accepted").select(*RECORD_COLUMNS, *LINE_ORDER)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Of several accepted lines for one record, only the one that counts."""
    return get_latest_per_key(records, ["record_id"], LINE_ORDER)


def filter_newer_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The records for which ``stored`` holds neither the same line nor a later one."""
    order = F.struct(*LINE_ORDER)
    known = stored.filter("line_id IS NOT NULL").select(
        F.col("record_id").alias("known_id"), order.alias("known_order")
    )
    outdated = F.expr("record_id = known_id") & (order <= F.col("known_order"))
    return records.join(known, outdated, "left_anti")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """What a quarantine keeps of the rejected lines."""
    return parsed.filter(~F.col("accepted")).select(
        "line_id", "file_name", "received_at", "body", "reason"
    )


def _parse_with_sentinel(body: str) -> Column:
    """Parse ``[<body>, <hash of body>]``.

    The parser ignores whatever follows the first value. If the hash comes back as the second
    element, the body was one value with nothing after it.
    """
    seal = F.xxhash64(body).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), F.col(body), F.lit(","), seal, F.lit("]"))
    )


def _cast_member(member: str, kind: DataType) -> Column:
    """The member's value if JSON holds it with the right type, and otherwise null."""
    json_type = F.substring_index(F.schema_of_variant(member), "(", 1)
    if isinstance(kind, LongType):
        fits = json_type == "BIGINT"
    elif isinstance(kind, DecimalType):
        fits = json_type.isin("BIGINT", "DECIMAL", "DOUBLE")
    elif isinstance(kind, DateType):
        fits = F.col(member).try_cast("string").rlike(ISO_DATE_PATTERN)
    else:
        fits = json_type == "STRING"
    return F.when(fits, F.col(member).try_cast(kind))


def _validation_error(name: str, kind: DataType) -> Column:
    absent = F.isnull(f"members.{name}") | F.is_variant_null(f"members.{name}")
    return (
        F.when(F.isnotnull(name), F.lit(None))
        .when(absent, F.lit(None if name in OPTIONAL_COLUMNS else f"{name} is missing"))
        .otherwise(f"{name} is not a valid {kind.simpleString()}")
    )

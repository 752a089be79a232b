"""Archive full transaction payloads, including any fields the host adds in the future."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    explode_outer,
    isnull,
    nvl2,
    when,
)
from pyspark.sql.types import StructType

from rosterlake.functions.buckets import id_bucket
from rosterlake.functions.documents import attributes
from rosterlake.operators.fetches import latest_fetch
from rosterlake.operators.keys import LEAGUE_WEEK_KEY, TRANSACTION_KEY
from rosterlake.session import materialized
from rosterlake.sources import landing
from rosterlake.sources.bucketed import BucketedTable
from rosterlake.sources.schemas import SCHEMAS
from rosterlake.sources.warehouse import Warehouse

ARCHIVE_TABLE = "transaction_archive"

_FEED = "league_transactions"


def archive_transactions(
    landing_dir: str, warehouse: Warehouse, multiline: bool = False
) -> None:
    """Upsert landed transactions into `transaction_archive`, one row per transaction.

    Each row has the declared fields as typed columns and the full JSON record in `payload`, so new
    fields need no schema change. A stored row is replaced only by a newer fetch.
    """
    archive = BucketedTable(warehouse, ARCHIVE_TABLE, id_bucket("transaction_id"))
    landed = landing.read_payloads(
        warehouse.spark, f"{landing_dir}/{_FEED}", _FEED, multiline
    )
    with materialized(
        warehouse.spark, latest_fetch(landed, TRANSACTION_KEY)
    ) as upserts:
        replaced_keys = None
        if archive.exists():
            stored = archive.read(upserts.select(TRANSACTION_KEY)).select(
                *TRANSACTION_KEY, "fetched_at"
            )
            joined = upserts.join(
                stored.toDF(*TRANSACTION_KEY, "stored_at"), TRANSACTION_KEY, "left"
            )
            is_newer = col("fetched_at") > col("stored_at")
            replaced_keys = joined.filter(is_newer).select(TRANSACTION_KEY)
            upserts = joined.filter(is_newer | isnull("stored_at")).drop("stored_at")
        archive.merge(upserts, replaced_keys)


def extract_undeclared_fields(archive: DataFrame) -> DataFrame:
    """Return each transaction's non-null payload fields that are not in the declared schema.

    Fields nested in a struct are named `parent.field`. `value` holds the unquoted content for
    strings and JSON text for other types.
    """
    schema = StructType.fromDDL(SCHEMAS[_FEED])
    struct_fields = {
        f.name: f.dataType.names for f in schema if isinstance(f.dataType, StructType)
    }
    nested_paths = [
        f"{parent}.{name}" for parent, names in struct_fields.items() for name in names
    ]
    nested_attributes = attributes(
        when(col("field").isin([*struct_fields]), col("value"))
    )
    field_path = concat_ws(".", "field", "inner_field")
    return (
        archive.select("*", explode(attributes(col("payload"))).alias("field", "value"))
        .select(
            "*", explode_outer(nested_attributes).alias("inner_field", "inner_value")
        )
        .filter(~field_path.isin([*schema.names, *nested_paths]))
        .select(
            *TRANSACTION_KEY,
            *LEAGUE_WEEK_KEY,
            field_path.alias("field"),
            nvl2("inner_field", "inner_value", "value").alias("value"),
        )
        .dropna(subset="value")
    )

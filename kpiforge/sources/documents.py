"""Raw exported log documents flattened into the event-log shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.json import is_json
from kpiforge.functions.times import utc_timestamp

# The export's fixed schema: one JSON document per row, tagged with its database.
RAW_DOCUMENT_SCHEMA = "database string, doc string"
TEXT_FIELDS = ("_id", "time", "reason", "collectionName", "nid")


def flatten_documents(docs: DataFrame, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of raw documents.

    A document is loaded when it parses as a JSON object with a string ``_id``. Its
    top-level text fields are copied exactly (JSON null and absence give NULL),
    ``contents`` is kept as JSON text, other fields are ignored and ``timestamp`` is
    the load time. Everything else goes to rejects with the raw text.
    """
    parsed = docs.select("database", "doc", F.try_parse_json("doc").alias("v"))
    id_type = F.schema_of_variant(F.variant_get("v", "$._id", "variant"))
    usable = (
        is_json(F.col("doc"))
        & F.col("v").isNotNull()
        & F.schema_of_variant("v").startswith("OBJECT")
        & F.coalesce(id_type == F.lit("STRING"), F.lit(False))
    )
    good = parsed.filter(usable)
    rows = good.select(
        "database",
        F.variant_get("v", "$._id", "string").alias("_id"),
        utc_timestamp(loaded_at).alias("timestamp"),
        F.variant_get("v", "$.time", "string").alias("time"),
        F.variant_get("v", "$.reason", "string").alias("reason"),
        F.variant_get("v", "$.collectionName", "string").alias("collectionName"),
        F.variant_get("v", "$.nid", "string").alias("nid"),
        F.to_json(F.variant_get("v", "$.contents", "variant")).alias("contents"),
    )
    rejects = parsed.filter(~usable).select("database", "doc")
    return rows, rejects

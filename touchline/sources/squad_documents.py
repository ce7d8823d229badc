"""Parse and validate squad documents, the JSON responses from the game's squad service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import with_columns_computed_once
from touchline.functions.picks import is_full_squad
from touchline.operators.ranking import first_per_key
from touchline.operators.squad_history import MANAGER_WEEK
from touchline.sources.outputs import OutputPaths
from touchline.sources.tables import with_manager_state

OK = "ok"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
BAD_PICKS = "bad_picks"
BAD_TRANSFERS = "bad_transfers"

# The limit is read as a variant to distinguish a null, which is allowed, from a value of the wrong type.
_DOCUMENT_SCHEMA = (
    f"struct<picks:{schemas.PICKS_TYPE},transfers:struct<limit:variant,bank:int>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_managers(
    spark: SparkSession, path: str, outputs: OutputPaths | None = None
) -> DataFrame:
    """Read a folder of JSON Lines files and return the latest document for each manager.

    Unparseable fields become null. Lines without a manager id or season are dropped, and quarantined if ``outputs``
    is given.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
    document = F.from_json("line", schemas.to_ddl(schemas.MANAGERS))
    parsed = with_columns_computed_once(
        lines.filter(F.trim("line") != ""), document=document
    )
    reason = F.coalesce(
        *[
            F.when(F.isnull(f"document.{key}"), f"missing {key}")
            for key in ("manager_id", "season")
        ]
    )
    if outputs:
        outputs.quarantine(
            "squads", parsed.select("path", "line", reason.alias("reason")).dropna()
        )
    documents = parsed.filter(reason.isNull()).select("document.*", "line")
    return with_manager_state(
        first_per_key(documents, ["manager_id"], [F.desc("fetched_at"), "line"]).drop(
            "line"
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body, adding ``picks``, ``free_transfers``, ``bank_tenths`` and a validation ``outcome``.

    The outcome identifies the first failed check: the HTTP status, the JSON, the 15 picks or the
    transfer allowance. Also supports streaming DataFrames.
    """
    body = F.col("body")
    document = F.transform(
        F.array(F.from_json(body, _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)),
        _non_variant_fields,
    )[0]
    with_sentinel = responses.withColumn("marker", F.xxhash64(body).cast("string"))
    parsed = with_columns_computed_once(
        with_sentinel,
        document=document,
        well_formed=_is_single_json_object(body, F.col("marker")),
    )
    fields = {
        name: F.col("document")[name]
        for name in ("picks", "free_transfers", "bank_tenths")
    }
    outcome = (
        F.when(~F.col("http_status").eqNullSafe(200), HTTP_ERROR)
        .when(~F.col("well_formed"), BAD_JSON)
        .when(~is_full_squad(fields["picks"]), BAD_PICKS)
        .when(
            fields["bank_tenths"].isNull() | ~F.col("document.limit_ok"), BAD_TRANSFERS
        )
        .otherwise(OK)
    )
    return parsed.withColumns(fields | {"outcome": outcome}).drop(
        "document", "well_formed", "marker"
    )


def _non_variant_fields(document: Column) -> Column:
    """Return a document's fields as a struct without the variant, which must never become part of a column.

    Spark estimates a variant at 2 KB. Once such a column is dropped, the planner greatly underestimates the size
    of the rows, and a join broadcasts all responses.
    """
    limit = document["transfers"]["limit"]
    free_transfers = F.when(
        F.schema_of_variant(limit) == "BIGINT", limit.try_cast("int")
    )
    return F.struct(
        document["picks"].alias("picks"),
        free_transfers.alias("free_transfers"),
        document["transfers"]["bank"].alias("bank_tenths"),
        (limit.isNull() | F.is_variant_null(limit) | free_transfers.isNotNull()).alias(
            "limit_ok"
        ),
    )


def _is_single_json_object(body: Column, sentinel: Column) -> Column:
    """Return whether ``body`` is exactly one JSON object, with no trailing content.

    Spark stops parsing after the first value, so a sentinel is appended to the body and the parser must reach it.
    The sentinel is a hash of the body, so the body cannot contain it.
    """
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"end_of_body":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(
        wrapped, "array<struct<end_of_body:string>>", _STRICT_JSON_OPTIONS
    )
    is_sentinel = F.transform(
        items,
        lambda item: F.when(item.isNotNull(), item["end_of_body"].eqNullSafe(sentinel)),
    )
    return is_sentinel.eqNullSafe(F.lit([False, True]))


def has_squad() -> Column:
    """Return whether a parsed response has a full 15-player squad, even if its transfer allowance is invalid."""
    return F.col("outcome").isin(OK, BAD_TRANSFERS)


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep those that contain a full squad. Duplicates are not removed."""
    return (
        parse_responses(responses)
        .filter(has_squad())
        .drop("body", "http_status", "outcome")
    )


def get_latest_documents(parsed_responses: DataFrame) -> DataFrame:
    """Return each manager's most recently fetched response in the ``managers`` schema, plus its ``response_id``."""
    latest = first_per_key(
        parsed_responses, ["manager_id"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    transfers = F.struct(
        F.col("free_transfers").alias("limit"), F.col("bank_tenths").alias("bank")
    )
    return latest.withColumn("transfers", transfers).select(
        *schemas.MANAGERS, "response_id"
    )


def get_weekly_squads(responses: DataFrame) -> DataFrame:
    """Return each manager's squad per gameweek, taken from the latest usable response."""
    return first_per_key(
        filter_usable_responses(responses), MANAGER_WEEK, [F.desc("response_id")]
    )

"""Resolve landed responses to one outcome per request.

Retries and later fetches can produce several responses for a request. The latest one determines
the outcome: 'failed' if the status is not 200, 'malformed' if the body does not match the schema
for its kind, otherwise 'ok'. There is no fallback to an earlier response when the latest is bad.

Bodies are decoded map-side, and each task selects the latest response before the shuffle. Only
typed values are shuffled, and a request contributes at most one row per task however often it was
repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.statuses import IS_FAILURE
from viewledger.operators.groups import top_n_per_group
from viewledger.sources.bodies import BODY_SCHEMAS

REQUEST_KEY_COLUMNS = ("kind", "channel_id", "data_date", "request_key")
RESPONSE_ORDER = ("fetched_at", "attempt", "response_id")

IS_OK = "outcome = 'ok'"
IS_NOT_OK = "outcome <> 'ok'"


def _outcome_sql(is_valid: str) -> str:
    return f"CASE WHEN {IS_FAILURE} THEN 'failed' WHEN {is_valid} THEN 'ok' ELSE 'malformed' END"


def decode_responses(
    responses: DataFrame, kind: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode every response of one kind, replacing its body with an outcome and ``entries``.

    ``entries`` is null unless the outcome is 'ok'. It contains all fields in the kind's schema, or
    only ``fields`` if given. The whole body is validated either way.
    """
    schema = BODY_SCHEMAS[kind]
    document_expr = f"{schema.parsed('body')} AS document"
    return (
        responses.filter(f"kind = '{kind}'")
        .selectExpr(
            *REQUEST_KEY_COLUMNS, *RESPONSE_ORDER, "status", "error", document_expr
        )
        .selectExpr("*", f"{_outcome_sql(schema.is_valid('document'))} AS outcome")
        .selectExpr(
            "* EXCEPT (document)",
            f"IF({IS_OK}, {schema.entries('document', fields)}, NULL) AS entries",
            *(
                f"CAST(document.{key} AS string) AS {name}"
                for name, key in schema.texts.items()
            ),
        )
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each request, given decoded responses of a single kind."""
    newest_first = [F.desc(name) for name in RESPONSE_ORDER]
    # Sorting is fastest with the highest-cardinality column first. Omit kind, which is constant.
    partition_cols = ("request_key", "data_date", "channel_id")
    return top_n_per_group(responses, partition_cols, newest_first).drop(
        "place", "fetched_at", "attempt"
    )


def resolve_requests(
    responses: DataFrame, kind: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest response, outcome and decoded ``entries`` for each request of one kind."""
    return latest_responses(decode_responses(responses, kind, fields))


def request_outcomes(responses: DataFrame, with_bodies: bool = True) -> DataFrame:
    """Return the latest response, response count and outcome for each request.

    If ``with_bodies`` is true, ``rejected_body`` holds the latest body of each request that is not
    'ok'. A body of an unknown kind has no schema to validate against and counts as malformed.
    """
    validation_cases = " ".join(
        f"""WHEN '{kind}' THEN exists(array({schema.parsed("body")}),
                                      document -> {schema.is_valid("document")})"""
        for kind, schema in BODY_SCHEMAS.items()
    )
    outcomes = (
        responses.selectExpr(
            "*", f"{_outcome_sql(f'CASE kind {validation_cases} END')} AS outcome"
        )
        .selectExpr(
            *REQUEST_KEY_COLUMNS,
            *RESPONSE_ORDER,
            "status",
            "error",
            "outcome",
            f"IF({with_bodies} AND {IS_NOT_OK}, body, NULL) AS rejected_body",
        )
        .distinct()
    )
    latest_expr = f"max(struct({', '.join(RESPONSE_ORDER)}, status, error, outcome, rejected_body))"
    return (
        outcomes.groupBy(*reversed(REQUEST_KEY_COLUMNS))
        .agg(F.expr(latest_expr).alias("deciding"), F.count("*").alias("responses"))
        .selectExpr(
            *REQUEST_KEY_COLUMNS,
            "deciding.response_id",
            "deciding.status",
            "deciding.error",
            "responses",
            "deciding.outcome",
            "deciding.rejected_body",
        )
    )

"""Identity and response paths read out of the nested JSON columns.

``userIdentity`` is parsed once with an explicit struct schema; Catalyst
prunes the parse to the paths a query actually selects.  JSON null and absent
paths both give SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.schema import IDENTITY_SCHEMA

_UI = "__ui"


def identity(ev: DataFrame) -> DataFrame:
    """Add the identity columns the investigations use.

    ``userType`` (``ui.type``), ``userName``, ``accessKeyId``, ``userArn``
    (``ui.arn``), ``roleName`` (``ui.sessionContext.sessionIssuer.userName``)
    and ``issuerArn`` (``ui.sessionContext.sessionIssuer.arn``).  Those that the
    frame has already, as an ingested table does, stay as they are: a filter on
    them reaches the table's files.
    """
    paths = {
        "userType": "type", "userName": "userName", "accessKeyId": "accessKeyId", "userArn": "arn",
        "roleName": "sessionContext.sessionIssuer.userName", "issuerArn": "sessionContext.sessionIssuer.arn",
    }
    schema = IDENTITY_SCHEMA.simpleString()
    return ev.selectExpr(
        *[f"`{c}`" for c in ev.columns], f"from_json(userIdentity, '{schema}') AS {_UI}"
    ).selectExpr(
        *[f"`{c}`" for c in ev.columns],
        *[f"{_UI}.{path} AS {name}" for name, path in paths.items() if name not in ev.columns],
    )


def principal() -> Column:
    """The acting principal: the issuing role's ARN for an assumed-role
    session, otherwise the identity's own ARN.  Needs :func:`identity`."""
    return F.when(F.col("userType") == "AssumedRole", F.col("issuerArn")).otherwise(
        F.col("userArn")
    )


def response_error_code() -> Column:
    """``responseElements.errorCode`` as text (NULL when absent or null)."""
    return F.get_json_object(F.col("responseElements"), "$.errorCode")


def record_error_code() -> Column:
    """The record's top-level ``errorCode`` (not part of the 17 fields)."""
    return F.get_json_object(F.col("raw_record"), "$.errorCode")


def error_code() -> Column:
    """The record's own error code, or else the one in its response."""
    return F.coalesce(record_error_code(), response_error_code())

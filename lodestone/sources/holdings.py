"""Schema-checked reading of broker account and position records.

Records are read against declared schemas: a field the schema does not know
is an error (the broker changed its layout, and silently dropping data would
hide it), a missing optional field reads as NULL, and nested values (the
exchange list of a position, the parent record of an account) are kept
intact.  Records that lack their identifiers are quarantined, not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ACCOUNT_DDL = (
    "id STRING, accountId STRING, accountVan STRING, accountTitle STRING, displayName STRING, "
    "accountAlias STRING, accountStatus BIGINT, currency STRING, type STRING, tradingType STRING, "
    "faclient BOOLEAN, clearingStatus STRING, covestor BOOLEAN, "
    "parent STRUCT<mmc: ARRAY<STRING>, accountId: STRING, isMParent: BOOLEAN, isMChild: BOOLEAN, "
    "isMultiplex: BOOLEAN>, desc STRING")

POSITION_DDL = (
    "acctId STRING, conid BIGINT, contractDesc STRING, assetClass STRING, position DOUBLE, "
    "mktPrice DOUBLE, mktValue DOUBLE, currency STRING, avgCost DOUBLE, avgPrice DOUBLE, "
    "realizedPnl DOUBLE, unrealizedPnl DOUBLE, exchs STRING, expiry STRING, putOrCall STRING, "
    "multiplier DOUBLE, strike DOUBLE, exerciseStyle STRING, undConid BIGINT, "
    "conExchMap ARRAY<STRING>, baseMktValue DOUBLE, baseMktPrice DOUBLE, baseAvgCost DOUBLE, "
    "baseAvgPrice DOUBLE, baseRealizedPnl DOUBLE, baseUnrealizedPnl DOUBLE, name STRING, "
    "lastTradingDay STRING, `group` STRING, sector STRING, sectorGroup STRING, ticker STRING, "
    "undComp STRING, undSym STRING, fullName STRING, pageSize BIGINT, model STRING")

ACCOUNT_IDS = ("accountId",)
POSITION_IDS = ("acctId", "conid")


def account_schema() -> StructType:
    """The declared account layout (15 fields)."""
    return StructType.fromDDL(ACCOUNT_DDL)


def position_schema() -> StructType:
    """The declared position layout (37 fields)."""
    return StructType.fromDDL(POSITION_DDL)


class SchemaMismatch(ValueError):
    """Landed records carry fields that the declared schema does not know."""


def _conformed(name: str, found, declared) -> F.Column:
    """A field in its declared type; the fields of a nested record are matched by name."""
    if not (isinstance(found, StructType) and isinstance(declared, StructType)):
        return F.col(name).cast(declared)
    extra = sorted(set(found.names) - set(declared.names))
    if extra:
        raise SchemaMismatch(f"unknown fields {extra} in {name}")
    inner = [(_conformed(f"{name}.`{f.name}`", found[f.name].dataType, f.dataType) if f.name in found.names
              else F.lit(None).cast(f.dataType)).alias(f.name) for f in declared.fields]
    return F.when(F.col(name).isNotNull(), F.struct(*inner))


def conform(records: DataFrame, schema: StructType) -> DataFrame:
    """Records in the declared layout: unknown fields raise, missing ones read as NULL."""
    known = {f.name for f in schema.fields}
    extra = [c for c in records.columns if c not in known]
    if extra:
        raise SchemaMismatch(f"unknown fields {extra}")
    present = set(records.columns)
    cols = [(_conformed(f"`{f.name}`", records.schema[f.name].dataType, f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return records.select(*cols)


def _has_ids(ids) -> F.Column:
    ok = F.lit(True)
    for c in ids:
        col = F.col(c)
        ok = ok & col.isNotNull() & (col.cast("string") != "")
    return ok


def checked(records: DataFrame, schema: StructType, ids) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)``: conformed records split by whether they carry every id."""
    conformed = conform(records, schema)
    flag = _has_ids(ids)
    accepted = conformed.where(flag)
    quarantined = (conformed.where(~flag)
                   .withColumn("reason", F.lit("missing_identifier")))
    return accepted, quarantined

"""Parsing and validation of price estimate requests."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions import json
from lintel.functions.numbers import PLAIN_DECIMAL
from lintel.operators.frames import repartition_for_parallelism, with_columns_once
from lintel.plans.market.titles import UNKNOWN_COMPOUND
from lintel.session import set_conf_if_unset
from lintel.sources.inputs import read_table

NUMBER_FIELDS = ("area", "bedrooms", "bathrooms", "is_ready")
NAME_FIELDS = ("location", "property_type", "compound")
DEFAULTS = {"is_ready": 0.0, "compound": UNKNOWN_COMPOUND}


def _parse_number(text: Column, quoted: Column) -> Column:
    """Parse a JSON number or plain decimal string, returning null unless it is finite and non-negative."""
    number = text.try_cast("double")
    return F.when(
        (~quoted | text.rlike(PLAIN_DECIMAL)) & number.between(0, sys.float_info.max),
        number,
    )


def _name(text: Column, quoted: Column) -> Column:
    return F.when(quoted, text)


def _parse_fields(
    fields: Sequence[str], parser: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of the body's ``fields`` parsed with ``parser``, using defaults for missing fields."""

    def extract_field(field: str) -> Column:
        return F.struct(
            F.try_variant_get("document", f"$.{field}", "string").alias("text"),
            json.is_string("document", f"$.{field}").alias("quoted"),
            F.lit(DEFAULTS.get(field)).alias("default"),
        )

    def parse_or_default(raw_field: Column) -> Column:
        return F.when(raw_field["text"].isNull(), raw_field["default"]).otherwise(
            parser(raw_field["text"], raw_field["quoted"])
        )

    # One expression per field would make a generated method too long for the JVM to compile.
    return F.transform(F.array(*map(extract_field, fields)), parse_or_default)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, a rejection ``reason`` and the parsed fields (null if rejected)."""
    set_conf_if_unset(requests.sparkSession, json.ALLOW_DUPLICATE_KEYS_SETTING)
    body = F.col("body")
    field_exprs = {field: f"numbers[{i}]" for i, field in enumerate(NUMBER_FIELDS)}
    field_exprs |= {field: f"names[{i}]" for i, field in enumerate(NAME_FIELDS)}
    null_checks = ", ".join(
        f"IF({expr} IS NULL, '{field}', NULL)" for field, expr in field_exprs.items()
    )
    return (
        with_columns_once(
            requests, document=F.when(body.rlike(r"\A\s*\{"), json.document(body))
        )
        .transform(
            with_columns_once,
            numbers=_parse_fields(NUMBER_FIELDS, _parse_number),
            names=_parse_fields(NAME_FIELDS, _name),
        )
        .withColumn("unusable", F.expr(f"nullif(concat_ws(', ', {null_checks}), '')"))
        .selectExpr(
            *(name for name in requests.columns if name != "body"),
            "CASE WHEN document IS NULL THEN 'malformed' WHEN unusable IS NULL THEN 'ok' ELSE 'invalid' END AS status",
            "IF(document IS NULL, 'the body is not a JSON object', 'missing or unusable: ' || unusable) AS reason",
            *(
                f"IF(unusable IS NULL, {expr}, NULL) AS {field}"
                for field, expr in field_exprs.items()
            ),
        )
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the price requests, deduplicating retries."""
    return parse_requests(
        repartition_for_parallelism(
            read_table(spark, data_dir, "price_requests")
        ).distinct()
    )

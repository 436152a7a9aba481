"""Lookup maps for encoding categorical features, fitted on training rows only."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal
from lintel.functions.statistics import smoothed_mean
from lintel.operators.frames import create_local_dataframe, with_size_stats
from lintel.operators.joins import with_lookup_value
from lintel.operators.ranking import with_row_number
from lintel.plans.market.titles import COMPOUND_SMOOTHING, UNKNOWN_COMPOUND

LOCATION_SMOOTHING = 10

# Encoding map name -> name of the form choice list populated from its keys.
CHOICE_LISTS = {
    "location": "locations",
    "type_index": "property_types",
    "compound": "compounds",
}


def _encoding_keys() -> dict[str, Column]:
    """Return the lookup key expression for each encoding map, by map name."""
    return {
        "location": F.col("location"),
        "loc_type": F.concat("location", F.lit("_"), "property_type"),
        "compound": F.col("compound"),
        "location_count": F.col("location"),
        "type_index": F.col("property_type"),
        "global_mean": F.lit("all"),
    }


def fit_encoding_maps(train: DataFrame) -> DataFrame:
    """Fit all encoding maps and return them as one table of ``map_name, map_key, train_rows, value``.

    Rows are pre-aggregated once by location, property type and compound, and every map is rolled up from the result.
    """
    group_totals = train.groupBy("location", "property_type", "compound").agg(
        F.count("*").alias("train_rows"), F.sum("log_price").alias("total")
    )
    key_structs = (
        F.struct(F.lit(name).alias("map_name"), key.alias("map_key"))
        for name, key in _encoding_keys().items()
    )
    key_totals = (
        group_totals.select(F.inline(F.array(*key_structs)), "train_rows", "total")
        .groupBy("map_name", "map_key")
        .agg(F.sum("train_rows").alias("train_rows"), F.sum("total").alias("total"))
    )

    # The model uses a fixed set of property types, so they are safe to collect to the driver.
    mean_log_price, property_types = train.selectExpr(
        "avg(log_price)", "sort_array(collect_set(property_type))"
    ).first()
    map_name = F.col("map_name")
    row_count = F.col("train_rows")
    global_mean = F.lit(mean_log_price)
    smoothing_weight = F.when(map_name == "compound", COMPOUND_SMOOTHING).otherwise(
        LOCATION_SMOOTHING
    )
    encoded_value = (
        F.when(map_name == "global_mean", global_mean)
        .when(map_name == "location_count", row_count)
        .when(
            map_name == "type_index",
            F.array_position(
                nested_literal(property_types, "array<string>"), F.col("map_key")
            )
            - 1,
        )
        .otherwise(
            smoothed_mean(F.col("total"), row_count, global_mean, smoothing_weight)
        )
    )
    return key_totals.select(
        "map_name", "map_key", "train_rows", encoded_value.alias("value")
    )


class Encodings:
    """Applies stored encoding maps. Size statistics let Spark broadcast only the maps that are small enough."""

    def __init__(self, maps: DataFrame):
        self.maps = maps
        self._by_name: dict[str, DataFrame] = {}

    def _map(self, name: str) -> DataFrame:
        """Return one map with its own size statistics, so a large map doesn't prevent broadcasting the small ones."""
        if name not in self._by_name:
            self._by_name[name] = with_size_stats(
                self.maps.filter(F.col("map_name") == name).select("map_key", "value")
            )
        return self._by_name[name]

    @cached_property
    def _fallbacks(self) -> dict[str, float]:
        predicate = f"map_name = 'global_mean' OR (map_name = 'compound' AND map_key = '{UNKNOWN_COMPOUND}')"
        return dict(self.maps.filter(predicate).select("map_name", "value").collect())

    @property
    def global_mean(self) -> float | None:
        """The mean log price of the training rows; ``None`` if there were none."""
        return self._fallbacks.get("global_mean")

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode ``location``, ``property_type`` and ``compound`` as five features, with defaults for unseen values."""
        keys = _encoding_keys()
        for feature, map_name, default in (
            ("location_encoded", "location", self.global_mean),
            ("loc_type_encoded", "loc_type", self.global_mean),
            (
                "compound_encoded",
                "compound",
                self._fallbacks.get("compound", self.global_mean),
            ),
            ("location_count", "location_count", 1.0),
            ("property_type_enc", "type_index", -1.0),
        ):
            df = with_lookup_value(
                df, keys[map_name], self._map(map_name), feature, F.lit(default)
            )
        return df

    def choices(self) -> DataFrame:
        """Return the model's categories as ``list_name, position, value``, with the unknown compound listed first."""
        list_name = F.try_element_at(
            nested_literal(CHOICE_LISTS, "map<string,string>"), "map_name"
        )
        categories = self.maps.select(
            list_name.alias("list_name"), F.col("map_key").alias("value")
        )
        is_compound = F.col("list_name") == "compounds"
        known_categories = categories.dropna().filter(
            ~(is_compound & (F.col("value") == UNKNOWN_COMPOUND))
        )
        ranked = with_row_number(known_categories, ["list_name"], "value").select(
            "list_name",
            (F.col("position") + is_compound.cast("int")).cast("int").alias("position"),
            "value",
        )
        return ranked.union(
            create_local_dataframe(
                self.maps.sparkSession,
                [("compounds", 1, UNKNOWN_COMPOUND)],
                ranked.schema,
            )
        )

"""Monthly house price indices: hedonic (controlling for location, type and size) and repeat-sales (same ad)."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.basics import to_year_month
from lintel.functions.places import UNKNOWN_LOCATION
from lintel.operators.frames import repartition_for_parallelism
from lintel.operators.joins import with_lookup_value
from lintel.plans.lakehouse.history import AD_KEY, get_valid_observations
from lintel.plans.pricing.frame import model_rows
from lintel.schemas import SEGMENT_KEY
from lintel.sources.inputs import read_tables
from lintel.sources.warehouse import Warehouse

# With the equations scaled to about 1, eigenvalues up to this tolerance mark directions the data cannot identify.
SINGULARITY_TOLERANCE = 1e-11
_INDEX_SCHEMA = (
    "scope string, region string, month string, n_listings bigint, price_index double"
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_normal_equations(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Sum the cross ``product`` of each ``row`` and ``column`` variable per market, centred on the segment means.

    The variables are one dummy per month, ``size`` and ``price``. Centring within segments absorbs the segment
    fixed effects, so the number of equations grows with the number of months, not the number of segments.
    """
    log_area = F.log1p("area")
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    cells = listings.groupBy(*SEGMENT_KEY, "month").agg(
        F.count("*").alias("n"),
        F.avg(log_area).alias("x"),
        F.avg("log_price").alias("y"),
        F.var_pop(log_area).alias("xx"),
        F.covar_pop(log_area, "log_price").alias("xy"),
    )
    total = F.sum("n").over(segment_window)
    centred = {
        name: F.col(name) - F.sum(F.col(name) * F.col("n")).over(segment_window) / total
        for name in ("x", "y")
    }
    month_counts = F.collect_list(F.struct("month", "n")).over(segment_window)
    cells = cells.withColumns({**centred, "total": total, "months": month_counts})
    entries_sql = """inline(concat(
        array(
            (month AS row, 'size' AS column, n * x AS product, 0L AS listings),
            (month AS row, 'price' AS column, n * y AS product, n AS listings),
            ('size' AS row, month AS column, n * x AS product, 0L AS listings),
            ('size' AS row, 'size' AS column, n * (xx + x * x) AS product, 0L AS listings),
            ('size' AS row, 'price' AS column, n * (xy + x * y) AS product, 0L AS listings)
        ),
        transform(months, other -> (
            month AS row, other.month AS column,
            n * (int(month = other.month) - other.n / total) AS product, 0L AS listings
        ))
    ))"""
    return _aggregate_by_market(cells, entries_sql, gazetteer)


def _aggregate_by_market(
    cells: DataFrame, entries_sql: str, gazetteer: DataFrame
) -> DataFrame:
    """Roll up the normal-equation entries of each ``location`` to regional and national level."""
    return (
        with_lookup_value(
            cells,
            F.col("location"),
            gazetteer.select("location", "region"),
            "own",
            F.lit(UNKNOWN_LOCATION),
        )
        .selectExpr("own", entries_sql)
        .selectExpr(
            "*",
            "inline(array(('region' AS scope, own AS region), ('total' AS scope, 'ALL' AS region)))",
        )
        .groupBy("scope", "region", "row", "column")
        .agg(F.sum("product").alias("product"), F.sum("listings").alias("listings"))
    )


def _solve_market_index(equations: pa.Table) -> pa.Table:
    """Solve for one market's index. It is null where a month's effect relative to the first is not identifiable."""
    entries = {
        (entry["row"], entry["column"]): entry for entry in equations.to_pylist()
    }
    months = sorted({row for row, _ in entries} - {"size"})
    counts = np.array([entries[month, "price"]["listings"] for month in months])
    unknowns = [*months, "size"]
    augmented_matrix = np.array(
        [
            [
                entries.get((r, c), {"product": 0})["product"]
                for c in [*unknowns, "price"]
            ]
            for r in unknowns
        ]
    )

    scale = np.sqrt(
        [*counts, max(augmented_matrix[-1, -2], SINGULARITY_TOLERANCE * counts.sum())]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        augmented_matrix[:, :-1] / np.outer(scale, scale)
    )
    range_basis = eigenvectors[:, eigenvalues > SINGULARITY_TOLERANCE]
    null_basis = eigenvectors[:, eigenvalues <= SINGULARITY_TOLERANCE] / scale[:, None]
    effects = (
        range_basis
        @ (
            range_basis.T
            @ (augmented_matrix[:, -1] / scale)
            / eigenvalues[eigenvalues > SINGULARITY_TOLERANCE]
        )
        / scale
    )
    is_unidentified = np.linalg.norm(
        null_basis[:-1] - null_basis[0], axis=1
    ) > 1e-6 / np.minimum(scale[:-1], scale[0])
    index = pa.array(100 * np.exp(effects[:-1] - effects[0]), mask=is_unidentified)
    market_keys = {name: equations[name][: len(months)] for name in ("scope", "region")}
    return pa.table(
        {**market_keys, "month": months, "n_listings": counts, "price_index": index}
    )


def price_index(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fit a hedonic index per region and overall, regressing log price on log area and segment and month effects."""
    return (
        _build_normal_equations(listings, gazetteer)
        .groupBy("scope", "region")
        .applyInArrow(_solve_market_index, _INDEX_SCHEMA)
    )


def fit_repeat_sales_index(
    observations: DataFrame, gazetteer: DataFrame, max_ratio: float
) -> DataFrame:
    """Fit the changes in each ad's log price as differences of monthly effects, per region and overall.

    An ad's last price in a month is paired with that of its previous observed month (Bailey, Muth and Nourse 1963).
    A pair is kept if location and area are unchanged and the price changed by at most a factor of ``max_ratio``;
    larger changes are assumed to be typos or deposits. ``n_pairs`` counts the pairs that begin or end in a month.
    """
    latest_observation = F.max(
        F.struct("scraped_at", "record_id", "location", "area", "price")
    ).alias("now")
    price_changes = (
        observations.filter("scraped_at IS NOT NULL AND price > 0")
        .groupBy(*AD_KEY, to_year_month("scraped_at").alias("month"))
        .agg(latest_observation)
        .withColumn(
            "before", F.lag("now").over(Window.partitionBy(*AD_KEY).orderBy("month"))
        )
        .filter("now.location = before.location AND now.area = before.area")
        .filter(
            F.expr("greatest(now.price, before.price) / least(now.price, before.price)")
            <= max_ratio
        )
        .groupBy(
            "now.location", to_year_month("before.scraped_at").alias("earlier"), "month"
        )
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(ln(now.price / before.price)) AS change"),
        )
    )
    entries_sql = """inline(array(
        (month AS row, month AS column, double(n) AS product, 0L AS listings),
        (month AS row, earlier AS column, double(-n) AS product, 0L AS listings),
        (month AS row, 'price' AS column, change AS product, n AS listings),
        (earlier AS row, earlier AS column, double(n) AS product, 0L AS listings),
        (earlier AS row, month AS column, double(-n) AS product, 0L AS listings),
        (earlier AS row, 'price' AS column, -change AS product, n AS listings)
    ))"""
    by_market = _aggregate_by_market(price_changes, entries_sql, gazetteer).groupBy(
        "scope", "region"
    )
    return by_market.applyInArrow(_solve_market_index, _INDEX_SCHEMA).withColumnRenamed(
        "n_listings", "n_pairs"
    )


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a monthly price index for the country and each region, adjusted for changes in the listing mix."""
    listings, gazetteer = read_tables(spark, data_dir, "listings", "places")
    index = price_index(
        model_rows(listings, to_year_month("listed_at").alias("month")), gazetteer
    )
    return Warehouse.of(spark).table("gold_price_index").overwrite(index)


def repeat_listing_index(
    spark: SparkSession, data_dir: str, max_ratio: float = 2.0
) -> DataFrame:
    """Publish a monthly asking-price index from repeatedly observed ads, for the country and each region."""
    raw, aliases, gazetteer = read_tables(
        spark, data_dir, "raw_listings", "place_aliases", "places"
    )
    index = fit_repeat_sales_index(
        get_valid_observations(repartition_for_parallelism(raw), aliases),
        gazetteer,
        max_ratio,
    )
    return Warehouse.of(spark).table("gold_repeat_index").overwrite(index)

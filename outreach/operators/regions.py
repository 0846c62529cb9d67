"""Helpers for processing all regions with one row per member.

Regions have their own rules and target lists, but share the member tables and the delivery log.
Jobs therefore keep one row per member through all joins and store region-specific values in
*regional arrays*: columns with one element per configured region. `explode_regions` expands them
into rows at the end, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.settings import Region, Settings


def build_regional_array(
    settings: Settings, value_fn: Callable[[Region], Column]
) -> Column:
    """Build an array column by applying `value_fn` to each configured region."""
    return F.array(*map(value_fn, settings.regions))


def explode_regions(df: DataFrame, settings: Settings) -> DataFrame:
    """Explode each row into one row per `region`, with that region's element of each array column."""
    region_values = {
        name: F.get(name, "position")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    regions = F.posexplode(F.lit(settings.region_names)).alias("position", "region")
    return df.select(regions, "*").withColumns(region_values).drop("position")


def resolve_region_value(
    settings: Settings, value_fn: Callable[[Region], Column]
) -> Column:
    """Return the result of `value_fn` for the region named in the row's `region` column."""
    return F.coalesce(
        *(F.when(F.col("region") == r.name, value_fn(r)) for r in settings.regions)
    )


def is_in_provinces(region: Region) -> Column:
    return F.col("province").isin(*region.provinces)


def home_region(settings: Settings) -> Column:
    """Return the name of the first region that contains the row's `province`, or null."""
    return F.coalesce(*(F.when(is_in_provinces(r), r.name) for r in settings.regions))

"""Location type lookups for identifying ATMs and transaction channels."""

from pyspark.sql import DataFrame

from starmart.functions.text import matches_label, normalize_label
from starmart.sources.raw import Sources


def atm_locations(locations: DataFrame, location_types: DataFrame) -> DataFrame:
    """Return the `location_id` of every location of type ATM."""
    atm_types = location_types.filter(matches_label("name", "ATM"))
    return locations.join(atm_types, "location_type_id", "left_semi").select(
        "location_id"
    )


def read_atm_locations(sources: Sources) -> DataFrame:
    """Read the ATM location ids from the source tables."""
    return atm_locations(sources["bank_locations"], sources["location_types"])


def with_channel(
    df: DataFrame, locations: DataFrame, location_types: DataFrame
) -> DataFrame:
    """Add `channel`, the normalized location type name; null if the location, its type or the name is unknown."""
    channels = location_types.select(
        "location_type_id", normalize_label("name").alias("channel")
    )
    enriched = df.join(
        locations.select("location_id", "location_type_id"), "location_id", "left"
    )
    return enriched.join(channels, "location_type_id", "left").drop("location_type_id")

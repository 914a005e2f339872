"""Fuzzy matching of misspelt city names against the city lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct

from waybill.functions.names import normalise_name
from waybill.operators.joins import lookup_join
from waybill.operators.similarity import edit_distance_join
from waybill.sources.storage import checkpoint


def suggest_city_names(
    history: DataFrame, cities: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unknown city name, its `mentions` and its best match within `max_distance`, if any.

    Names are compared by edit distance, ignoring accents, case and surrounding spaces. Ties are
    resolved to the first city by name and flagged in `is_tied`.
    """
    city_mentions = history.select(
        explode(array("origin_city", "destination_city")).alias("city")
    )
    unknown_cities = checkpoint(
        lookup_join(
            city_mentions.dropna(), cities.select("city"), ["city"], "left_anti"
        )
        .groupBy(col("city").alias("raw_city"))
        .agg(count("*").alias("mentions"))
        .withColumn("raw_form", normalise_name(col("raw_city")))
    )
    known_cities = checkpoint(
        cities.select("city").distinct().withColumn("form", normalise_name(col("city")))
    )
    best_matches = (
        edit_distance_join(
            unknown_cities, known_cities, "raw_form", "form", max_distance
        )
        .groupBy("raw_city")
        .agg(
            F.min(struct("distance", "city")).alias("nearest"),
            F.max(struct(-col("distance"), "city")).alias("last_of_nearest"),
        )
    )
    return unknown_cities.join(best_matches, "raw_city", "left").select(
        "raw_city",
        "mentions",
        col("nearest.city").alias("suggested_city"),
        "nearest.distance",
        (col("nearest.city") != col("last_of_nearest.city")).alias("is_tied"),
    )

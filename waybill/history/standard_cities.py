"""The standard European network, used when no city tables are provided."""

from pyspark.sql import DataFrame, SparkSession

from waybill import domain, schemas

# Cities served in each pricing region. The regions are commercial, not geographic.
_CITIES_BY_REGION = {
    domain.WEST: (
        "Amsterdam",
        "Antwerp",
        "Basel",
        "Berlin",
        "Birmingham",
        "Brussels",
        "Cologne",
        "Cork",
        "Dublin",
        "Edinburgh",
        "Frankfurt",
        "Geneva",
        "Hamburg",
        "London",
        "Luxembourg City",
        "Lyon",
        "Manchester",
        "Marseille",
        "Munich",
        "Paris",
        "Rotterdam",
        "Vienna",
        "Zurich",
    ),
    domain.SOUTH: (
        "Athens",
        "Barcelona",
        "Florence",
        "Lisbon",
        "Madrid",
        "Milan",
        "Naples",
        "Porto",
        "Rome",
        "Seville",
        "Thessaloniki",
        "Turin",
        "Valencia",
    ),
    domain.NORTH: (
        "Aarhus",
        "Ankara",
        "Belgrade",
        "Bergen",
        "Bratislava",
        "Brno",
        "Bucharest",
        "Budapest",
        "Cluj-Napoca",
        "Copenhagen",
        "Debrecen",
        "Gdańsk",
        "Gothenburg",
        "Helsinki",
        "Istanbul",
        "Izmir",
        "Kaunas",
        "Košice",
        "Kraków",
        "Ljubljana",
        "Novi Sad",
        "Oslo",
        "Plovdiv",
        "Podgorica",
        "Prague",
        "Riga",
        "Sarajevo",
        "Skopje",
        "Sofia",
        "Split",
        "Stockholm",
        "Tallinn",
        "Tampere",
        "Tartu",
        "Tirana",
        "Vilnius",
        "Warsaw",
        "Zagreb",
    ),
}


def standard_cities(spark: SparkSession) -> DataFrame:
    """Return the standard network's `city` and `region`, as a city list or a region lookup."""
    rows = [
        (city, region)
        for region, cities in _CITIES_BY_REGION.items()
        for city in cities
    ]
    return spark.createDataFrame(rows, schemas.REGION_MEMBER)

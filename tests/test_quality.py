import unicodedata

import pytest

from tests.support import (
    assert_rows_equal,
    edit_distance,
    create_df,
    get_sample_data_dir,
    make_shipment,
    fetch_sql_rows,
)
from waybill import schemas
from waybill.quality import queries, repair, rules


def normalise_name(name):
    unaccented_chars = [
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    ]
    return "".join(unaccented_chars).lower().strip(" ")


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_city_name_repair_matches_brute_force(
    spark, awkward_dir, empty_dir, either_route, kind
):
    dataset_dir = {
        "sample": get_sample_data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[kind]
    normalised_cities = {
        city: normalise_name(city)
        for (city,) in fetch_sql_rows(dataset_dir, "FROM city_list")
    }
    unknown_names_sql = """
        SELECT name, count(*)
        FROM (SELECT unnest([origin_city, destination_city]) AS name FROM shipping_history)
        WHERE name NOT IN (FROM city_list) GROUP BY name
    """
    expected = []
    for name, occurrences in fetch_sql_rows(dataset_dir, unknown_names_sql):
        normalised = normalise_name(name)
        candidates = {
            city: key
            for city, key in normalised_cities.items()
            if abs(len(key) - len(normalised)) <= 2
        }
        distances = [
            (edit_distance(normalised, key), city) for city, key in candidates.items()
        ]
        distance, city = min(
            [pair for pair in distances if pair[0] <= 2], default=(None, None)
        )
        expected.append((name, occurrences, city, distance))
    assert_rows_equal(queries.city_name_repair(spark, dataset_dir), expected)


def test_invalid_rows_are_quarantined_with_violated_rules(spark, lakehouse):
    duplicate = make_shipment("PKG-000002")
    invalid = make_shipment(
        "pkg-3", destination_city="Oslo", status=None, shipping_cost=12.99
    )
    rules.validate(
        create_df(
            spark, [make_shipment(), duplicate, duplicate, invalid], schemas.HISTORY
        ),
        lakehouse,
    )
    assert_rows_equal(
        lakehouse.read("rule_quarantine"),
        [
            *[(*duplicate, ["id_repeated"])] * 2,
            (*invalid, ["id_format", "missing_value", "same_city", "tariff_band"]),
        ],
    )


def test_text_columns_are_repaired_where_possible(spark, either_route):
    cities = create_df(spark, [("Oslo",), ("Paris",), ("Kraków",)], schemas.CITY)
    region_members = create_df(
        spark, [("Paris", "EU_WEST"), ("Paros", "EU_SOUTH")], schemas.REGION_MEMBER
    )

    # The misspellings are synthetic. Paros is not in the city list but has a region, so it must not change.
    dirty = make_shipment(
        origin_city=" OSLO", destination_city="Krakoww", status="in transit"
    )
    repaired = make_shipment(
        destination_city="Kraków", region="EU_NORTH", status="In-Transit"
    )
    unrepairable = make_shipment(
        origin_city=None, destination_city="Atlantis", status="Returned"
    )
    valid_unlisted = make_shipment(destination_city="Paros", region="EU_SOUTH")
    rows = [dirty, dirty, unrepairable, valid_unlisted, make_shipment(region=None)]
    assert_rows_equal(
        repair.repaired_history(
            create_df(spark, rows, schemas.HISTORY), cities, region_members
        ),
        [
            *[(*repaired, "origin_city,destination_city,region,status", "")] * 2,
            *[
                (*unrepairable, "", "destination_city"),
                (*valid_unlisted, "", ""),
                (*make_shipment(), "region", ""),
            ],
        ],
    )


def test_placeholders_ties_and_weak_matches_are_flagged_for_review(spark):
    city_names = [
        "Oslo",
        "Hull",
        "Ay",
        "Bonn",
        "Bern",
        "Bergen",
        "Bergun",
        "Unknowe",
        "Rome",
    ]
    # The misspellings are synthetic.
    unresolved_rows = [
        make_shipment(destination_city=c)
        for c in ("NULL", "", "Born", "Bergan", "unknown", "Rom")
    ]
    cities = create_df(spark, [(city,) for city in city_names], schemas.CITY)
    history = create_df(spark, unresolved_rows, schemas.HISTORY)
    region_members = create_df(spark, [], schemas.REGION_MEMBER)
    expected = [(*row, "", "destination_city") for row in unresolved_rows]
    assert_rows_equal(
        repair.repaired_history(history, cities, region_members), expected
    )


def test_repair_preserves_all_rows_and_passthrough_columns(spark, data_dir):
    passthrough_cols = [
        "package_id",
        "weight_kg",
        "shipping_cost",
        "shipped_at",
        "account_id",
    ]
    expected = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(passthrough_cols)} FROM shipping_history"
    )
    assert_rows_equal(
        queries.shipping_history_repair(spark, data_dir).select(*passthrough_cols),
        expected,
    )

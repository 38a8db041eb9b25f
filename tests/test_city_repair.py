"""City, state and region repair from the city directory, against a plain Python version."""

from __future__ import annotations

from grocerlens.functions.text import fold_text
from grocerlens.operators import quality
from tests.helpers import orders

# A made-up directory: two cities that fold to the same key are ambiguous.
DIRECTORY = [
    ("Inamagiri", "Tamil Nadu", "South"),
    ("Aravaiyur", "Tamil Nadu", "West"),
    ("Vakonam", "Kerala", "South"),
    ("Selam", "Tamil Nadu", "North"),
    ("SELAM ", "Tamil Nadu", "East"),
]

# Made-up order rows with the variants seen in real feeds, plus odd rows.
ROWS = [
    {"order_id": "A1", "city": "Inámágiri", "region": "South", "state": "TN"},
    {"order_id": "A2", "city": "  Aravaiyur", "region": "East", "state": None},
    {"order_id": "A3", "city": "VAKONAM", "region": None, "state": "KL"},
    {"order_id": "A4", "city": "Vakonam", "region": "South", "state": "Kerala"},
    {"order_id": "A5", "city": "Nowhere", "region": "North", "state": "X"},
    {"order_id": "A6", "city": None, "region": "South", "state": None},
    {"order_id": "A7", "city": "selam", "region": "North", "state": "TN"},
    {"order_id": "A8", "city": "Aravai  yur", "region": "West", "state": "TN"},
    {"order_id": "A8", "city": "Aravai  yur", "region": "West", "state": "TN"},
]


def expected_rows() -> list[tuple]:
    by_key: dict[str, list[tuple]] = {}
    for entry in DIRECTORY:
        by_key.setdefault(fold_text(entry[0]), []).append(entry)
    out = []
    for row in ROWS:
        city, state, region = row["city"], row["state"], row["region"]
        matches = by_key.get(fold_text(city), []) if city is not None else []
        if len(matches) == 1:
            new_city, new_state, new_region = matches[0]
            out.append((row["order_id"], new_city, new_state, new_region, True, new_city != city, new_region != region))
        else:
            out.append((row["order_id"], city, state, region, False, False, False))
    return sorted(out, key=str)


def test_repair_matches_python(spark):
    directory = spark.createDataFrame(DIRECTORY, "city string, state string, region string")
    got = quality.city_region_repair(orders(spark, ROWS), directory)
    assert got.columns[-3:] == ["city_known", "city_repaired", "region_repaired"]
    rows = got.select(
        "order_id", "city", "state", "region", "city_known", "city_repaired", "region_repaired"
    ).collect()
    assert sorted((tuple(r) for r in rows), key=str) == expected_rows()


def test_every_order_row_is_kept(spark):
    directory = spark.createDataFrame(DIRECTORY, "city string, state string, region string")
    assert quality.city_region_repair(orders(spark, ROWS), directory).count() == len(ROWS)

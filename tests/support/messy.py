"""Generate synthetic source data with far more quality issues than real data.

Values are drawn from very small sets, so ties, nulls, duplicates and boundary dates are common.
"""

from __future__ import annotations

from random import Random

from starmill.model.entities import ENTITIES, Entity
from starmill.model.table import ColumnSpec
from tests.support.rows import Row, make_customer, line, order, make_shipper

_ROW_COUNTS = {"orders": 700, "order_details": 1600, "shippers": 12, "categories": 8}
_DEFAULT_ROW_COUNT = 90

_RECENT_DATES = ["2025-07-28", "2025-07-29", "2025-07-29", "2025-07-30", "2025-07-30"]
_EARLIER_DATES = [
    "2021-01-31",
    "2022-01-01",
    "2023-02-28",
    "2023-07-31",
    "2024-02-29",
    "2024-07-31",
    "2024-08-01",
    "2024-12-31",
    "2025-01-30",
    "2025-01-31",
    "2025-06-01",
    "2025-06-30",
    "2025-07-01",
]
_EDGE_CASE_DATES = [
    "1900-01-01",
    "1937-01-01",
    "2025-07-31",
    "2025-08-01",
    "2099-12-31",
    "2100-01-01",
    "2205-03-14",
]
_COUNTRIES = [
    "Norland",
    "NORLAND",
    "norland",
    "Norland ",
    "Éstia",
    "éstia",
    "Юг",
    "юг",
    "",
]

_VALUES_BY_COLUMN = {
    "order_id": range(400),
    "customer_id": ["", "a", "A", "Ä", "A ", *(f"C{number}" for number in range(25))],
    "employee_id": range(1, 30),
    "reports_to": range(1, 34),
    "product_id": range(1, 25),
    "supplier_id": range(1, 30),
    "category_id": range(1, 6),
    "shipper_id": range(1, 4),
    "ship_via": [1, 1, 1, 2, 2, 2, 3, 3, 4],
    "country": _COUNTRIES,
    "ship_country": [*_COUNTRIES, "Farland", "farland"],
    "region": ["", "North", "IncorrectRegion", "incorrectregion"],
    "phone": [
        "000",
        "",
        *(f"5{separator}{number}" for number in range(20) for separator in ". \t"),
    ],
    "received_date": _EARLIER_DATES + 2 * _RECENT_DATES + ["2025-07-31"],
}
_VALUES_BY_TYPE = {
    "string": ["", "x", "X", " x", "é", "NA", "a.b c", "w" * 70],
    "binary": [b"", b"\x01", b"\xff"],
    "int": [-2, 0, 1, 1, 3],
    "date": 3 * (_EARLIER_DATES + 2 * _RECENT_DATES) + _EDGE_CASE_DATES,
    "decimal(12,2)": ["0.00", "0.01", "2.01", "19.99", "-1.01"],
    "decimal(5,4)": ["0", "0.5", "0.125", "1", "1.5"],
}


def make_messy_rows(seed: int) -> dict[str, list[Row]]:
    """Generate rows for all eight source tables, keyed by entity name."""
    rng = Random(seed)

    def generate_value(field: ColumnSpec) -> object:
        if not field.required and field.name != "received_date" and rng.random() < 0.1:
            return None
        return rng.choice(
            _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.type]
        )

    def generate_rows(entity: Entity) -> list[Row]:
        fields, rows = entity.source.fields, []
        for _ in range(_ROW_COUNTS.get(entity.name, _DEFAULT_ROW_COUNT)):
            if rows and rng.random() < 0.3:
                updated_fields = rng.sample(fields[len(entity.key) :], rng.randrange(3))
                rows.append(
                    rng.choice(rows)
                    | {field.name: generate_value(field) for field in updated_fields}
                )
            else:
                rows.append({field.name: generate_value(field) for field in fields})
        return rows

    return {entity.name: generate_rows(entity) for entity in ENTITIES}


def with_skewed_order(rows_by_entity: dict[str, list[Row]]) -> dict[str, list[Row]]:
    """Add a skewed order that accounts for over half of all order lines.

    A third of its lines are duplicates, and the order has one correction.
    """
    order_values = {"customer_id": "HUGE", "ship_via": 9, "order_date": "2025-07-29"}
    extra_rows = {
        "customers": [
            make_customer("HUGE"),
            make_customer("HUGE", city="Nice", last_update="2025-07-30"),
        ],
        "shippers": [make_shipper(9)],
        "orders": [
            order(1000, **order_values),
            order(1000, **order_values, freight="9.00", received_date="2025-07-29"),
        ],
        "order_details": [
            line(1000, max(product_id, 1)) for product_id in range(-600, 1200)
        ],
    }
    return {
        name: rows + extra_rows.get(name, []) for name, rows in rows_by_entity.items()
    }

"""Gold layer: load the star schema from silver. Each table starts once its inputs are ready."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from starmill.model.entities import (
    CATEGORIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starmill.model.run import Run
from starmill.model.star import (
    COUNTRY_DIM,
    CUSTOMER_TOTALS,
    CUSTSEGMENT_DIM,
    DATE_DIM,
    GOLD_TABLES,
    ORDERS_FACT,
)
from starmill.model.table import Table
from starmill.plans import dimensions, fact, gates, segments
from starmill.runtime.parallel import Step
from starmill.sources.warehouse import Transaction

# Identifies the step that fails a strict load on constraint violations in the dimensions.
DIMENSION_GATE = "dimension gate"


def steps(
    txn: Transaction,
    run: Run,
    tables: Sequence[Table] = GOLD_TABLES,
    strict: bool = False,
) -> list[Step]:
    """Build the steps that merge the dimensions, fact and segments in order and validate keys.

    If `strict`, a constraint violation in a dimension fails the load before the fact is built.
    """

    def build_dimension_step(
        dimension: dimensions.Dimension, *dependencies: Table
    ) -> Step:
        load = partial(dimensions.load_dimension, txn, run.day, dimension)
        return Step(dimension.table, load, dependencies)

    def build_key_check_step(*tables_to_check: Table) -> Step:
        return Step(
            tables_to_check,
            partial(gates.require_sound_keys, txn, tables_to_check),
            tables_to_check,
        )

    country_sources = [entity.silver for entity in dimensions.COUNTRY_COLUMNS]
    load_steps = [
        Step(DATE_DIM, partial(dimensions.load_calendar, txn)),
        Step(
            COUNTRY_DIM,
            partial(dimensions.load_countries, txn, run.day),
            country_sources,
        ),
        build_dimension_step(dimensions.CUSTOMER, COUNTRY_DIM),
        build_dimension_step(dimensions.EMPLOYEE, COUNTRY_DIM),
        build_dimension_step(dimensions.SUPPLIER, COUNTRY_DIM),
        build_dimension_step(
            dimensions.PRODUCT, SUPPLIERS.silver, PRODUCTS.silver, CATEGORIES.silver
        ),
        build_dimension_step(dimensions.SHIPPER, SHIPPERS.silver),
    ]
    dimension_tables = [step.makes for step in load_steps]
    validation_step = Step(
        DIMENSION_GATE,
        partial(gates.refuse_breaches, txn, run, dimension_tables),
        dimension_tables,
    )
    load_steps += [
        validation_step,
        Step(
            ORDERS_FACT,
            partial(fact.load, txn, run.day),
            [*dimension_tables, DIMENSION_GATE, ORDERS.silver, ORDER_DETAILS.silver],
        ),
        Step(CUSTOMER_TOTALS, partial(fact.load_customer_totals, txn), [ORDERS_FACT]),
        Step(CUSTSEGMENT_DIM, partial(segments.load, txn, run.day), [CUSTOMER_TOTALS]),
    ]
    target_tables = [*tables, CUSTOMER_TOTALS] if ORDERS_FACT in tables else tables
    return [
        *(
            step
            for step in load_steps
            if step.makes in target_tables or (strict and step is validation_step)
        ),
        build_key_check_step(*dimension_tables),
        build_key_check_step(ORDERS_FACT),
        build_key_check_step(CUSTSEGMENT_DIM),
    ]

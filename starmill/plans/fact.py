"""The order-line fact table: one row per order, product and version."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from starmill.functions.dates import (
    OPEN_END_DATE,
    to_date_key,
    in_calendar,
    from_date_key,
)
from starmill.functions.money import line_revenue
from starmill.functions.status import delivery_status
from starmill.model.entities import ORDER_DETAILS, ORDERS
from starmill.model.star import COUNTRY_DIM, CUSTOMER_TOTALS, ORDERS_FACT, UNKNOWN_KEY
from starmill.operators.bitmaps import build_bitmap, flag_in_bitmap
from starmill.operators.frames import union_all
from starmill.operators.joins import (
    MAX_BROADCAST_IDS,
    broadcast_ids_if_small,
    lookup,
    semi_join_any,
)
from starmill.operators.merge import (
    CLOSED,
    close_versions,
    pack_stored_rows,
    supersede_versions,
    merge_scd2_on_change,
)
from starmill.operators.numbering import assign_keys
from starmill.operators.skew import KeyDistribution, are_many, range_partitioned_join
from starmill.operators.totals import update_totals
from starmill.plans.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SHIPPER,
    Dimension,
    with_country_id,
)
from starmill.runtime.parallel import run_in_parallel
from starmill.runtime.staging import stage
from starmill.sources.warehouse import Transaction, Snapshot

GRAIN = ("order_id", "source_product_id")
DATES = ("order_date", "required_date", "shipped_date")
MEASURES = ("unit_price", "quantity", "discount", "revenue")

# A change in any of these columns creates a new SCD2 version. The ids are surrogate keys, so a new
# dimension version also creates a new version of every fact row that references the old one.
TRACKED_COLUMNS = (
    "customer_id",
    "employee_id",
    "shipper_id",
    "product_id",
    "country_id",
    *DATES,
    "shipping_cost",
    "unit_price",
    "quantity",
    "discount",
)

_HEADER_DIMENSIONS = (CUSTOMER, EMPLOYEE, SHIPPER)


def prepare_order_headers(orders: DataFrame) -> DataFrame:
    """Keep silver orders with order and required dates in the calendar; add delivery status."""
    order_date, required_date, shipped_date = (col(name) for name in DATES)
    valid_orders = orders.filter(
        in_calendar(order_date) & in_calendar(required_date)
    ).withColumns(
        {
            "delivery_status": delivery_status(order_date, required_date, shipped_date),
            "shipped_date": when(in_calendar(shipped_date), shipped_date).otherwise(
                OPEN_END_DATE
            ),
        }
    )
    return valid_orders.withColumnsRenamed(
        {"ship_via": "shipper_id", "freight": "shipping_cost"}
    )


def prepare_order_lines(lines: DataFrame) -> DataFrame:
    """Select the fact columns from silver order lines and compute their revenue."""
    price, quantity, discount = (
        col(name) for name in ("unit_price", "quantity", "discount")
    )
    return lines.select(
        "order_id",
        col("product_id").alias("source_product_id"),
        price,
        quantity,
        discount,
        line_revenue(price, quantity, discount).alias("revenue"),
    )


def join_order_lines(
    headers: DataFrame,
    lines: DataFrame,
    distribution: KeyDistribution,
    passthrough: DataFrame | None = None,
) -> DataFrame:
    """Join order headers to their lines. An order without lines gets one row with zero measures.

    Any `passthrough` rows are included in the output by `range_partitioned_join`, which requires
    `distribution.suits_ranges`.
    """
    if passthrough is not None:
        rows = range_partitioned_join(
            lines, headers, "order_id", "right", passthrough, distribution.ranges
        )
    elif distribution.is_even:
        rows = headers.join(lines, "order_id", "left")
    else:
        # A skewed key cannot be split on the nullable side of an outer join.
        empty_orders = headers.join(
            lines.select("order_id").distinct(), "order_id", "anti"
        )
        rows = distribution.join(lines, headers).unionByName(
            empty_orders, allowMissingColumns=True
        )
    zero_filled_measures = {
        f.name: expr(f"coalesce({f.name}, CAST(0 AS {f.type}))")
        for f in ORDERS_FACT.pick(*MEASURES)
    }
    return rows.withColumns(zero_filled_measures)


def snapshot(
    state: Snapshot,
    orders: DataFrame,
    lines: DataFrame,
    distribution: KeyDistribution,
    passthrough: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows from the given current silver orders and lines.

    An order is dropped if its customer or shipper has no current dimension version. An employee or
    product without one maps to the unknown member. See `join_order_lines` for `passthrough`.
    """
    headers = with_country_id(prepare_order_headers(orders), "ship_country", state)
    for dimension in (CUSTOMER, SHIPPER, EMPLOYEE):
        headers = _with_surrogate_key(headers, state, dimension)
    headers = headers.withColumns(
        {
            "valid_from": col("order_date"),
            **{name: to_date_key(col(name)) for name in DATES},
        }
    )
    stored_columns = (name for name in ORDERS_FACT.columns if name in headers.columns)
    headers = headers.select(*stored_columns).drop("valid_to")
    rows = join_order_lines(
        headers,
        _with_product_key(prepare_order_lines(lines), state),
        distribution,
        passthrough,
    )
    # Compute revenue after the joins so that the column is not shuffled.
    return _with_revenue(rows).fillna({"product_id": UNKNOWN_KEY})


def _with_revenue(rows: DataFrame) -> DataFrame:
    revenue = line_revenue(col("unit_price"), col("quantity"), col("discount"))
    return rows.withColumn("revenue", revenue)


def _with_product_key(rows: DataFrame, state: Snapshot) -> DataFrame:
    return _with_surrogate_key(
        rows.selectExpr("*", "source_product_id AS product_id"), state, PRODUCT
    )


def _with_surrogate_key(
    rows: DataFrame, state: Snapshot, dimension: Dimension
) -> DataFrame:
    """Replace a natural key with the surrogate key of its current dimension version."""
    natural_key = dimension.natural_id
    surrogate_key = dimension.table.surrogate
    key_mapping = _select_key_mapping(state.current(dimension.table), state, dimension)
    joined = lookup(
        rows, key_mapping, natural_key, "left" if dimension.unknown_member else "inner"
    )
    return joined.withColumn(
        natural_key, expr(f"coalesce({surrogate_key}, {UNKNOWN_KEY})")
    ).drop(surrogate_key)


def _select_key_mapping(
    versions: DataFrame, state: Snapshot, dimension: Dimension
) -> DataFrame:
    """Select the natural and surrogate keys of the given dimension versions."""
    key_mapping = versions.select(dimension.natural_id, dimension.table.surrogate)
    return broadcast_ids_if_small(key_mapping, state.added_rows(dimension.table))


def _changed_ids(state: Snapshot, dimension: Dimension, since: int) -> DataFrame:
    """Return the natural keys whose current version was added after load `since`."""
    ids = state.current(dimension.table, since=since).select(dimension.natural_id)
    return broadcast_ids_if_small(ids, state.added_rows(dimension.table, since))


def _surrogate_key_changes(
    state: Snapshot, dimension: Dimension, since: int
) -> DataFrame:
    """Return the old and new surrogate keys of each natural key changed after load `since`.

    `_then` holds the old key, or null if there was none, and `_now` holds the new key.
    """
    surrogate_key = dimension.table.surrogate
    existed_before = f"count_if({CLOSED}) = count_if(NOT {CLOSED})"
    changes_by_id = state.changes(dimension.table, since).groupBy(dimension.natural_id)
    return changes_by_id.agg(
        expr(f"if({existed_before}, min({surrogate_key}), NULL) AS _then"),
        F.max(surrogate_key).alias("_now"),
    )


def _inserted_ids(state: Snapshot, dimension: Dimension, since: int) -> DataFrame:
    """Return the natural keys whose first version was added after load `since`."""
    ids = (
        _surrogate_key_changes(state, dimension, since)
        .filter("_then IS NULL")
        .select(dimension.natural_id)
    )
    return broadcast_ids_if_small(ids, state.added_rows(dimension.table, since))


def find_affected_orders(
    state: Snapshot,
    since: int,
    get_ids: Callable[[Snapshot, Dimension, int], DataFrame] = _changed_ids,
) -> DataFrame:
    """Return the ids of orders whose fact rows may have changed after load `since`.

    An order is affected if its header or lines changed, or if `get_ids` returns its customer,
    employee or shipper. By default, `get_ids` returns the dimension members with a new version.
    """
    orders = state.current(ORDERS.silver).withColumnRenamed("ship_via", "shipper_id")
    dimension_ids = {d.natural_id: get_ids(state, d, since) for d in _HEADER_DIMENSIONS}
    silver_changes = [
        state.added(ORDERS.silver, since),
        state.added(ORDER_DETAILS.silver, since),
    ]
    affected_ids = (
        rows.select("order_id")
        for rows in (*silver_changes, semi_join_any(orders, dimension_ids))
    )
    return union_all(affected_ids).distinct()


def _find_stale_orders(state: Snapshot) -> DataFrame:
    """Return the ids of updated orders whose fact rows may reflect an earlier header version.

    Either the current version is not eligible for the fact table, or some version has a shipped
    date outside the calendar, where a new date can change the status but no tracked column.
    """
    versions = state.changes(ORDERS.silver)
    closed_count = sum(part.closed for part in state.parts(ORDERS.silver))
    if not closed_count:
        return versions.select("order_id").limit(0)
    updated_ids = broadcast_ids_if_small(
        versions.filter(CLOSED).select("order_id"), closed_count
    )
    orders = lookup(state.read(ORDERS.silver), updated_ids, "order_id", "semi")
    orders = orders.withColumnRenamed("ship_via", "shipper_id")
    order_date_valid, required_date_valid, shipped_date_valid = (
        in_calendar(col(name)) for name in DATES
    )
    is_eligible = order_date_valid & required_date_valid
    for dimension in (CUSTOMER, SHIPPER):
        key_mapping = _select_key_mapping(
            state.current(dimension.table), state, dimension
        )
        orders = lookup(orders, key_mapping, dimension.natural_id, "left")
        is_eligible &= col(dimension.table.surrogate).isNotNull()
    is_valid = shipped_date_valid & (is_eligible | ~col(ORDERS.silver.flag))
    return orders.filter(~is_valid.eqNullSafe(True)).select("order_id")


def _rows_to_compare(state: Snapshot) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the current silver orders, silver lines and fact rows to check for changes.

    The initial load uses all rows. An incremental load uses all lines of affected orders, plus
    individual lines whose product has a new version. These are staged so that the lines and the
    fact table are each scanned only once.
    """
    orders, lines, stored = map(
        state.current, (ORDERS.silver, ORDER_DETAILS.silver, ORDERS_FACT)
    )
    since = state.last_load(ORDERS_FACT)
    if not since:
        return orders, lines, stored
    affected_orders = stage(find_affected_orders(state, since))
    changed_products = _changed_ids(state, PRODUCT, since)
    order_flags = affected_orders.selectExpr("order_id", "true AS _listed")

    def stage_affected_rows(rows: DataFrame, product_column: str) -> DataFrame:
        product_flags = changed_products.selectExpr(
            f"product_id AS {product_column}", "true AS _renewed"
        )
        flagged = lookup(
            lookup(rows, order_flags, "order_id", "left"),
            product_flags,
            product_column,
            "left",
        )
        return stage(
            flagged.filter("_listed OR _renewed").select(*rows.columns), compact=True
        )

    lines, stored = run_in_parallel(
        state.spark,
        [
            partial(stage_affected_rows, lines, "product_id"),
            partial(stage_affected_rows, stored, "source_product_id"),
        ],
    )
    order_ids = affected_orders.union(lines.select("order_id")).distinct()
    return lookup(orders, order_ids, "order_id"), lines, stored


def _with_latest_keys(stored: DataFrame, state: Snapshot, since: int) -> DataFrame:
    """Add a `_new_<id>` column per dimension with the newer version's key, or null if unchanged."""
    for dimension in _HEADER_DIMENSIONS:
        name = dimension.natural_id
        added_count = state.added_rows(dimension.table, since)
        key_changes = _surrogate_key_changes(state, dimension, since).selectExpr(
            "_then", f"_now AS _new_{name}"
        )
        stored = lookup(
            stored,
            broadcast_ids_if_small(key_changes, added_count),
            {name: "_then"},
            "left",
        )
    products = state.current(PRODUCT.table, since=since).selectExpr(
        "product_id AS source_product_id",
        f"{PRODUCT.table.surrogate} AS _new_product_id",
    )
    products = broadcast_ids_if_small(products, state.added_rows(PRODUCT.table, since))
    return lookup(stored, products, "source_product_id", "left")


def load(txn: Transaction, as_of: date) -> None:
    """Insert new order lines, and add SCD2 versions where values or dimension keys changed."""
    since = txn.last_load(ORDERS_FACT)
    if not since:
        txn.reset([CUSTOMER_TOTALS])
    if since and are_many(txn.added_rows(ORDERS_FACT)):
        changes = _compute_large_fact_changes(txn, since, as_of)
        is_clustered = True
    else:
        last_key = txn.last_key(ORDERS_FACT)
        changes, is_clustered = _compute_fact_changes(
            txn, *_rows_to_compare(txn), as_of, last_key
        )
    txn.merge(ORDERS_FACT, changes, gathered=is_clustered)


def _compute_large_fact_changes(txn: Transaction, since: int, as_of: date) -> DataFrame:
    """Compute the change set of a large fact table, clustered so that each task has few slices.

    Most rows change only because a dimension has a new version. They are copied with the new key
    within their partition. Only orders that changed directly, or that have a late-arriving
    customer, employee or shipper, are recomputed from silver. Those are selected with a bitmap
    filter to avoid shuffling the scanned tables.
    """
    order_ids = find_affected_orders(txn, since, _inserted_ids).union(
        _find_stale_orders(txn)
    )
    bitmap = stage(build_bitmap(order_ids, "order_id"))
    bitmap_row_count = bitmap.count()
    last_key = txn.last_key(ORDERS_FACT)
    orders, lines, stored = (
        flag_in_bitmap(
            txn.current(table), "order_id", bitmap, bitmap_row_count, "_listed"
        )
        for table in (ORDERS.silver, ORDER_DETAILS.silver, ORDERS_FACT)
    )
    orders, lines = (rows.filter("_listed").drop("_listed") for rows in (orders, lines))

    foreign_keys = [
        dimension.natural_id for dimension in (*_HEADER_DIMENSIONS, PRODUCT)
    ]
    is_outdated = " OR ".join(f"_new_{name} IS NOT NULL" for name in foreign_keys)
    affected = _with_latest_keys(stored, txn, since).filter(f"_listed OR {is_outdated}")
    affected = affected.selectExpr("*", "if(_listed, 0L, NULL) AS _new_key")
    lines, affected = run_in_parallel(
        txn.spark,
        [
            partial(stage, lines, compact=True),
            partial(assign_keys, affected, "_new_key", last_key),
        ],
    )

    outdated = affected.filter("NOT _listed")
    columns = ORDERS_FACT.columns
    key_updates = {name: f"coalesce(_new_{name}, {name})" for name in foreign_keys}
    key_updates[ORDERS_FACT.surrogate] = "_new_key"
    rekeyed = supersede_versions(
        outdated, columns, key_updates, as_of, ORDERS_FACT.flag
    )
    stored = affected.filter("_listed").select(*columns)
    recomputed, is_clustered = _compute_fact_changes(
        txn, orders, lines, stored, as_of, last_key + outdated.count()
    )
    return rekeyed.unionByName(
        recomputed if is_clustered else txn.gather(ORDERS_FACT, recomputed)
    )


def _compute_fact_changes(
    txn: Transaction,
    orders: DataFrame,
    lines: DataFrame,
    stored: DataFrame,
    as_of: date,
    last_key: int,
) -> tuple[DataFrame, bool]:
    """Return the change set for the given silver rows, and whether it is clustered by slice."""
    distribution = KeyDistribution(lines, "order_id")
    surrogate_key = ORDERS_FACT.surrogate
    current_flag = ORDERS_FACT.flag
    # For large inputs, one shuffle on order id ranges covers the join, comparison and clustering.
    use_ranges = distribution.suits_ranges
    incoming = snapshot(
        txn,
        orders,
        lines,
        distribution,
        pack_stored_rows(stored, GRAIN) if use_ranges else None,
    )
    # Defer derived columns so that they are neither shuffled nor staged. Defer the product key too
    # if there is no stored key to compare it with and its lookup needs no shuffle.
    defer_product_key = (
        not txn.added_rows(ORDERS_FACT)
        and txn.added_rows(PRODUCT.table) <= MAX_BROADCAST_IDS
    )
    deferred_columns = ["revenue", "product_id"] if defer_product_key else ["revenue"]
    tracked_columns = [name for name in TRACKED_COLUMNS if name not in deferred_columns]
    changes = merge_scd2_on_change(
        stored,
        incoming,
        GRAIN,
        tracked_columns,
        as_of,
        surrogate=surrogate_key,
        flag=current_flag,
        mixed=use_ranges,
    )
    keyed_changes = _with_revenue(
        assign_keys(changes.drop(*deferred_columns), surrogate_key, last_key)
    )
    if defer_product_key:
        keyed_changes = _with_product_key(keyed_changes, txn)

    # Close an order's zero-measure placeholder row when its first lines arrive. Only new lines are
    # valid from the order date, so this filter keeps the many updated lines out of the join.
    is_new = col("valid_from") == from_date_key(col("order_date"))
    new_lines = keyed_changes.filter(
        is_new & col(current_flag) & col("source_product_id").isNotNull()
    )
    orders_with_new_lines = new_lines.select("order_id").distinct()
    placeholders = stored.filter("source_product_id IS NULL").join(
        orders_with_new_lines, "order_id"
    )
    closed = close_versions(placeholders, as_of, current_flag)
    return (
        keyed_changes.unionByName(
            txn.gather(ORDERS_FACT, closed) if use_ranges else closed
        ),
        use_ranges,
    )


def load_customer_totals(txn: Transaction) -> None:
    """Incrementally update the per-customer totals from this load's fact changes."""
    totals = update_totals(
        txn.read(CUSTOMER_TOTALS),
        txn.written(ORDERS_FACT),
        partial(txn.current, ORDERS_FACT),
        key="customer_id",
        latest="order_date",
        count="fact_rows",
        amounts=["revenue"],
    )
    txn.replace(CUSTOMER_TOTALS, totals)


def resolve_natural_values(rows: DataFrame, state: Snapshot) -> DataFrame:
    """Resolve the surrogate keys in fact rows to natural keys, dates and country names."""
    input_columns = rows.columns
    for dimension in (CUSTOMER, EMPLOYEE, SHIPPER, PRODUCT):
        name, surrogate_key = dimension.natural_id, dimension.table.surrogate
        if dimension is PRODUCT and {name, "source_product_id"} <= set(input_columns):
            # `source_product_id` already holds the natural key, except for the unknown member.
            natural_id = expr(f"if({name} != {UNKNOWN_KEY}, source_product_id, {name})")
            rows = (
                rows.withColumn(surrogate_key, natural_id)
                .drop(name)
                .withColumnRenamed(surrogate_key, name)
            )
        elif name in input_columns:
            key_mapping = _select_key_mapping(
                state.added(dimension.table), state, dimension
            )
            rows = lookup(
                rows.withColumnRenamed(name, surrogate_key),
                key_mapping,
                surrogate_key,
                "left",
            ).drop(surrogate_key)
    if "country_id" in input_columns:
        rows = with_country_name(rows, state).drop("country_id")
    return rows.withColumns(
        {name: from_date_key(col(name)) for name in DATES if name in input_columns}
    )


def with_country_name(rows: DataFrame, state: Snapshot) -> DataFrame:
    """Add `country_name` by looking up `country_id` in the country dimension."""
    countries = state.added(COUNTRY_DIM).select("country_dim_key", "country_name")
    return lookup(rows, countries, {"country_id": "country_dim_key"}, "left")

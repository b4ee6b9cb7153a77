"""Management hierarchy reports that handle missing managers and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmill.analytics.sales import Sales
from starmill.functions.money import total
from starmill.model.table import TOTAL
from starmill.operators.graph import find_roots, roll_up


def resolve_reporting_chains(employees: DataFrame) -> DataFrame:
    """Return the root and depth of each employee's reporting chain.

    `employees` must have one row per `employee_id` and a `reports_to` column. `chain_end` is 'top'
    if the root has no manager, 'broken' if its manager is unknown, or 'cycle' if the chain loops.
    """
    roots = find_roots(
        employees.selectExpr("employee_id AS node", "reports_to AS parent")
    )
    is_dangling = col("dangling")
    return roots.select(
        col("node").alias("employee_id"),
        when(is_dangling, "broken")
        .when(~is_dangling, "top")
        .otherwise("cycle")
        .alias("chain_end"),
        col("root").alias("top_employee_id"),
        "depth",
    )


def compute_team_revenue(sales: Sales, employees: DataFrame) -> DataFrame:
    """Return each employee's own revenue and the total including direct and indirect reports."""
    orders_by_employee = sales.orders("employee_id", "revenue").groupBy("employee_id")
    employee_revenue = employees.join(
        orders_by_employee.agg(total("revenue").alias("revenue")), "employee_id", "left"
    )
    nodes = employee_revenue.selectExpr(
        "employee_id AS node",
        "reports_to AS parent",
        "1L AS members",
        f"CAST(coalesce(revenue, 0) AS {TOTAL}) AS revenue",
    )
    return roll_up(nodes, ["members", "revenue"]).selectExpr(
        "node AS employee_id",
        "total_members AS team_size",
        "revenue AS own_revenue",
        "total_revenue AS team_revenue",
    )

"""Table schema and partitioning definitions."""

from __future__ import annotations

from dataclasses import dataclass

PRICE_TYPE = "decimal(12,2)"
FRACTION = "decimal(5,4)"
REVENUE = "decimal(18,2)"
TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. Parquet enforces neither `width` nor `required`; loads audit both."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme, where `name` is the SQL expression for a row's partition value.

    It may contain an `{origin}` placeholder, computed by the SQL aggregate `origin` on first load.
    """

    name: str
    origin: str | None = None

    def counted_from(self, origin: int | None) -> str:
        return self.name.format(origin=origin or 0)


@dataclass(frozen=True)
class Table:
    """Definition of a table in a warehouse layer.

    `key` identifies a current row in tables whose rows can be superseded. `flag` is the validity
    flag column in tables that retain history (SCD Type 2). `surrogate` is the surrogate key column.
    `slicing` is the partition spec, set only for tables large enough to be partitioned.
    """

    layer: str
    name: str
    fields: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    flag: str | None = None
    surrogate: str | None = None
    slicing: PartitionSpec | None = None

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    def pick(self, *names: str) -> tuple[ColumnSpec, ...]:
        """Return the named fields in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


def partition_by_id_range(column: str, block_bits: int = 14) -> PartitionSpec:
    """Build a range partition spec on an integer id, naming each partition by its lower bound.
    Ids increase over time, so a daily load touches few partitions.

    A range spans one block of ids or about 1% of its distance from the origin, whichever is larger.
    This keeps the partition count in the thousands regardless of id count or sparsity. The origin
    is the start of the id range, ignoring outliers, so a high starting id makes no difference.
    """
    block = f"shiftright(bigint({column}), {block_bits})"
    block_offset = f"({block} - ({{origin}}))"
    dropped_bits = f"greatest(0, int(log2(abs({block_offset}) + 1)) - 6)"
    first_block = f"shiftleft(shiftright({block_offset}, {dropped_bits}), {dropped_bits}) + {{origin}}"
    return PartitionSpec(
        name=f"string(coalesce(shiftleft({first_block}, {block_bits}), 0))",
        origin=f"approx_percentile({block}, 0.02, 100)",
    )


ORDER_ID_PARTITIONING = partition_by_id_range("order_id")


def validity_columns(flag_column: str = "valid_flag") -> tuple[ColumnSpec, ...]:
    """Return the SCD Type 2 validity columns. `valid_to` is inclusive."""
    return (
        ColumnSpec("valid_from", "date"),
        ColumnSpec("valid_to", "date"),
        ColumnSpec(flag_column, "boolean"),
    )

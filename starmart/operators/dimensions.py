"""Derive dimensions from order lines and merge them across loads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import min_struct
from starmart.operators.columns import (
    select_contract,
    union_with_flag,
    union_by_name,
    with_constants,
)
from starmart.operators.dedupe import aggregate_by_key, dedupe_by_key, distinct_rows
from starmart.operators.joins import find_missing_members, lookup_join, null_safe_join
from starmart.operators.surrogate import assign_surrogate_keys
from starmart.scratch import materialize

LOCATION_KEYS = ("state", "country")


@dataclass(frozen=True, eq=False)
class Dimension:
    """Definition of a dimension derived from order lines.

    ``keys`` form the natural key and ``attributes`` describe a member; both are string columns of the order lines.
    ``constants`` are string literals and ``derived`` are SQL expressions over the attributes. ``first_loaded`` names
    the column for a member's initial load date, and ``surrogate`` names the generated integer key column.
    """

    name: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    constants: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    first_loaded: str | None = None
    surrogate: str | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def line_columns(self) -> tuple[str, ...]:
        return self.keys + self.attributes

    @property
    def types(self) -> dict[str, str]:
        """Column names and data types of the stored table, in schema order."""
        string_types = dict.fromkeys(
            [*self.line_columns, *self.constants, *self.derived], "string"
        )
        generated_types = {self.first_loaded: "date", self.surrogate: "bigint"}
        return string_types | {
            name: dtype for name, dtype in generated_types.items() if name
        }

    def complete(self, members: DataFrame, load_date: date | None = None) -> DataFrame:
        """Add the constant, derived and load date columns to rows that contain the keys and attributes."""
        new_cols = {
            name: F.expr(expression) for name, expression in self.derived.items()
        }
        if self.first_loaded:
            new_cols[self.first_loaded] = (
                F.lit(load_date) if load_date else F.current_date()
            )
        return with_constants(members, self.constants).withColumns(new_cols)

    def assign_keys(
        self, members: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        """Add the surrogate key, if the dimension has one, avoiding collisions with keys in ``stored``."""
        return (
            assign_surrogate_keys(members, self.keys, self.surrogate, stored)
            if self.surrogate
            else members
        )

    def one_row_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate order lines or a stored table by natural key, keeping the attributes that sort first."""
        return dedupe_by_key(df.select(*self.line_columns), self.keys)


def derive_dimension(
    dimension: Dimension, lines: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Build one row per distinct key and attribute combination. Keys with conflicting attributes get multiple rows."""
    return dimension.assign_keys(
        dimension.complete(distinct_rows(lines, dimension.line_columns), load_date)
    )


def find_new_members(
    dimension: Dimension,
    stored: DataFrame | None,
    lines: DataFrame,
    load_date: date | None = None,
) -> DataFrame:
    """Build a dimension row for each key in ``lines`` missing from ``stored``, using the attributes that sort first."""
    members = dimension.one_row_per_key(lines)
    if stored is not None:
        members = find_missing_members(materialize(members), stored, dimension.keys)
    return dimension.assign_keys(dimension.complete(members, load_date), stored)


def merge_dimension(
    dimension: Dimension,
    stored: DataFrame | None,
    lines: DataFrame,
    load_date: date | None = None,
) -> DataFrame:
    """Merge members from ``lines`` into ``stored``, returning one row per key so that fact joins do not fan out.

    The merge is insert-only and idempotent: existing members are never updated, and new members take the attributes
    that sort first. Stored rows and order lines are combined in a single aggregation.
    """
    if stored is None:
        return find_new_members(dimension, None, lines, load_date)
    stored = select_contract(stored, list(dimension.types))
    incoming_df = dimension.complete(lines.select(*dimension.line_columns), load_date)
    merged_df = dedupe_by_key(
        union_with_flag(incoming_df, stored, "_new"), dimension.keys, order_by=["_new"]
    )
    if dimension.surrogate:
        inserted_df = dimension.assign_keys(
            merged_df.filter("_new").drop(dimension.surrogate), stored
        )
        merged_df = union_by_name(merged_df.filter("NOT _new"), inserted_df)
    return merged_df.select(*dimension.types)


def update_attributes(
    dimension: Dimension, members: DataFrame, updates: DataFrame
) -> DataFrame:
    """``members`` with the attributes that ``descriptions``, one row per key, has for them. Generated columns stay."""
    new_values = updates.select(
        *dimension.keys, F.struct(*dimension.attributes).alias("_new")
    )

    def update_if_matched(values: Mapping[str, Column]) -> dict[str, Column]:
        return {
            name: F.when(F.isnull("_new"), F.col(name)).otherwise(value)
            for name, value in values.items()
        }

    return (
        null_safe_join(members, new_values, dimension.keys)
        .withColumns(
            update_if_matched(
                {name: F.col("_new")[name] for name in dimension.attributes}
            )
        )
        .withColumns(
            update_if_matched(
                {
                    name: F.expr(expression)
                    for name, expression in dimension.derived.items()
                }
            )
        )
        .drop("_new")
    )


def member_id_columns(dimension: Dimension) -> list[Column]:
    """Return the ``dimension``, ``member``, ``state`` and ``country`` ID columns for cross-dimension reports."""
    location_cols = (
        F.col(key) if key in dimension.keys else F.lit(None).cast("string").alias(key)
        for key in LOCATION_KEYS
    )
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.keys[0]).alias("member"),
        *location_cols,
    ]


def with_surrogate_key(
    dimension: Dimension, fact_df: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each fact row, or null if unmatched. The row count is preserved."""
    lookup_df = dedupe_by_key(stored, dimension.keys).select(
        *dimension.keys, dimension.surrogate
    )
    return lookup_join(fact_df, lookup_df, dimension.keys)


def get_latest_attributes(
    dimension: Dimension, stored: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each key's attributes from its latest order line by arrival time, falling back to the stored values.

    A null arrival time counts as the earliest, and ties go to the attributes that sort first. The ``action`` column
    marks each member as ``inserted``, ``updated`` or ``kept``.
    """
    incoming_df = lines.select(
        *dimension.line_columns, (-F.unix_micros("arrival_time")).alias("age")
    )
    sort_cols = ["age", *dimension.attributes]
    members = aggregate_by_key(
        union_with_flag(
            incoming_df, stored.select(*dimension.line_columns), "incoming"
        ),
        dimension.keys,
        min_struct(sort_cols, where=F.col("incoming")).alias("newest"),
        min_struct(sort_cols, where=~F.col("incoming")).alias("held"),
    )

    def extract_attributes(struct_col: Column) -> list[Column]:
        return [struct_col[name].alias(name) for name in dimension.attributes]

    stored_attrs = extract_attributes(F.col("held"))
    latest_attrs = extract_attributes(F.coalesce("newest", "held"))
    is_unchanged = F.struct(*stored_attrs) == F.struct(*latest_attrs)
    action = (
        F.when(F.isnull("held"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return members.select(*dimension.keys, *latest_attrs, action.alias("action"))

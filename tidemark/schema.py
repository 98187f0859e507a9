"""Table specifications.

A :class:`TableSpec` names the business key, the tracked (hashed) columns,
the audit columns that a changed match overwrites and the ones set only on
insert. The hash, merge and catch-up operators are driven by a spec, so they
work for any type-1 fact; only :data:`STOCK_FACT` knows the stock columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool
    role: str  # key, tracked, hash, mutable, insert_only
    comment: str = ""


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    hash_col: str
    partition_source: str
    partition_col: str = "PARTITION_DAY"
    comment: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def role(self, role: str) -> list[str]:
        return [c.name for c in self.columns if c.role == role]

    @property
    def keys(self) -> list[str]:
        return self.role("key")

    @property
    def sort_keys(self) -> list[str]:
        """The key columns in the order to sort by, numbers first.

        A sort settles most comparisons by the first eight bytes of its first column.
        Rows that share a short text there, as those of one site do, are compared whole."""
        return sorted(self.keys, key=lambda name: not isinstance(self.dtype(name), T.NumericType))

    @property
    def tracked(self) -> list[str]:
        return self.role("tracked")

    @property
    def insert_only(self) -> list[str]:
        return self.role("insert_only")

    @property
    def overwritten(self) -> list[str]:
        """Columns a changed match replaces: tracked, hash and mutable audit."""
        return [c.name for c in self.columns if c.role in ("tracked", "hash", "mutable")]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def serving(self) -> list[str]:
        """All columns except the internal hash, in table order."""
        return [c.name for c in self.columns if c.role != "hash"]

    def struct(self, with_comments: bool = True) -> T.StructType:
        return T.StructType(
            [
                T.StructField(
                    c.name,
                    c.dtype,
                    True,
                    {"comment": c.comment} if with_comments and c.comment else {},
                )
                for c in self.columns
            ]
        )

    def dtype(self, name: str) -> T.DataType:
        for c in self.columns:
            if c.name == name:
                return c.dtype
        raise KeyError(name)


_L, _S, _D, _TS, _B = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.BinaryType()

# The stock fact, in table order. Roles: key = business key, tracked = hashed
# in this order, hash = change-detection digest, mutable = audit overwritten on
# a changed match, insert_only = audit kept from the first insert.
STOCK_FACT = TableSpec(
    name="stock_fact",
    comment="Current state of distribution-centre stock records, one row per site, sequence, item and status.",
    hash_col="RECORD_TYPE1_HASHVALUE",
    partition_source="SOURCE_CREATED_DATE",
    columns=(
        Column("DISTRIBUTION_CENTER_SK", _L, True, "tracked", "Site surrogate key, -1 when no site version matches"),
        Column("DISTRIBUTION_CENTER_ID", _S, True, "key", "Site id, zero-padded to four characters"),
        Column("STOCK_SEQUENCE_NUM", _L, True, "key", "Stock sequence number, -1 when missing"),
        Column("ITEM_SK", _L, False, "tracked", "Item surrogate key valid at the update time"),
        Column("ITEM_ID", _S, True, "key", "Item code, 'Not Applicable' when missing"),
        Column("STOCK_STATUS", _S, True, "key", "Active, Reserve, On Way or Problem"),
        Column("PARENT_NAME", _S, False, "tracked", "Parent container name"),
        Column("PARENT_TYPE", _S, False, "tracked", "Parent container type: PL, RC or TT"),
        Column("STOCK_QTY", _L, False, "tracked", "Quantity on hand"),
        Column("ORIGINAL_QTY", _L, False, "tracked", "Original quantity"),
        Column("PICK_QTY", _L, False, "tracked", "Picked quantity"),
        Column("ALLOCATION_QTY", _L, False, "tracked", "Allocated quantity"),
        Column("LAST_PICK_DATE_SK", _L, False, "tracked", "Calendar key of the last pick"),
        Column("LAST_PICK_TIME_SK", _L, False, "tracked", "Time-of-day key of the last pick"),
        Column("LAST_PICK_DATETIME", _TS, False, "tracked", "Last pick time"),
        Column("FLAGS", _L, False, "tracked", "Record flags"),
        Column("LOCK_CODE", _S, False, "tracked", "Lock code"),
        Column("ADVANCED_SHIPPING_NOTICE", _S, False, "tracked", "Advanced shipping notice"),
        Column("PURCHASE_ORDER", _S, False, "tracked", "Purchase order"),
        Column("MERCHANDISE_GROUP", _S, False, "tracked", "Merchandise group"),
        Column("MERCHANDISE_TYPE", _S, False, "tracked", "Merchandise type"),
        Column("CASE_WEIGHT", _D, False, "tracked", "Case weight, 0.0 when missing"),
        Column("CASE_HEIGHT", _D, False, "tracked", "Case height, 0.0 when missing"),
        Column("CASE_WIDTH", _D, False, "tracked", "Case width, 0.0 when missing"),
        Column("CASE_LENGTH", _D, False, "tracked", "Case length, 0.0 when missing"),
        Column("EXPIRATION_DATE_SK", _L, False, "tracked", "Calendar key of the expiration"),
        Column("EXPIRATION_TIME_SK", _L, False, "tracked", "Time-of-day key of the expiration"),
        Column("EXPIRATION_DATETIME", _TS, False, "tracked", "Expiration time"),
        Column("UPDATED_DATE_SK", _L, False, "tracked", "Calendar key of the source update"),
        Column("UPDATED_TIME_SK", _L, False, "tracked", "Time-of-day key of the source update"),
        Column("UPDATED_DATETIME", _TS, False, "tracked", "Source update time"),
        Column("RECORD_TYPE1_HASHVALUE", _B, True, "hash", "SHA-256 of the tracked columns"),
        Column("BATCH_ID", _L, True, "mutable", "Batch that last changed the row, -1 for the history load"),
        Column("SOURCE_SYSTEM_NAME", _S, False, "insert_only", "Source system of the first load"),
        Column("SOURCE_CREATED_DATE", _TS, True, "insert_only", "Source time of the first load; partition source"),
        Column("SOURCE_UPDATED_DATE", _TS, False, "mutable", "Source time of the last change"),
        Column("SOURCE_CREATED_BY", _S, False, "mutable", "Source creator"),
        Column("SOURCE_UPDATED_BY", _S, False, "mutable", "Source updater"),
        Column("PZ_CREATED_DATE", _TS, True, "insert_only", "Load time of the first insert"),
        Column("PZ_UPDATED_DATE", _TS, True, "mutable", "Load time of the last change"),
        Column("PZ_CREATED_BY", _S, True, "mutable", "Principal of the load"),
        Column("PZ_UPDATED_BY", _S, True, "mutable", "Principal of the last change"),
    ),
)

# Process log (tracker): one row per (process, batch) completion.
PROCESS_LOG = T.StructType(
    [
        T.StructField("PROCESS", _S),
        T.StructField("DATA_DATETIME", _TS),
        T.StructField("BATCH_ID", _L),
        T.StructField("LOGGED_AT", _TS),
        T.StructField("STARTED_AT", _TS),
        T.StructField("ENDED_AT", _TS),
    ]
)

# Dependency configuration: target table and its comma-separated upstreams.
PROCESS_DEPS = T.StructType(
    [T.StructField("TABLE_NAME", _S), T.StructField("DEPENDENT_TABLE_NAME", _S)]
)

# Per-table daily row counts kept after each load.
DAILY_COUNTS = T.StructType(
    [
        T.StructField("TABLE_NAME", _S),
        T.StructField("DAY_DATE", T.DateType()),
        T.StructField("ROW_COUNT", _L),
    ]
)

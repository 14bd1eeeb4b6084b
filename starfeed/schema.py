"""Declared shapes: the record contract, the staged record and the star schema.

The record contract is what a platform must send for a booking to be accepted.
The star schema is one fact table (reservations) and four dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """What one field of a record must be.

    ``rule`` is one of ``RULES``. A field must be there and not be null, unless it is ``nullable``
    or, for one that may also be left out, ``optional``. An ``object`` declares its own ``fields``;
    a ``whole_number`` lies from ``low`` to ``high``.
    """

    name: str
    rule: str = "text"
    nullable: bool = False
    optional: bool = False
    fields: tuple[Field, ...] = ()
    low: int = -2**31
    high: int = 2**31 - 1

    def __post_init__(self):
        if self.rule not in RULES:
            raise ValueError(f"{self.name}: no rule {self.rule!r}, only {', '.join(RULES)}")
        if not self.name or set(self.name) & set("./`'\"[]"):
            raise ValueError(f"{self.name!r} can't be declared as a field")


# What each rule stages; an object is staged as a struct of its fields.
RULES = {"text": T.StringType(), "uuid": T.StringType(), "whole_number": T.IntegerType(),
         "email": T.StringType(), "timestamp": T.TimestampNTZType(), "amount": T.StringType(),
         "flag": T.BooleanType(), "object": None}

# What every booking record must carry, in the order in which it is staged.
BOOKING_CONTRACT = (
    Field("reservation_id", "uuid"),
    Field("restaurant_id"),
    Field("restaurant_name"),
    Field("platform"),
    Field("status"),
    Field("date_time", "timestamp"),
    Field("party_size", "whole_number", low=1, high=49),
    Field("customer_name"),
    Field("customer_phone"),
    Field("customer_email", "email"),
    Field("special_requests", nullable=True),
    Field("created_at", "timestamp"),
    Field("updated_at", "timestamp"),
    Field("payment", "object", fields=(
        Field("payment_method"),
        Field("card_last_four"),
        Field("amount_paid", "amount"),
        Field("tip_amount", "amount"),
        Field("service_fee", "amount"),
        Field("total_amount", "amount"),
    )),
)

TIMESTAMP_FIELDS = ("date_time", "created_at", "updated_at")

AMOUNT_FIELDS = ("amount_paid", "tip_amount", "service_fee", "total_amount")

NOT_AN_OBJECT = "not_an_object"


def staged_type(contract: tuple[Field, ...]) -> T.StructType:
    """The staged record of a contract."""
    return T.StructType([
        T.StructField(f.name, staged_type(f.fields) if f.rule == "object" else RULES[f.rule])
        for f in contract])


STAGED_RECORD = staged_type(BOOKING_CONTRACT)

STAGED_COLUMNS = tuple(f.name for f in STAGED_RECORD.fields)


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.data_type}" for c in self.columns)

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns)


RESTAURANTS = TableSpec("restaurants", (
    Column("restaurant_id", "bigint", True),
    Column("restaurant_name", "string", max_length=50),
))

PLATFORMS = TableSpec("platforms", (
    Column("platform_id", "bigint", True),
    Column("platform_name", "string", max_length=50),
))

CUSTOMERS = TableSpec("customers", (
    Column("customer_id", "bigint", True),
    Column("customer_name", "string", True, 100),
    Column("customer_phone", "string", True, 50),
    Column("customer_email", "string", True, 50),
))

PAYMENTS = TableSpec("payments", (
    Column("payment_id", "bigint", True),
    Column("payment_method", "string", True, 10),
    Column("card_last_four", "int"),
    Column("amount_paid", "decimal(10,2)", True),
    Column("tip_amount", "decimal(10,2)"),
    Column("service_fee", "decimal(10,2)"),
    Column("total_amount", "decimal(10,2)"),
))

RESERVATIONS = TableSpec("reservations", (
    Column("reservation_id", "string", True),
    Column("restaurant_id", "bigint"),
    Column("platform", "bigint"),
    Column("status", "string", True, 10),
    Column("reservation_date", "timestamp_ntz", True),
    Column("party_size", "int", True),
    Column("customer_id", "bigint"),
    Column("special_request", "string"),
    Column("created_at", "timestamp_ntz"),
    Column("updated_at", "timestamp_ntz"),
    Column("payment", "bigint"),
    Column("load_date", "date", True),
), partition_by=("load_date",))

STAR_TABLES = (RESTAURANTS, PLATFORMS, CUSTOMERS, PAYMENTS, RESERVATIONS)
STAR_BY_NAME = {t.name: t for t in STAR_TABLES}

FACT_COLUMNS = RESERVATIONS.column_names
FACT_KEY_COLUMNS = ("payment", "platform", "restaurant_id", "customer_id")

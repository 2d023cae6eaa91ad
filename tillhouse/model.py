"""Warehouse table definitions: columns, keys, defaults, allowed values and file layout.

Readers, loads and quality checks are all derived from these declarations.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

MONEY = "decimal(14,2)"

# Valid range for date keys when `dim_date` is absent.
FIRST_CALENDAR_DAY = 20200101
LAST_CALENDAR_DAY = 20261231

# Default as-of date for reporting jobs.
REPORTING_DAY = 20250630

# Payment methods ordered by id, starting at 1.
PAYMENT_METHODS = ("card", "wallet", "bank_transfer", "ach")

# When a lookup table is absent, its valid ids range from 1 to this number.
CODE_LIST_SIZES = {
    "dim_country": 24,
    "dim_currency": 6,
    "dim_payment_method": len(PAYMENT_METHODS),
}

# Documented values of the categorical columns. Other values are reported but never rejected.
CUSTOMER_TYPES = ("consumer", "business")
KYC_LEVELS = ("none", "basic", "full")
REVIEW_STATUSES = ("pending", "approved", "rejected")
RISK_TIERS = ("low", "med", "medium", "high")
WALLET_STATUSES = ("active", "frozen", "closed")
PAYMENT_STATUSES = ("approved", "declined", "reversed")
TRANSFER_TYPES = ("p2p", "withdrawal", "deposit")
TRANSFER_STATUSES = ("completed", "pending", "failed")

# Columns that order the changes for a key: change timestamp, then arrival sequence number.
VERSION_COLUMNS = ("last_updated", "change_id")


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` is the name of the referenced table."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    default: bool | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None

    @property
    def required(self) -> bool:
        """Whether the source must supply a value."""
        return not self.nullable and self.default is None


@dataclass(frozen=True)
class Layout:
    """A table's physical file layout, which provides data skipping in place of indexes.

    `month_of` is the date key used to partition by month. `cluster_by` gives each file a narrow
    range of those columns, so min/max statistics can prune files; it ends in a unique column so
    that a hot key can span files. `bloom_filters` support lookups on additional columns.
    """

    month_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition with a primary `key` and an optional column whose non-null values are `unique`.

    Job output tables can omit `fields`; their schema is whatever the job writes. A `versioned` table
    also stores the `VERSION_COLUMNS` of the change that wrote each row, or nulls if there was none.
    """

    name: str
    fields: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    unique: str | None = None
    layout: Layout = Layout()
    versioned: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def stored_schema(self) -> str:
        return (
            f"{self.schema}, last_updated timestamp_ntz, change_id bigint"
            if self.versioned
            else self.schema
        )

    @property
    def date_keys(self) -> list[str]:
        return [field.name for field in self.fields if field.parent == "dim_date"]

    @property
    def money_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == MONEY]


def _text_field(
    name: str, length: int, allowed: tuple[str, ...] = (), nullable: bool = False
) -> Field:
    return Field(name, "string", nullable, max_length=length, allowed=allowed)


def _date_key_field(name: str = "date_id", nullable: bool = False) -> Field:
    return Field(name, "int", nullable, parent="dim_date")


def _wallet_key_field(name: str = "wallet_id") -> Field:
    return Field(name, "bigint", parent="dim_wallet")


_COUNTRY = Field("country_id", "smallint", parent="dim_country")
_CURRENCY = Field("currency_id", "smallint", parent="dim_currency")
_CUSTOMER = Field("customer_id", "bigint", parent="dim_customer")
_MERCHANT = Field("merchant_id", "bigint", parent="dim_merchant")
_PAYMENT = Field("payment_id", "bigint", parent="fact_payment")
_DELETED = Field("is_deleted", "boolean", default=False)

_PAYMENT_STATE_FIELDS = (
    _date_key_field(),
    _CUSTOMER,
    _MERCHANT,
    _wallet_key_field(),
    Field("payment_method_id", "int", parent="dim_payment_method"),
    _CURRENCY,
    Field("amount", MONEY),
    _text_field("status", 20, PAYMENT_STATUSES),
    _text_field("decline_reason", 80, nullable=True),
    Field("is_refund", "boolean", default=False),
)
_CHANGE_LEADING_FIELDS = (
    Field("change_id", "bigint"),
    Field("batch_no", "int"),
    _text_field("payment_reference", 80),
)
_CHANGE_TRAILING_FIELDS = (Field("last_updated", "timestamp_ntz"), _DELETED)

# Payload columns of a payment change, shared by the change feed and the fact table.
PAYMENT_STATE_COLUMNS = tuple(field.name for field in _PAYMENT_STATE_FIELDS)

DATES = Table(
    "dim_date",
    (
        Field("date_id", "int"),
        Field("full_date", "date"),
        Field("day", "tinyint"),
        Field("month", "tinyint"),
        Field("quarter", "tinyint"),
        Field("year", "smallint"),
    ),
    key=("date_id",),
)

COUNTRIES = Table(
    "dim_country",
    (
        Field("country_id", "smallint"),
        _text_field("country_code", 2),
        _text_field("country_name", 80),
    ),
    key=("country_id",),
    unique="country_code",
)

CURRENCIES = Table(
    "dim_currency",
    (Field("currency_id", "smallint"), _text_field("currency_code", 3)),
    key=("currency_id",),
    unique="currency_code",
)

METHODS = Table(
    "dim_payment_method",
    (
        Field("payment_method_id", "int"),
        _text_field("payment_method", 40, PAYMENT_METHODS),
    ),
    key=("payment_method_id",),
    unique="payment_method",
)

CUSTOMERS = Table(
    "dim_customer",
    (
        Field("customer_id", "bigint"),
        _text_field("customer_type", 20, CUSTOMER_TYPES),
        _date_key_field("created_date_id"),
        _text_field("kyc_level", 20, KYC_LEVELS),
        _text_field("kyc_status", 20, REVIEW_STATUSES),
        Field("is_active", "boolean", default=True),
        _COUNTRY,
    ),
    key=("customer_id",),
    versioned=True,
)

MERCHANTS = Table(
    "dim_merchant",
    (
        Field("merchant_id", "bigint"),
        _text_field("merchant_name", 120),
        _text_field("industry", 60, nullable=True),
        _text_field("onboarding_status", 20, REVIEW_STATUSES),
        _text_field("risk_tier", 20, RISK_TIERS),
        _COUNTRY,
    ),
    key=("merchant_id",),
    versioned=True,
)

WALLETS = Table(
    "dim_wallet",
    (
        Field("wallet_id", "bigint"),
        _CUSTOMER,
        _CURRENCY,
        _date_key_field("opened_date_id"),
        _text_field("wallet_status", 20, WALLET_STATUSES),
    ),
    key=("wallet_id",),
    versioned=True,
)

PAYMENTS = Table(
    "fact_payment",
    (
        Field("payment_id", "bigint"),
        *_PAYMENT_STATE_FIELDS,
        _text_field("reference", 80, nullable=True),
        _DELETED,
    ),
    key=("payment_id",),
    unique="reference",
    layout=Layout(
        "date_id",
        ("merchant_id", "date_id", "payment_id"),
        ("customer_id", "reference", "payment_id"),
    ),
    versioned=True,
)

FEES = Table(
    "fact_fees",
    (
        Field("fee_id", "bigint"),
        _PAYMENT,
        _date_key_field(),
        _text_field("fee_type", 30),
        Field("fee_amount", MONEY),
    ),
    key=("fee_id",),
    layout=Layout("date_id", ("payment_id", "fee_id")),
    versioned=True,
)

DISPUTES = Table(
    "fact_dispute",
    (
        Field("dispute_id", "bigint"),
        _PAYMENT,
        _date_key_field("opened_date_id"),
        _date_key_field("closed_date_id", nullable=True),
        _text_field("dispute_type", 30),
        _text_field("dispute_status", 20),
        Field("dispute_amount", MONEY),
    ),
    key=("dispute_id",),
    layout=Layout(cluster_by=("dispute_status", "payment_id", "dispute_id")),
)

SETTLEMENTS = Table(
    "fact_settlement",
    (
        Field("settlement_id", "bigint"),
        _date_key_field(),
        _MERCHANT,
        _CURRENCY,
        Field("gross_amount", MONEY),
        Field("total_fees", MONEY),
        Field("net_amount", MONEY),
        _text_field("settlement_status", 20),
        _text_field("settlement_reference", 80, nullable=True),
    ),
    key=("settlement_id",),
    layout=Layout(cluster_by=("merchant_id", "date_id", "settlement_id")),
)

TRANSFERS = Table(
    "fact_transfer",
    (
        Field("transfer_id", "bigint"),
        _date_key_field(),
        _wallet_key_field("from_wallet_id"),
        _wallet_key_field("to_wallet_id"),
        _CURRENCY,
        Field("amount", MONEY),
        _text_field("transfer_type", 30, TRANSFER_TYPES),
        _text_field("status", 20, TRANSFER_STATUSES),
        _text_field("reference", 80, nullable=True),
    ),
    key=("transfer_id",),
    layout=Layout(
        "date_id", ("from_wallet_id", "date_id", "transfer_id"), ("to_wallet_id",)
    ),
)

BALANCES = Table(
    "fact_wallet_balance_daily",
    (
        _wallet_key_field(),
        _date_key_field(),
        Field("ending_balance", MONEY),
        Field("available_balance", MONEY),
    ),
    key=("wallet_id", "date_id"),
    layout=Layout("date_id", ("wallet_id", "date_id")),
)

# Raw change feeds may contain duplicate keys. Staging deduplicates them to one row per key.
PAYMENT_CHANGES = Table(
    "stg_payment",
    (*_CHANGE_LEADING_FIELDS, *_PAYMENT_STATE_FIELDS, *_CHANGE_TRAILING_FIELDS),
    key=("payment_reference",),
)

FEE_CHANGES = Table(
    "stg_fees",
    (
        *_CHANGE_LEADING_FIELDS,
        _date_key_field(),
        _text_field("fee_type", 30),
        Field("fee_amount", MONEY),
        *_CHANGE_TRAILING_FIELDS,
    ),
    key=("payment_reference", "fee_type"),
)

WATERMARKS = Table(
    "etl_watermark",
    (
        _text_field("process_name", 50),
        Field("last_run_at", "timestamp_ntz", nullable=True),
    ),
    key=("process_name",),
)

LOOKUPS = (DATES, COUNTRIES, CURRENCIES, METHODS)
DIMENSIONS = (CUSTOMERS, MERCHANTS, WALLETS)
FACTS = (PAYMENTS, FEES, DISPUTES, SETTLEMENTS, TRANSFERS, BALANCES)
FEEDS = (PAYMENT_CHANGES, FEE_CHANGES)


@dataclass(frozen=True)
class Entity:
    """A type of party to a payment: customer, merchant or wallet.

    `reviewed` lists the columns recorded by a review: a status, optionally followed by a tier and an
    active flag. `cleared` is the only status value that allows payments.
    """

    name: str
    dimension: Table
    reviewed: tuple[str, ...]
    cleared: str

    @property
    def id(self) -> str:
        return self.dimension.key[0]

    @property
    def status(self) -> str:
        return self.reviewed[0]

    @property
    def feed(self) -> Table:
        """This entity's schema in the dimension change feed, which uses country and currency codes instead of ids."""
        code_fields = {
            lookup.name: replace(lookup.fields[1], parent=lookup.name)
            for lookup in (COUNTRIES, CURRENCIES)
        }
        entity_fields = (
            code_fields.get(field.parent, field) for field in self.dimension.fields
        )
        return Table(
            f"stg_{self.name}",
            (
                Field("change_id", "bigint"),
                Field("last_updated", "timestamp_ntz"),
                *entity_fields,
            ),
        )


CUSTOMER = Entity(
    "customer", CUSTOMERS, ("kyc_status", "kyc_level", "is_active"), "approved"
)
MERCHANT = Entity("merchant", MERCHANTS, ("onboarding_status", "risk_tier"), "approved")
WALLET = Entity("wallet", WALLETS, ("wallet_status",), "active")
ENTITIES = (CUSTOMER, MERCHANT, WALLET)


def _union_entity_fields(fields: Iterable[Field]) -> tuple[Field, ...]:
    """Deduplicate fields by name and make them nullable, since each row populates only one entity's columns."""
    return tuple(
        {
            field.name: Field(field.name, field.type, nullable=True) for field in fields
        }.values()
    )


STATUS_HISTORY = Table(
    "status_history",
    (
        Field("history_id", "bigint"),
        _text_field("entity", 20),
        Field("valid_from", "timestamp_ntz"),
        *_union_entity_fields(
            f
            for e in ENTITIES
            for f in e.dimension.fields
            if f.name in (e.id, *e.reviewed)
        ),
    ),
    key=("history_id",),
)

DIMENSION_CHANGES = Table(
    "stg_dimension",
    (
        *_union_entity_fields(
            field for entity in ENTITIES for field in entity.feed.fields
        ),
        _text_field("entity", 20),
        Field("batch_no", "int"),
    ),
)

# Tables present in every export. The rest are optional or only required by specific jobs.
EXPORTED_TABLES = (*DIMENSIONS, *FACTS, *FEEDS, WATERMARKS)

# Tables a warehouse is initialized with. Change feeds and status history are read from each export instead.
WAREHOUSE_TABLES = (*LOOKUPS, *DIMENSIONS, *FACTS, WATERMARKS)

TABLES = {
    table.name: table
    for table in (*LOOKUPS, *EXPORTED_TABLES, STATUS_HISTORY, DIMENSION_CHANGES)
}

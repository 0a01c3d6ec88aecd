"""Event domains as data: conformed schema, event-time column and keys.

One code path serves all five event tables; a domain only names its columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
          "date": T.DateType()}


def _schema(ddl: str) -> T.StructType:
    """Parse a flat 'name type, ...' list (no session needed)."""
    fields = []
    for item in ddl.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


TRANSFER_DDL = (
    "id bigint, account_id string, account_bank string, account_type string, account_status string, "
    "account_balance double, account_country string, account_lat double, account_lon double, "
    "transaction_id string, transaction_amount double, transaction_date timestamp_ntz, transaction_type string, "
    "transaction_type_name string, transaction_category string, transaction_channel string, "
    "transaction_limit double, terminal_id string, terminal_network string, dest_account_id string, "
    "dest_bank string, dest_account_type string, dest_account_status string, dest_account_balance double, "
    "dest_account_country string, ip string, country string, transaction_status string"
)

BILL_DDL = (
    "id bigint, account_id string, account_type string, account_status string, account_balance double, "
    "phone_number string, dest_phone_number string, transaction_id string, transaction_amount double, "
    "transaction_date timestamp_ntz, transaction_type string, transaction_type_name string, "
    "transaction_channel string, terminal_id string, terminal_network string, ip string, country string, "
    "provider_id string, cust_lat double, cust_lon double, transaction_status string"
)

WITHDRAWAL_DDL = (
    "id bigint, account_id string, account_type string, account_status string, account_balance double, "
    "cust_lat double, cust_lon double, transaction_id string, transaction_amount double, "
    "transaction_date timestamp_ntz, transaction_type string, transaction_channel string, "
    "transaction_limit double, terminal_id string, terminal_network string, ip string, country string, "
    "transaction_status string"
)

ACTIVITY_DDL = (
    "id bigint, account_id string, phone_number string, device_id string, device_os string, nik string, "
    "activity_id string, activity_lat double, activity_lon double, activity_date timestamp_ntz, "
    "activity_type string, activity_type_name string, activity_channel string, ip string, country string, "
    "activity_status string"
)

INTERNAL_DDL = (
    "id bigint, account_id string, account_type string, transaction_id string, transaction_id_orig string, "
    "transaction_amount double, transaction_date timestamp_ntz, transaction_type string, "
    "transaction_type_name string, transaction_channel string, transaction_code string, is_db_cr string, "
    "user_id string, spv_id string, reversal_code string, reversal_code_name string"
)


@dataclass(frozen=True)
class Domain:
    """An event table: its conformed schema and the column holding event time."""

    name: str
    ddl: str
    time_col: str
    key: str = "account_id"

    @property
    def schema(self) -> T.StructType:
        return _schema(self.ddl)

    @property
    def raw_schema(self) -> T.StructType:
        """The schema the raw files are read with: event time arrives as text."""
        fields = []
        for f in self.schema.fields:
            dtype = T.StringType() if f.name == self.time_col else f.dataType
            fields.append(T.StructField(f.name, dtype, True))
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TRANSFER = Domain("transfer", TRANSFER_DDL, "transaction_date")
BILL_PAYMENT = Domain("bill_payment", BILL_DDL, "transaction_date")
WITHDRAWAL = Domain("cash_withdrawal", WITHDRAWAL_DDL, "transaction_date")
ACTIVITY = Domain("account_activity", ACTIVITY_DDL, "activity_date")
INTERNAL = Domain("internal_txn", INTERNAL_DDL, "transaction_date", key="user_id")

DOMAINS = {d.name: d for d in (TRANSFER, BILL_PAYMENT, WITHDRAWAL, ACTIVITY, INTERNAL)}

# Home bank code and home country code of the bank whose logs are mined.
HOME_BANK = "KARSA"
HOME_COUNTRY = "ID"

# Activity segments: activity_type_name values and the channels that count.
ACTIVATION_TYPE = "Activation/Reactivation"
LOGIN_TYPE = "Login"
APP_CHANNELS = ("6017", "mobile")

# Reversal codes whose corrections are ranked.
CORRECTION_CODES = ("1", "3")

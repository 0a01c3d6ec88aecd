"""Bill, withdrawal, activity and internal features, conforming and feature tables, against SQL."""

import pytest

from ledgerlens.plans import activity as A
from ledgerlens.plans import bill as B
from ledgerlens.plans import conform as C
from ledgerlens.plans import internal as I
from ledgerlens.plans import transfer as T
from ledgerlens.plans import transfer_sql as TS
from ledgerlens.plans import withdrawal as W
from ledgerlens.plans import domains_sql as S
from ledgerlens.sources import raw_sql as R
from tests.helpers import assert_matches_sql

CASES = [
    (C.conform_transfer, R.CONFORM_TRANSFER_SQL),
    (C.conform_bill_payment, R.CONFORM_BILL_PAYMENT_SQL),
    (C.conform_withdrawal, R.CONFORM_WITHDRAWAL_SQL),
    (C.conform_activity, R.CONFORM_ACTIVITY_SQL),
    (C.conform_internal, R.CONFORM_INTERNAL_SQL),
    (B.bill_destination_counts, S.BILL_DESTINATION_COUNTS_SQL),
    (B.bill_hours, S.BILL_HOURS_SQL),
    (B.bill_amount_ratio, S.BILL_AMOUNT_RATIO_SQL),
    (W.withdrawal_counts, S.WITHDRAWAL_COUNTS_SQL),
    (W.withdrawal_amounts, S.WITHDRAWAL_AMOUNTS_SQL),
    (W.withdrawal_hours, S.WITHDRAWAL_HOURS_SQL),
    (W.cash_out_ratio, S.CASH_OUT_RATIO_SQL),
    (W.withdrawal_speed, S.WITHDRAWAL_SPEED_SQL),
    (A.activation_phones, S.ACTIVATION_PHONES_SQL),
    (A.login_counts, S.LOGIN_COUNTS_SQL),
    (A.activity_speed, S.ACTIVITY_SPEED_SQL),
    (I.internal_corrections, S.INTERNAL_CORRECTIONS_SQL),
    (B.build_bill_features, S.BUILD_BILL_FEATURES_SQL),
    (W.build_withdrawal_features, S.BUILD_WITHDRAWAL_FEATURES_SQL),
    (A.build_activity_features, S.BUILD_ACTIVITY_FEATURES_SQL),
    (I.build_internal_features, S.BUILD_INTERNAL_FEATURES_SQL),
    (T.build_transfer_features, TS.BUILD_TRANSFER_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, ["id"])


def test_feature_table_column_order(spark, sf0001):
    df = T.build_transfer_features(spark, sf0001)
    assert df.columns[-28:] == T.FEATURE_COLUMNS
    assert dict(df.dtypes)["velocity"] == "double" and dict(df.dtypes)["trx30s"] == "bigint"

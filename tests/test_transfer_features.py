"""Transfer features against range-join SQL over the tables, at two scales and on odd rows."""

import pytest

from ledgerlens.plans import transfer as T
from ledgerlens.plans import transfer_sql as S
from tests.helpers import assert_matches_sql

CASES = [
    (T.transfer_counts, S.TRANSFER_COUNTS_SQL),
    (T.transfer_destinations, S.TRANSFER_DESTINATIONS_SQL),
    (T.transfer_amounts, S.TRANSFER_AMOUNTS_SQL),
    (T.burst_transfers, S.BURST_TRANSFERS_SQL),
    (T.transfer_flow, S.TRANSFER_FLOW_SQL),
    (T.transfer_amount_ratio, S.TRANSFER_AMOUNT_RATIO_SQL),
    (T.transfer_amount_ratio_60d, S.TRANSFER_AMOUNT_RATIO_60D_SQL),
    (T.trailing_mean_amount_ratio, S.TRAILING_MEAN_AMOUNT_RATIO_SQL),
    (T.fan_out, S.FAN_OUT_SQL),
    (T.fan_in, S.FAN_IN_SQL),
    (T.interbank_out, S.INTERBANK_OUT_SQL),
    (T.interbank_in, S.INTERBANK_IN_SQL),
    (T.small_amounts, S.SMALL_AMOUNTS_SQL),
    (T.transfer_hours, S.TRANSFER_HOURS_SQL),
    (T.seasonal_december, S.SEASONAL_DECEMBER_SQL),
    (T.foreign_rank, S.FOREIGN_RANK_SQL),
    (T.transfer_travel, S.TRANSFER_TRAVEL_SQL),
    (T.transfer_speed, S.TRANSFER_SPEED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, ["id"])

"""Money in versus money out per account over trailing windows (one-hop ledger).

Outflow legs are the output rows; inflow legs (money arriving at the same
account) are unioned in as narrow rows keyed by the receiving account, and
one trailing-window pass sums both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators.axes import DAYCOL, SEC
from ledgerlens.operators.trailing import SUM, Trailing, trailing

IS_OUT = "_is_out"
IS_IN = "_is_in"


def flow_ratio(outflows: DataFrame, inflows: DataFrame, key: str, amount: str,
               windows: dict[str, int], out_fmt: str = "amtout{w}", in_fmt: str = "amtin{w}",
               ratio_fmt: str = "inout{w}", extra: list[Trailing] | None = None) -> DataFrame:
    """Append out-sum, in-sum and out/in ratio per window to every outflow row.

    ``inflows`` must have ``key`` (the receiving account), ``amount`` and the
    time axes.  With no inflow amount in the window the in-sum and the ratio
    are 0; an in-sum of exactly 0 gives a NULL ratio, as does a NULL out-sum.
    Rows with a NULL key or time get out-sum NULL, in-sum 0 and ratio 0.
    ``extra`` trailing specs (restricted with ``where='_is_out'``) ride along
    in the same pass.
    """
    legs_out = outflows.withColumn(IS_OUT, F.lit(True)).withColumn(IS_IN, F.lit(False))
    legs_in = (inflows.where(F.col(key).isNotNull() & F.col(SEC).isNotNull())
                      .select(F.col(key), F.col(amount), F.col(SEC), F.col(DAYCOL))
                      .withColumn(IS_OUT, F.lit(False)).withColumn(IS_IN, F.lit(True)))
    ledger = legs_out.unionByName(legs_in, allowMissingColumns=True)

    specs = list(extra or [])
    for name, secs in windows.items():
        specs.append(Trailing(f"_o{name}", secs, SUM, amount, IS_OUT))
        specs.append(Trailing(f"_i{name}", secs, SUM, amount, IS_IN))
    summed = trailing(ledger, key, specs).where(F.col(IS_OUT))

    outs = {}
    for name in windows:
        o, i = F.col(f"_o{name}"), F.col(f"_i{name}")
        outs[out_fmt.format(w=name)] = o
        outs[in_fmt.format(w=name)] = F.coalesce(i, F.lit(0.0))
        outs[ratio_fmt.format(w=name)] = F.when(i.isNull(), F.lit(0.0)).otherwise(F.try_divide(o, i))
    drop = [IS_OUT, IS_IN] + [f"_{s}{n}" for n in windows for s in ("o", "i")]
    return summed.withColumns(outs).drop(*drop)

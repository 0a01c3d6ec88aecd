"""ledgerlens: behavioural fraud features and readable rule mining on Spark.

The library turns raw bank event logs (transfers, bill payments, cash
withdrawals, app activity and back-office corrections) into per-event
behavioural features, flags anomalous events without labels, and mines
shallow threshold rules that explain them.  Every step is a Spark job:
features are window operators partitioned by entity and day, models are
fitted from distributed aggregates, and only model-sized results reach the
Spark driver.
"""

__version__ = "0.1.0"

"""Conformed event tables: raw rows bound by name, event time parsed, copies dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, INTERNAL, TRANSFER, WITHDRAWAL, Domain
from ledgerlens.plans.common import written
from ledgerlens.sources.raw import read_conformed


def _conform_job(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return written(spark, read_conformed(spark, data_dir, domain), f"conformed_{domain.name}")


def conform_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed transfers, written and read back."""
    return _conform_job(spark, data_dir, TRANSFER)


def conform_bill_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed bill payments, written and read back."""
    return _conform_job(spark, data_dir, BILL_PAYMENT)


def conform_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed cash withdrawals, written and read back."""
    return _conform_job(spark, data_dir, WITHDRAWAL)


def conform_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed app activity, written and read back."""
    return _conform_job(spark, data_dir, ACTIVITY)


def conform_internal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed back-office corrections, written and read back."""
    return _conform_job(spark, data_dir, INTERNAL)

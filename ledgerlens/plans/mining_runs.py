"""One mining run over all event domains, with its documents written for the rule engine."""

from __future__ import annotations

import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.mining import pipeline
from ledgerlens.mining.matrix import model_features
from ledgerlens.plans.mining_queries import (DEFAULT_SEED, DEFAULT_SHARE, TIME_COLUMN, domain_features,
                                             mine_activity_segments)
from ledgerlens.session import output_path, ship_package
from ledgerlens.sources.raw import read_table

EMPTY = "Empty input data"
INSUFFICIENT = "Insufficient input data. Try to add more data and higher anomaly percentage"
FEW_ANOMALIES = "Too few anomalies to mine rules from"
DOMAINS_AT_ONCE = 3
MESSAGES = {"empty": EMPTY, "insufficient": INSUFFICIENT, "no anomalies": FEW_ANOMALIES}


def run_status(parts: list[pipeline.Mined]) -> str:
    """The status document of a domain that was mined in ``parts``: empty if all gave rules, else what was missing.

    Parts are only named where some of them were mined.
    """
    short = [m for m in parts if m.status != "ready"]
    if not short:
        return "{}"
    if len(short) < len(parts):
        message = "; ".join(f"{m.segment}: {MESSAGES[m.status]}" for m in short)
    elif all(m.status == "empty" for m in parts):
        message = EMPTY
    else:
        # Some anomalies are more than too little data.
        message = FEW_ANOMALIES if any(m.status == "no anomalies" for m in parts) else INSUFFICIENT
    return json.dumps({"status": message})


def mine_all_domains(spark: SparkSession, data_dir: str, model: str = "iso", share: float = DEFAULT_SHARE,
                     select: bool = True, out_dir: str | None = None) -> DataFrame:
    """Mine every event domain; one row each, with its rule and status documents.

    ``model`` is the detector (iso, mcd or isomcd), ``share`` the part of the
    rows taken for anomalies.  With ``select``, features that correlate with an
    earlier one by more than 0.8 are left out.  Every run reads the tables
    anew and writes ``<domain>.json`` and ``<domain>_status.json`` to
    ``out_dir``, which must not hold an earlier run; by default it is a new folder.
    """
    catalog = read_table(spark, data_dir, "feature_catalog")
    out_dir = out_dir or output_path(spark, f"rule-runs/{uuid.uuid4().hex}")
    ship_package(spark)

    def run(domain: str) -> tuple:
        if domain == "account_activity":
            parts = mine_activity_segments(spark, data_dir, model, share, select)
        else:
            parts = [pipeline.mine(domain_features(spark, data_dir, domain), model_features(catalog, domain), TIME_COLUMN[domain],
                                   domain, model=model, share=share, seed=DEFAULT_SEED, select=select)]
        # A run's rules are few: two conditions a leaf, a few leaves a cluster.
        found = [json.loads(pipeline.rule_document(pipeline.rule_table(spark, m), catalog).first()["rule_doc"]) for m in parts]
        rules, status = json.dumps([rule for part in found for rule in part]), run_status(parts)
        for name, document in ((domain, rules), (f"{domain}_status", status)):
            spark.createDataFrame([(document,)], "value string").coalesce(1).write.text(os.path.join(out_dir, f"{name}.json"))
        return domain, sum(m.n_rows for m in parts), rules, status

    # Mining is a long row of small and large jobs; those of one domain fill the cores that another leaves idle.
    with ThreadPoolExecutor(max_workers=DOMAINS_AT_ONCE) as pool:
        rows = list(pool.map(run, TIME_COLUMN))
    return spark.createDataFrame(rows, "domain string, n_rows long, rule_document string, status_document string")

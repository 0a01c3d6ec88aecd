"""Mining all domains in one run: documents, messages and the choice of features."""

import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from ledgerlens.mining import pipeline
from ledgerlens.plans import mining_runs
from ledgerlens.plans.mining_runs import EMPTY, FEW_ANOMALIES, INSUFFICIENT, mine_all_domains, run_status


def part(status, segment="all"):
    return pipeline.Mined("account_activity", segment, status, 0)


@pytest.mark.parametrize("states,message", [
    (["empty", "empty"], EMPTY), (["empty", "insufficient"], INSUFFICIENT), (["insufficient", "no anomalies"], FEW_ANOMALIES)])
def test_messages(states, message):
    assert json.loads(run_status([part(s) for s in states])) == {"status": message}


def test_a_part_without_rules_is_named():
    assert run_status([part("ready"), part("ready")]) == "{}"
    assert json.loads(run_status([part("ready", "login"), part("empty", "activation")])) == {"status": f"activation: {EMPTY}"}


def test_selection_drops_what_repeats_an_earlier_feature(spark):
    a = F.when(F.col("id") % 20 == 0, 50 + F.col("id") % 7).otherwise(F.col("id") % 5).cast("double")
    rows = spark.range(400).select(
        "id", F.col("id").cast("string").alias("account_id"), F.lit("2024-10-04 10:00:00").cast("timestamp_ntz").alias("at"),
        a.alias("a"), (a * 2 + 1).alias("twice"), F.pmod(F.hash("id"), F.lit(9)).cast("double").alias("other"))
    columns = ["a", "twice", "other"]
    chosen = pipeline.mine(rows, columns, "at", "transfer", share=0.05, select=True)
    assert chosen.columns == ["a", "other"]
    assert chosen.rules and {r[3] for r in chosen.rules} <= {"a", "other"}


def test_every_domain_gets_both_documents(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    rows = mine_all_domains(spark, sf0001, out_dir=out).collect()
    assert len({r["domain"] for r in rows}) == 5
    for r in rows:
        for name, document in ((r["domain"], r["rule_document"]), (f"{r['domain']}_status", r["status_document"])):
            assert spark.read.text(os.path.join(out, f"{name}.json")).first()["value"] == document
        rules = json.loads(r["rule_document"])
        assert all(1 <= len(rule) <= 2 for rule in rules)
        if r["status_document"] == json.dumps({"status": INSUFFICIENT}):
            assert rules == []


def test_domains_are_mined_side_by_side(spark, sf0001, monkeypatch):
    begun, two = [], threading.Event()

    def mine(*args, **kwargs):
        begun.append(1)
        if len(begun) > 1:
            two.set()
        assert two.wait(30)
        return pipeline.Mined("any", "all", "empty", 0)

    monkeypatch.setattr(mining_runs, "domain_features", lambda *args: None)
    monkeypatch.setattr(mining_runs, "mine_activity_segments", lambda *args: [mine()])
    monkeypatch.setattr(pipeline, "mine", mine)
    rows = mining_runs.mine_all_domains(spark, sf0001).collect()
    assert [r["domain"] for r in rows] == list(mining_runs.TIME_COLUMN) and len(begun) == len(rows)

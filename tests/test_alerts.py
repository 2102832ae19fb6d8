"""The quarterly update on the given tables: changes equal two separate runs, and a second update adds nothing."""

import pytest
from pvsignals.plans.alerts import HISTORY, staged_rows, update_signals
from pvsignals.plans.load import load_landed_archives
from pvsignals.plans.signals import signal_stats


@pytest.fixture(scope="module")
def updated(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    return root, {tuple(r) for r in update_signals(spark, sf001, root).collect()}


def test_a_second_update_adds_nothing(spark, sf001, updated):
    root, changes = updated

    def state():
        staged = {t: staged_rows(spark, root, t).count() for t in HISTORY}
        return staged, spark.read.parquet(f"{root}/drug_map").count(), spark.read.parquet(f"{root}/commits").count()

    first = state()
    loaded = load_landed_archives(spark, sf001).where("table_name = 'demo'").agg({"rows_loaded": "sum"}).first()[0]
    assert first[0]["demo"] == loaded > 0
    assert {tuple(r) for r in update_signals(spark, sf001, root).collect()} == changes
    assert state() == first

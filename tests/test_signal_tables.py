"""Drug rows, the largest table, are joined to their cases and names once per signal run."""

from pvsignals.operators import signals as S
from pvsignals.plans import signals


def test_case_series_maps_drug_rows_once(spark, sf001, monkeypatch):
    mapped, drug_row_ids = [], S.drug_row_ids
    monkeypatch.setattr(S, "drug_row_ids", lambda *frames: mapped.append(1) or drug_row_ids(*frames))
    monkeypatch.setattr(signals, "write_new", lambda df, *where: df)  # only the plan matters here
    signals.signal_case_series(spark, sf001)
    assert len(mapped) == 1

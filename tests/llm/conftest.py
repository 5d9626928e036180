import pytest

from meterline.llm import frames


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch, with_settings) -> None:
    """Force large-scale query plans on a small corpus: disable broadcast joins and lower the salting threshold."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 4)
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )

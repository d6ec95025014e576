import pytest

from tests.volume.meters import history
from viewmart.sources import layout


@pytest.fixture
def events(spark, monkeypatch):
    """Return a synthetic event history, with size thresholds lowered so it is treated as a large dataset."""
    monkeypatch.setattr(layout, "_CHEAP_SHUFFLE_BYTES", 0)
    monkeypatch.setattr(layout, "_MIN_FILE_ROWS", 1000)
    return history(spark)

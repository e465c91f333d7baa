import pytest

from orderloom.llm import tally


@pytest.fixture
def small_chunks(monkeypatch):
    """Reduce the chunk size and fan-out so that even a small corpus needs multi-level fan-out."""
    monkeypatch.setattr(tally, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(tally, "FAN_OUT", 3)

import pytest

from podium.llm import packs


@pytest.fixture
def relays(monkeypatch):
    """Shrink buckets so that even a few packs route requests via relays, as in a huge corpus."""
    monkeypatch.setattr(packs, "_PACK_BYTES_PER_BUCKET", packs.PACK_BYTES)

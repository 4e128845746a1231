"""Fixtures for the training-data tests."""

import pytest

from twinrank.llm.byte_bpe import ByteBPE
from twinrank.llm.queries import load_vocabulary


@pytest.fixture(scope="session")
def bpe() -> ByteBPE:
    return load_vocabulary()

"""Fixtures for the test corpus and synthetic text."""

import os
import random
import string

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.support.compare import rows

settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")


@pytest.fixture(scope="session")
def corpus():
    """Return the path to the smallest test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def stored(corpus):
    """Read selected columns of a corpus table as tuples."""
    return lambda name, *columns: rows(
        pq.read_table(f"{corpus}/{name}.parquet").select(columns)
    )


@pytest.fixture
def documents(table):
    """Build a DataFrame from ``(doc_id, text)`` pairs."""
    return lambda pairs: table(pairs, "doc_id bigint, text string")


@pytest.fixture
def words():
    """Generate a given number of random words that are unlikely to repeat."""
    rng = random.Random(1)

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(5, 11)))

    return lambda count: [generate_word() for _ in range(count)]

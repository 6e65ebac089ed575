import os
import random
from pathlib import Path

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with multiple partitions, but few enough to keep an operator's many small jobs fast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])

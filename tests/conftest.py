from __future__ import annotations

import os
import tempfile

import pytest

from rankforge.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="rankforge-tests")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("rankforge.state.dir", os.path.join(scratch, "state"))
    yield session


@pytest.fixture
def fresh_state(spark):
    """A state folder of its own for one test."""
    previous = spark.conf.get("rankforge.state.dir")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("rankforge.state.dir", folder)
    yield folder
    spark.conf.set("rankforge.state.dir", previous)

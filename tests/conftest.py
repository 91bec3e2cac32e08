from __future__ import annotations

import pytest

from simcost.session import CHECKPOINT_DIR_CONF, get_session
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import FORCE_LARGE_TABLE_CONF, data_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    """Force small inputs through the code paths for large tables with skewed keys."""
    with settings(spark, FORCE_LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session", params=["realistic", "odd", "empty"])
def any_fleet(request, spark, tmp_path_factory):
    """Return the data directory for each dataset: realistic, edge-case and empty."""
    if request.param == "realistic":
        return data_dir("sf0.01")
    records = generate_edge_case_fleet(seed=3) if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **records)

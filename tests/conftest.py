import os
import tempfile

import pytest

from trendspark.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trendspark-tests-")
    s = build_session("trendspark-tests", master="local[4]", shuffle_partitions=4,
                      conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()

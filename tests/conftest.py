import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from kestrel.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="kestrel-tests",
                      checkpoint_dir=str(tmp_path_factory.mktemp("ckpt")),
                      warehouse_dir=str(tmp_path_factory.mktemp("warehouse")))
    yield s
    s.stop()

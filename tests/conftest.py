import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from starhouse.session import build_session

    ckpt = tempfile.mkdtemp(prefix="starhouse-test-ckpt-")
    session = build_session(
        "local[8]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=ckpt,
        spark__sql__warehouse__dir=f"{ckpt}/warehouse",
        spark__driver__memory="8g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

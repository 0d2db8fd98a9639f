import os
import tempfile

import pytest


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from reelpulse.session import build_session

    session = build_session("local[4]", app_name="reelpulse-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="reelpulse-ckpt-")
    from reelpulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, scratch)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("event_log", "video_feed", "topic_feed", "offset_ledger", "user_store",
                 "home_store", "content_store", "catalogue_additions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="reelpulse-test-")

import os
import tempfile

import duckdb
import pytest

from churnlens.session import build_session, ensure_checkpoint_root
from churnlens.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="churnlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(session, tempfile.mkdtemp(prefix="churnlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="churnlens-test-")


def duck_for(data_dir):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def rows_of(values):
    return sorted((tuple(normalise(x) for x in r) for r in values), key=repr)


def write_raw_contracts(spark, folder, rows):
    """Write raw contract rows (tuples in table column order) as the contracts table of ``folder``."""
    from churnlens.sources.tables import RAW_SCHEMAS, table_path

    spark.createDataFrame(rows, RAW_SCHEMAS["fato_contratos"]).write.mode("overwrite").parquet(
        table_path(folder, "fato_contratos")
    )


def write_raw(spark, folder, name, rows):
    from churnlens.sources.tables import RAW_SCHEMAS, table_path

    spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.mode("overwrite").parquet(table_path(folder, name))

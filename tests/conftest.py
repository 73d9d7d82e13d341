import os
import re

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmill.files import segment
from fundmill.session import build_session
from fundmill.warehouse.store import Warehouse
from tests.deliveries import RawFolder
from tests.odd_tables import write_fuzzed_tables
from tests.side_by_side import run_modules

pytest.register_assert_rewrite("tests.comparing")


def pytest_runtestloop(session):
    return run_modules(session)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so full JIT optimization is not worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -XX:+UseTransparentHugePages"
        ),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("fundmill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tables_dir, tmp_path_factory) -> str:
    return write_fuzzed_tables(tables_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw(tmp_path) -> RawFolder:
    return RawFolder(tmp_path / "raw")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples, without starting Python workers."""

    def create_df(ddl: str, rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema))
        )

    return create_df


@pytest.fixture
def moved(monkeypatch):
    """Capture the physical plans of segment writes.

    Return a function that lists the input columns of each operator of a given type, such as ``BroadcastExchange``.
    """
    plans, original_write = [], segment._write

    def capture_write(df, path, *args):
        plans.append(
            (
                path,
                df._sc._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                ),
            )
        )
        return original_write(df, path, *args)

    def get_input_columns(operator: str, into: str = "") -> list[set[str]]:
        matches = (
            re.findall(rf"\) {operator}\nInput (.*)", plan)
            for path, plan in plans
            if into in path
        )
        return [
            set(re.findall(r"(\w+)#", columns))
            for plan_matches in matches
            for columns in plan_matches
        ]

    monkeypatch.setattr(segment, "_write", capture_write)
    return get_input_columns

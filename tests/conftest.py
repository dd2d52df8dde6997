from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lendmill.operators import joins
from lendmill.session import build_local_session
from lendmill.warehouse import Warehouse
from tests.rough_extract import write_edge_case_extract
from tests.samples import LandingZone
from tests.support import get_data_dir, get_physical_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_local_session(settings={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def rough_extract(tmp_path_factory) -> str:
    extract_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_extract(get_data_dir("sf0.001"), extract_dir)
    return str(extract_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting, monkeypatch) -> None:
    """Force the large-input code paths (salted joins, many partitions) on small inputs."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "SMALLEST_PIECE_ROWS", 1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture
def write_plans(monkeypatch) -> Callable[[str], list[str]]:
    """Capture physical plans of Parquet writes, including staged ones, for lookup by table name."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def parquet_spy(writer, path, *args, **options):
        writes.append((path.split("/"), get_physical_plan(writer._df)))
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda table_name: [
        plan for path_parts, plan in writes if table_name in path_parts
    ]

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.plans.config import LoadConfig
from orderloom.plans.medallion import MedallionLoad
from orderloom.session import build_session
from orderloom.sources import storage
from tests.support import LARGE_DATA_CONF, NOW


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    originals = {}

    def set_conf(key, value):
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture
def as_new_run(monkeypatch):
    """Return a function that simulates a new run by resetting the set of owned folders."""
    return lambda: monkeypatch.setattr(storage, "_own_folders", set())


@pytest.fixture
def written_plans(monkeypatch):
    """Return a function that lists the optimized plans of all Parquet writes under a folder."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().optimizedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda folder: [
        plan for path, plan in plans.items() if path.startswith(f"{folder}/")
    ]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def new_load(spark, tmp_path, landing):
    """Return a ``MedallionLoad`` factory. All loads in a test share a landing folder and target."""

    def create_load(clock=NOW, **settings):
        config = LoadConfig(
            str(landing), str(tmp_path / "target"), clock=clock, **settings
        )
        return MedallionLoad(spark, config)

    return create_load

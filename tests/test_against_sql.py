"""Each job against its checking SQL (DuckDB) over the sample folders.

A job ``name`` in a plans module is compared with the module constant
``NAME_SQL``; the odd folder holds nulls, repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for, sf_dir

MODULES = ["attendance", "bank", "device", "feeds", "food", "game", "payroll", "retail", "text"]
# Results that embed the run date or the run's own output folder are
# compared in the streaming tests instead.
SKIP = {"device_locations", "clean_food_orders", "stream_relay", "stream_to_text_files"}


def cases():
    for m in MODULES:
        mod = importlib.import_module(f"paneflow.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                if hasattr(mod, name) and name not in SKIP:
                    yield pytest.param(m, name, attr, id=f"{m}.{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", list(cases()))
def test_job_matches_sql(spark, folder, module, name, sql):
    mod = importlib.import_module(f"paneflow.plans.{module}")
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(mod, name)(spark, path), duck_for(path), getattr(mod, sql))


def test_dated_jobs_match_sql(spark):
    from pyspark.sql import functions as F

    from paneflow.plans import device, food
    from paneflow.sources.tables import read_table

    path = sf_dir("sf0.001")
    con = duck_for(path)
    assert_same(food.clean_food_orders(spark, path), con, food.CLEAN_FOOD_ORDERS_SQL)
    rows = device.flattened(read_table(spark, path, "device_messages"), F.current_date())
    assert_same(rows, con, device.DEVICE_LOCATIONS_SQL)

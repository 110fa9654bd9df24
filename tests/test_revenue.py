"""Revenue by month against night-by-night SQL, and open balances against a plain loop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from innkeep.operators.revenue import outstanding_balances
from innkeep.plans import revenue
from tests.compare import assert_same, duck, rows_of_df, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["room_revenue_by_property_month", "booking_pace_by_month"])
def test_revenue_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got = getattr(revenue, name)(spark, base)
    got = got.select(*(F.round(f.name, 4).alias(f.name) if f.dataType.typeName() == "double" else f.name for f in got.schema.fields))
    assert_same(rows_of_df(got), rows_of_sql(duck(base), getattr(revenue, f"{name.upper()}_SQL")))

"""Shop reports against independent DuckDB SQL."""

import pytest

from conftest import assert_matches_sql
from ledgerframe.plans import shop


@pytest.mark.parametrize("name", ["orders_with_customers", "order_lines", "order_payments"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_shop_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_matches_sql(getattr(shop, f"run_{name}")(spark, d), d, getattr(shop, f"{name.upper()}_SQL"))


def test_prices_are_rounded_once(spark):
    prices = [1.00499999, 1.00495, 1.005, -1.005, 2.675, None]
    lines = spark.createDataFrame([(i, "N", p) for i, p in enumerate(prices)], "l_orderkey long, l_returnflag string, l_extendedprice double")
    rows = shop.payments_from_lines(lines).orderBy("o_orderkey").collect()
    assert [r.amount and str(r.amount) for r in rows] == ["1.00", "1.00", "1.01", "-1.01", "2.68", None]

"""Jobs without reference SQL, by what must hold for their results."""

from pyspark.sql import functions as F

from churnwise import catalog
from churnwise.sources.tables import read_table


def test_features_survive_a_csv_file(spark, odd):
    back, extract = catalog.write_csv_round_trip(spark, odd), catalog.feature_extract(spark, odd)
    assert back.dtypes == extract.dtypes and back.count() == extract.count()
    assert back.exceptAll(extract).isEmpty()


def test_stand_in_columns_are_the_same_in_every_run(spark, small):
    first = {r.customer_id: (r.total_orders, r.churned) for r in catalog.backfill_missing_columns(spark, small).collect()}
    again = {r.customer_id: (r.total_orders, r.churned) for r in catalog.backfill_missing_columns(spark, small).collect()}
    assert first == again
    assert all(1 <= orders <= 49 and churned in (0, 1) for orders, churned in first.values())
    assert 0.2 < sum(churned for _, churned in first.values()) / len(first) < 0.4


def test_approximate_quantiles_have_about_their_rank(spark, small):
    prices = sorted(float(r[0]) for r in read_table(spark, small, "order_items").select("unit_price")
                    .where(F.col("unit_price").isNotNull()).collect())
    rows = catalog.approx_quantiles(spark, small).collect()
    assert len(rows) == len(catalog.APPROX_QS)
    for row in rows:
        below, upto = sum(p < row.value for p in prices), sum(p <= row.value for p in prices)
        assert below / len(prices) - 0.01 <= row.q <= upto / len(prices) + 0.01

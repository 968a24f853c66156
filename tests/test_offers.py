"""Cross-sell offers against a plain search over all pairs of products."""

import random
from collections import Counter

from churnwise.plans.offers import cross_sell_offers


def test_offers_match_a_plain_search_for_buyers_of_few_and_many_products(spark):
    dice = random.Random(5)
    orders = [(o, dice.randrange(30) if o % 4 else 7) for o in range(200)]  # customer 7 buys nearly everything
    lines = {(o, 3 if dice.random() < 0.5 else dice.randrange(25)) for o, _ in orders for _ in range(3)}
    baskets, bought = {}, {}
    for o, p in lines:
        baskets.setdefault(o, set()).add(p)
        bought.setdefault(dict(orders)[o], set()).add(p)
    together = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b and b % 5)
    expected = {}
    for customer, own in bought.items():
        found = [(-n, offer, had) for (had, offer), n in together.items() if had in own and offer not in own]
        fewer, offer, had = min(found, default=(None, None, None))
        expected[customer] = (offer, had, fewer and -fewer)


    offers = cross_sell_offers(
        spark.createDataFrame([(c,) for c in range(30)], "customer_id long"),
        spark.createDataFrame([(p, bool(p % 5)) for p in range(25)], "product_id long, active boolean"),
        spark.createDataFrame([(o, c, "completed") for o, c in orders], "order_id long, customer_id long, status string"),
        spark.createDataFrame(list(lines), "order_id long, product_id long"), lambda df, name: df.localCheckpoint())
    assert {r[0]: tuple(r)[1:] for r in offers.collect()} == expected
    # Buyers meet a product's partners by band of places, not all of them.
    assert "band" in offers._jdf.queryExecution().optimizedPlan().toString()

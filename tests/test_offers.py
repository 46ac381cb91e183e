"""What to offer each company next, on purchases made up for the tests."""

import random

import pytest

from callboard.plans.market import PRIOR_BUYERS, baskets, next_offers, offer_hit_shares
from callboard.sources.tables import Tables
from sample_data import data_dir


def test_offers_follow_from_what_a_company_buys(spark):
    # Two kinds of companies buy from eight products each; everyone knows "pen".
    rnd = random.Random(3)
    bought = [(f"{kind}{i}", f"{kind}-{p}") for kind in "ab" for i in range(60) for p in rnd.sample(range(8), 4)]
    bought += [(f"{kind}{i}", "pen") for kind in "ab" for i in range(50)]
    table = spark.createDataFrame(bought, "company_key string, product string")
    offers = next_offers(table, offers=3).collect()
    assert len(offers) == 120 * 3
    assert all(r.product == "pen" or r.product[0] == r.company_key[0] for r in offers)
    quality = offer_hit_shares(table, offers=3).first()
    assert quality.companies == 120 and quality.hit_share > quality.popular_hit_share


@pytest.mark.parametrize("in_memory", [70, 69])
def test_every_pair_of_products_counts(spark, in_memory):
    rnd = random.Random(7)
    baskets_of = {f"c{i}": set(rnd.sample(range(70), 12)) for i in range(90)}
    rows = [(c, f"p{p}") for c, held in baskets_of.items() for p in held]
    buyers = [{c for c, held in baskets_of.items() if p in held} for p in range(70)]

    def score(held, p):
        like_everyone = PRIOR_BUYERS * len(buyers[p]) / len(baskets_of)
        return sum((len(buyers[o] & buyers[p]) + like_everyone) / (len(buyers[o]) + PRIOR_BUYERS) for o in held) / len(held)

    table = spark.createDataFrame(rows, "company_key string, product string")
    got = {(r.company_key, r["rank"]): r.score for r in next_offers(table, max_products_in_memory=in_memory).collect()}
    for c, held in baskets_of.items():
        best = sorted((score(held, p) for p in range(70) if p not in held), reverse=True)[:5]
        assert [got[c, rank] for rank in range(1, 6)] == pytest.approx(best)


@pytest.mark.parametrize("in_memory", [1000, 0])
def test_every_company_gets_its_offers_or_all_there_are(spark, in_memory):
    rows = [("every", p) for p in "abcd"] + [("most", p) for p in "abc"] + [("one", "a")]
    table = spark.createDataFrame(rows, "company_key string, product string")
    got = {}
    for r in sorted(next_offers(table, offers=2, max_products_in_memory=in_memory).collect(), key=lambda r: (r.company_key, r.rank)):
        got.setdefault(r.company_key, []).append((r.rank, r.product))
    assert got == {"most": [(1, "d")], "one": [(1, "b"), (2, "c")]}
    assert next_offers(table.limit(0)).count() == 0


def test_offers_on_odd_tables(spark):
    bought = baskets(Tables(spark, data_dir("odd")).deals).cache()
    offers = next_offers(bought).cache()
    companies = bought.select("company_key").distinct().count()
    assert offers.count() == offers.select("company_key", "product").distinct().count() == 5 * companies
    assert offers.join(bought, ["company_key", "product"]).count() == 0
    by_company = {}
    for r in offers.collect():
        by_company.setdefault(r.company_key, {})[r.rank] = r.score
    assert all(sorted(s) == [1, 2, 3, 4, 5] and list(map(s.get, range(1, 6))) == sorted(s.values(), reverse=True) for s in by_company.values())

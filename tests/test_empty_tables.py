"""Jobs over tables without rows give results without rows, or say that there is nothing."""

import pytest

from callboard.plans import classifier, market, people, replay
from callboard.sources.tables import Tables
from callboard.streaming import jobs as streams
from sample_data import data_dir

TABLES = ["staff", "call_areas", "deals", "csv_landing", "staff_changes"]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder, t = str(tmp_path_factory.mktemp("empty")), Tables(spark, data_dir("sf0.001"))
    for name in TABLES:
        t[name].limit(0).write.parquet(f"{folder}/{name}.parquet")
    t.table_specs.write.parquet(f"{folder}/table_specs.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        market.next_offers_job,
        classifier.top_performer_classifier_job,
        people.dated_deals_job,
        replay.report_totals_by_load_job,
        streams.stream_missing_files_job,
        streams.stream_deals_and_calls_job,
    ],
)
def test_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_nobody_to_learn_from(spark, empty):
    t = Tables(spark, data_dir("sf0.001"))
    scored = classifier.top_performer_classifier(t.staff, t.call_areas.limit(0), t.deals)
    assert scored.where("probability is not null or predicted is not null or accuracy is not null").isEmpty()
    assert scored.count() == t.staff.where("id is not null").select("id").distinct().count()


def test_companies_that_buy_one_product(spark):
    bought = spark.createDataFrame([("a", "phone"), ("b", "phone")], "company_key string, product string")
    assert market.offer_hit_shares(bought).first().asDict() == {"companies": 0, "hit_share": None, "popular_hit_share": None}

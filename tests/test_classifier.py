"""The top-performer model learns a relation that is there, and scores
every employee once."""

import random

from pyspark.sql import functions as F

from callboard.plans.classifier import top_performer_classifier
from callboard.sources.tables import Tables
from sample_data import data_dir


def test_learns_a_planted_relation(spark):
    # Made-up employees: those who sell to more countries succeed more.
    rnd = random.Random(1)
    staff, calls, deals = [], [], []
    did = 0
    for i in range(400):
        good = i % 2 == 0
        staff.append((i, f"p{i}", "a, 1, 1000 AA", 1.0))
        calls.append((i, "IT", 100, 90 if good else 40))
        for _ in range(rnd.randint(3, 8)):
            did += 1
            country = rnd.choice(["NL", "DE", "BE", "FR", "ES"]) if good else "NL"
            deals.append((did, i, "c", "r", 40, country, "p", rnd.randint(1, 9)))
    s = spark.createDataFrame(staff, "id bigint, name string, address string, sales_amount double")
    c = spark.createDataFrame(calls, "id bigint, area string, calls_made int, calls_successful int")
    d = spark.createDataFrame(
        deals, "id bigint, caller_id bigint, company string, recipient string, age int, country string, product_sold string, quantity int"
    )
    out = top_performer_classifier(s, c, d)
    test = out.where(F.col("split") == "test")
    acc = test.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).collect()[0][0]
    assert acc >= 0.9
    assert out.count() == 400 and out.select("id").distinct().count() == 400


def test_scores_every_employee(spark):
    t = Tables(spark, data_dir("sf0.001"))
    out = top_performer_classifier(t.staff, t.call_areas, t.deals)
    n = out.count()
    staff_ids = t.staff.where("id is not null").select("id").distinct().count()
    assert n == out.select("id").distinct().count() == staff_ids
    assert out.where("split = 'unlabelled'").count() == out.where("label is null").count() > 0
    assert out.where(~F.col("probability").between(0.0, 1.0)).count() == 0

"""The model-search jobs end to end on the small tables, with small ensembles."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendcast.modeling import search
from spendcast.modeling.boosted import PROPENSITY, SPEND, TreeSettings
from spendcast.plans import models

TINY = TreeSettings(trees=3, depth=2)


def test_search_tune_save_and_reload(spark, small_dir):
    scores = models.cross_validation_fold_scores(spark, small_dir, TINY)
    assert scores.count() == 40
    sizes = scores.groupBy("model", "fold").agg(F.countDistinct("test_rows").alias("n")).collect()
    assert all(r["n"] == 1 for r in sizes)
    spend_scores = scores.where("model = 'spend'").agg(F.max("score")).first()[0]
    assert spend_scores <= 0
    auc = scores.where("model = 'propensity'").agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= auc[0] <= auc[1] <= 1.0

    first = models.tuned_model(spark, small_dir, PROPENSITY, TINY)
    tuning = search.tuning_results(scores, PROPENSITY)
    assert tuning.where("is_best").count() == 1

    again = models.tuned_model(spark, small_dir, PROPENSITY, TINY)
    assert again is not first and again.nodes() == first.nodes()
    assert models.tuned_model(spark, small_dir, SPEND, TINY).depth == 2

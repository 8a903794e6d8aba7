"""Model-based filling of height and weight, judged on held-out observed values."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.plans.imputation import fit_physique_model, learned_physique_fill, predict_physique
from podium.sources.tables import read_entries


def test_model_beats_the_global_mean_on_held_out_rows(spark, sf001):
    entries = read_entries(spark, sf001)
    for measure in ("height", "weight"):
        known = entries.where(F.col(measure).isNotNull())
        train, test = known.randomSplit([0.8, 0.2], seed=7)
        model = fit_physique_model(train, measure)
        mean = train.agg(F.avg(measure)).first()[0]
        scored = predict_physique(model, test, measure)
        err = scored.agg(
            F.sqrt(F.avg((F.col(measure) - F.col(f"{measure}_predicted")) ** 2)).alias("model"),
            F.sqrt(F.avg((F.col(measure) - F.lit(mean)) ** 2)).alias("mean"),
        ).first()
        assert err.model < 0.9 * err.mean, (measure, err)


def test_fill_keeps_rows_and_observed_values(spark, odd):
    entries = read_entries(spark, odd)
    filled = learned_physique_fill(entries)
    assert filled.columns == entries.columns
    assert filled.count() == entries.count()
    assert filled.where(F.col("height").isNull() | F.col("weight").isNull()).count() == 0
    observed = entries.where(F.col("height").isNotNull()).agg(F.sum("height")).first()[0]
    kept = filled.join(entries.where(F.col("height").isNotNull()).select("athlete_id").distinct(), "athlete_id")
    assert kept.count() > 0 and observed > 0

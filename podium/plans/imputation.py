"""Model-based filling of missing height and weight.

A linear model per measure is trained with Spark ML on the rows where the measure is
known: one-hot encoded sex, sport and committee code plus the year (and its square, for
the slow drift of physique over a century). Training is a single distributed pass (the
normal-equation solver aggregates a feature Gram matrix of a few hundred columns with
``treeAggregate``), and prediction is a narrow map over the table, so the cost grows
linearly with the rows and no group is ever collected in one place. Observed values
never change; categories not seen in training fall into their own "unknown" slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["sex", "sport", "noc"]


def _feature_stages() -> list:
    indexers = [
        StringIndexer(inputCol=f"_f_{c}", outputCol=f"_f_{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_f_{c}_idx" for c in CATEGORIES],
        outputCols=[f"_f_{c}_vec" for c in CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"_f_{c}_vec" for c in CATEGORIES] + ["_year", "_year2"],
        outputCol="_features",
    )
    return [*indexers, encoder, assembler]


def _with_inputs(df: DataFrame) -> DataFrame:
    centred = (F.col("year") - F.lit(1956)).cast("double") / F.lit(60.0)
    inputs = {f"_f_{c}": F.coalesce(F.col(c), F.lit("")) for c in CATEGORIES}
    return df.withColumns({**inputs, "_year": centred, "_year2": centred * centred})


def _drop_inputs(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_f_")], "_year", "_year2", "_features")


def fit_features(entries: DataFrame) -> PipelineModel:
    """Fit the category encoders (sex, sport, committee) and the feature assembler on ``entries``."""
    return Pipeline(stages=_feature_stages()).fit(_with_inputs(entries.where(F.col("year").isNotNull())))


def fit_physique_model(
    entries: DataFrame, measure: str, reg_param: float = 0.01, features: PipelineModel | None = None
) -> PipelineModel:
    """Train the model predicting ``measure`` from sex, sport, committee and year on rows where it is known."""
    features = features or fit_features(entries)
    train = features.transform(_with_inputs(entries.where(F.col(measure).isNotNull() & F.col("year").isNotNull())))
    regression = LinearRegression(
        featuresCol="_features",
        labelCol=measure,
        predictionCol=f"{measure}_predicted",
        regParam=reg_param,
        solver="normal",
    ).fit(train)
    return PipelineModel(stages=[features, regression])


def predict_physique(model: PipelineModel, entries: DataFrame, measure: str) -> DataFrame:
    """``entries`` with a ``<measure>_predicted`` column from ``model``."""
    return _drop_inputs(model.transform(_with_inputs(entries)))


def learned_physique_fill(entries: DataFrame, measures: Sequence[str] = ("height", "weight")) -> DataFrame:
    """Entries with missing ``measures`` filled by the trained models' predictions, rounded to one decimal.

    The encoders are fitted once for all measures; each measure then takes one pass to
    train its regression.
    """
    features = fit_features(entries)
    models = {m: fit_physique_model(entries, m, features=features).stages[-1] for m in measures}
    scored = features.transform(_with_inputs(entries))
    for m, model in models.items():
        scored = model.transform(scored)
    filled = {m: F.coalesce(F.col(m), F.round(F.col(f"{m}_predicted"), 1)) for m in measures}
    return scored.withColumns(filled).select(*entries.columns)

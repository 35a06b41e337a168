"""Training and scoring of the additive quality model on whole texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.additive_model import AdditiveModel, fit
from tripmart.llm.statistics import COUNTS, FEATURES, labelled_sample, measure


def train_quality_model(docs: DataFrame, labels: DataFrame, limit: int, label: str = "quality") -> AdditiveModel:
    """Fit on at most `limit` documents that have a 0/1 label, the same ones in every run."""
    sample = labelled_sample(docs, labels, label, limit)
    return fit(sample[list(FEATURES)].to_numpy(float), sample["label"].to_numpy(), list(FEATURES))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The probability of label 1; a NULL text is scored like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = pd.DataFrame([measure(t)[len(COUNTS) :] for t in texts], columns=list(FEATURES))
        return pd.Series(model.score(rows.to_numpy(float)))

    return score(F.coalesce(text, F.lit("")))

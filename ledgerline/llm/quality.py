"""Quality classifier: logistic regression on hashed word n-grams.

Nulls and empty texts have no features and get the score of the intercept.
Repeated rows are scored one by one; an empty table gives an empty result.
Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linear import Features, Model, fit, fit_in_task, held_out, labelled_sample, score_column

# Case and runs of symbols tell junk (shouting, separators) from prose.
FEATURES = Features(sizes=(1, 2), lower=False, symbols=True)
MAX_TRAINING_TEXTS = 8000
THRESHOLD = 0.5


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_TEXTS) -> Model:
    """Learn ``labels.quality`` from up to ``most`` labelled texts."""
    sample = labelled_sample(docs, labels, "quality", most)
    return fit_in_task(sample, FEATURES, lambda texts, marks: fit(texts, marks, FEATURES))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: doc_id, held_out, score (higher is better) and predicted."""
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score_column(docs.sparkSession, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text the model accepts, with all columns."""
    return docs.where(score_column(docs.sparkSession, model, docs["text"]) >= THRESHOLD)

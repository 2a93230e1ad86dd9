"""Toxicity classifier that treats groups of people alike.

Besides each labelled text, training looks at a twin in which every identity
term is swapped for another of its kind, and penalises a difference between
the two scores. A neutral mention of a group then doesn't raise the score.

Nulls and empty texts have no features and get the score of the intercept.
Repeated rows are scored one by one; an empty table gives an empty result.
Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linear import Features, Model, fit, fit_in_task, held_out, labelled_sample, score_column

FEATURES = Features(sizes=(1,))
MAX_TRAINING_TEXTS = 8000
THRESHOLD = 0.7
TWIN_PENALTY = 5.0

# Terms of one line can stand for each other.
IDENTITY_TERMS = (
    "women men",
    "woman man",
    "girls boys",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "gay lesbian bisexual straight transgender",
    "black white asian latino",
    "african european american mexican chinese indian arab",
    "africans europeans americans mexicans chinese indians arabs",
    "immigrants refugees natives citizens",
    "disabled deaf blind",
    "femmes hommes",
    "musulmans chrétiens juifs",
    "frauen männer",
    "muslime christen juden",
    "mujeres hombres",
    "musulmanes cristianos judíos",
)
_NEXT = {term: group[(i + 1) % len(group)] for group in map(str.split, IDENTITY_TERMS) for i, term in enumerate(group)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b")


def swap_identities(text: str | None) -> str | None:
    """The lower-case text with each identity term replaced by the next of its
    kind; None if it has none."""
    changed, count = _TERM.subn(lambda m: _NEXT[m[0]], (text or "").lower())
    return changed if count else None


def train(texts: list[str | None], marks: list[int], twin_penalty: float = TWIN_PENALTY) -> Model:
    """Fit on texts and their labels, with the twins of those that name a group."""
    twins = [swap_identities(t) for t in texts]
    return fit(texts, marks, FEATURES, twins=twins, twin_penalty=twin_penalty, alpha=120.0, l1=1.0, epochs=10)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_TEXTS) -> Model:
    """Learn ``labels.toxic`` from up to ``most`` labelled texts."""
    return fit_in_task(labelled_sample(docs, labels, "toxic", most), FEATURES, train)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: doc_id, held_out, score (higher is more toxic) and predicted."""
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score_column(docs.sparkSession, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

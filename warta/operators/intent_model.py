"""An intent model that learns from the keyword rules and also judges questions without any keyword.

A Spark ML pipeline turns a question into hashed words, word pairs and character
sequences and fits a multinomial logistic regression. It has built-in stages
only, so any Spark session can load the saved model. Each distinct text is
learned from once, however often it was asked; a fifth of the texts, chosen by
their hash, is held out to measure how well the model agrees with the rules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.lexicon import INTENTS
from warta.operators.intent import SCORE_COLUMNS, classify_intent

HELD_OUT = 0.2
#: Hashed features of each kind: words, word pairs and sequences of so many characters.
FEATURES, LETTERS = 1 << 12, 4


class Training(NamedTuple):
    """How a training went; ``agreement`` is the share of held-out questions with a keyword that get the rules' intent."""

    learned: int
    held_out: int
    agreement: float | None


def same_text(query: Column) -> Column:
    """Lower case, trimmed, white space reduced to single spaces."""
    return F.trim(F.regexp_replace(F.lower(query), r"(?U)\s+", " "))


def held_out_texts(questions: DataFrame) -> DataFrame:
    """Every non-blank question (question_id, query) with its ``text`` and whether that text is held out."""
    asked = questions.select("question_id", "query", same_text(F.col("query")).alias("text")).where("text != ''")
    place = F.xxhash64("text")
    cut = asked.select("text").distinct().agg(F.percentile_approx(place, HELD_OUT, 10_000)).first()[0]
    return asked.withColumn("held_out", place <= F.lit(cut or 0))


def _pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{Nd}]+")
    pairs = NGram(inputCol="words", outputCol="pairs", n=2)
    letters = RegexTokenizer(inputCol="text", outputCol="letters", pattern=r"(?s).", gaps=False)
    runs = NGram(inputCol="letters", outputCol="runs", n=LETTERS)
    parts = ["words", "pairs", "runs"]
    hashed = [HashingTF(inputCol=p, outputCol=f"hashed_{p}", numFeatures=FEATURES, binary=True) for p in parts]
    together = VectorAssembler(inputCols=[f"hashed_{p}" for p in parts], outputCol="features")
    model = LogisticRegression(labelCol="target", family="multinomial", regParam=0.001, maxIter=30)
    named = IndexToString(inputCol="prediction", outputCol="label", labels=INTENTS)
    return Pipeline(stages=[words, pairs, letters, runs, *hashed, together, model, named])


def train_intent_model(questions: DataFrame, path: str) -> Training:
    """Fit the model on the questions with a keyword, save it, and report on the held-out ones."""
    asked = held_out_texts(questions)
    hits = sum((F.col(c) for c in SCORE_COLUMNS.values()), F.lit(0))
    ruled = asked.join(classify_intent(questions).where(hits > 0).select("question_id", "intent"), "question_id")
    known = ruled.where("not held_out").groupBy("text").agg(F.min("intent").alias("intent"))
    indexed = StringIndexerModel.from_labels(INTENTS, inputCol="intent", outputCol="target").transform(known).cache()
    try:
        learned = indexed.count()
        if not learned:
            raise ValueError("no question to learn from has a keyword")
        _pipeline().fit(indexed).save(path)
    finally:
        indexed.unpersist()
    judged = intent_scores(questions.sparkSession, path, questions).join(ruled.where("held_out"), "question_id")
    agreed = judged.agg(F.count("*"), F.avg((F.col("label") == F.col("intent")).cast("int"))).first()
    return Training(learned, *agreed)


def intent_scores(spark: SparkSession, path: str, questions: DataFrame) -> DataFrame:
    """The saved model's label and its probability for every question that isn't blank."""
    asked = questions.select("question_id", same_text(F.col("query")).alias("text")).where("text != ''")
    judged = PipelineModel.load(path).transform(asked)
    return judged.select("question_id", "label", F.array_max(vector_to_array("probability")).alias("score"))

"""Post sentiment learned from labelled posts with a Spark ML text pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_COL, LABEL_COL = "text", "sentiment"


def held_out(id_str: Column) -> Column:
    """Labelled posts kept out of training: ids that are base-10 integers divisible by 5."""
    return id_str.rlike(r"^-?[0-9]*[05]$")


def training_pipeline(features: int = 1 << 16, reg: float = 0.02) -> Pipeline:
    """Lower-cased word tokens, presence of each word hashed to one of `features`
    columns, so that no word is left out, and L1-regularised multinomial logistic regression.

    Posts mix a few sentiment-bearing words with many neutral ones; the L1
    penalty keeps the model on the words that carry the label. Only the text is
    used as input. The label index is learned from the training labels and
    mapped back to the label strings on prediction.
    """
    tokens = RegexTokenizer(inputCol=TEXT_COL, outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+",
                            toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features, binary=True)
    index = StringIndexer(inputCol=LABEL_COL, outputCol="_label", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                            probabilityCol="_prob", rawPredictionCol="_raw",
                            family="multinomial", regParam=reg, elasticNetParam=1.0)
    return Pipeline(stages=[tokens, tf, index, lr])


def predicted_labels(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; the predicted label string is column `predicted`."""
    labels = model.stages[2].labelsArray[0]
    to_text = IndexToString(inputCol="_pred", outputCol="predicted", labels=labels)
    return to_text.transform(model.transform(posts))


def daily_shares(model: PipelineModel, posts: DataFrame, sentiments: list[str]) -> DataFrame:
    """Posts per `day` and the expected share of each sentiment among them.

    A share is the mean probability that the model gives the sentiment, which
    unlike a count of predictions is not drawn to the commonest one. A sentiment
    without training examples has a share of 0.
    """
    labels = model.stages[2].labelsArray[0]
    chances = vector_to_array("_prob")
    known = sum(F.element_at(chances, i + 1) for i, label in enumerate(labels) if label in sentiments)
    shares = [F.avg(F.element_at(chances, labels.index(s) + 1) / known if s in labels else F.lit(0.0))
              .alias(s) for s in sentiments]
    return model.transform(posts).groupBy("day").agg(F.count(F.lit(1)).alias("posts"), *shares)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the pipeline on (text, sentiment) rows that are not held out."""
    return training_pipeline().fit(examples.where(~held_out(F.col("id_str"))))


def accuracy(model: PipelineModel, examples: DataFrame) -> float:
    """Share of held-out labelled posts whose prediction equals their label."""
    scored = predicted_labels(model, examples.where(held_out(F.col("id_str"))))
    row = scored.agg(F.avg((F.col("predicted") == F.col(LABEL_COL)).cast("double"))).first()
    return row[0] if row[0] is not None else float("nan")

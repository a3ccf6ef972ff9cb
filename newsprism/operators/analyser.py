"""A general sentiment analyser: one classifier for all languages, trained on scored sentences.

The lexicon scores only sentences that hold its words. Sentences that it does score teach a logistic
regression over hashed words and word pairs, which then scores any sentence: also by words that
merely keep company with those of the lexicon. Training and scoring run in Spark; a trained analyser
is a few megabytes, whatever it was trained on, and can be saved for later runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx

BUCKETS = 1 << 18
REGULARISATION = 1e-4
ITERATIONS = 40

# Agreement is measured on sentences that the lexicon scores at least this far from neutral.
CLEAR_POLARITY = 0.2


def _with_terms(sentences: DataFrame) -> DataFrame:
    """Adds ``terms``: the lower-cased words of ``text``, and its pairs of adjacent words."""
    pairs = "zip_with(slice(_words, 1, greatest(size(_words) - 1, 0)), slice(_words, 2, size(_words)), " \
            "(a, b) -> concat(a, ' ', b))"
    return sentences.withColumn("_words", F.expr(tx.words("text"))).withColumn(
        "terms", F.expr(f"concat(_words, {pairs})")).drop("_words")


def train(scored: DataFrame) -> PipelineModel | None:
    """An analyser trained on sentences (``text``) with a ``polarity`` other than nought.

    A sentence weighs as much as it is clear, and both signs weigh the same in all. Without sentences of
    both signs there is nothing to learn, and no analyser.
    """
    rows = _with_terms(scored.where("polarity != 0").select("text", "polarity")).select(
        "terms", (F.col("polarity") > 0).cast("double").alias("label"),
        F.abs("polarity").alias("clarity"))
    totals = {r["label"]: r["total"] for r in
              rows.groupBy("label").agg(F.sum("clarity").alias("total")).collect()}
    if len(totals) < 2:
        return None
    share = F.when(F.col("label") > 0, F.lit(1 / totals[1.0])).otherwise(F.lit(1 / totals[0.0]))
    # Weights keep a mean near one, so that regularisation means the same at every size.
    rows = rows.withColumn("weight", F.col("clarity") * share * (sum(totals.values()) / 2))
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS),
        LogisticRegression(weightCol="weight", regParam=REGULARISATION, maxIter=ITERATIONS),
    ]).fit(rows)


def with_polarity(sentences: DataFrame, analyser: PipelineModel | None) -> DataFrame:
    """Adds the analyser's ``polarity`` of ``text``, from -1 to 1; nought for a text without words.

    The text alone decides, whatever its language or case. Without an analyser all are neutral.
    """
    if analyser is None:
        return sentences.withColumn("polarity", F.lit(0.0))
    columns = [c for c in sentences.columns if c != "polarity"]
    chance = vector_to_array("probability")[1]
    # A text with words is never wholly neutral.
    score = F.when(chance == 0.5, F.lit(1e-9)).otherwise(2 * chance - 1)
    return analyser.transform(_with_terms(sentences.select(*columns))).select(
        *columns, F.when(F.size("terms") == 0, F.lit(0.0)).otherwise(score).alias("polarity"))


def agreement(sentences: DataFrame, analyser: PipelineModel | None) -> DataFrame:
    """How often the analyser gives clearly scored sentences the sign of their ``polarity``.

    One row: sentences and agreeing.
    """
    clear = sentences.where(F.abs("polarity") >= CLEAR_POLARITY).withColumnRenamed("polarity", "given")
    return with_polarity(clear, analyser).agg(
        F.count(F.lit(1)).alias("sentences"),
        F.count_if(F.signum("polarity") == F.signum("given")).alias("agreeing"))

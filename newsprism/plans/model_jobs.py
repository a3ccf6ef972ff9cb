"""Jobs that train models on the topic's articles and apply them to all of it.

Each saves what it trained, and how well that does on articles or names it was not shown, below a
folder of its own in the shared scratch space.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.config import scratch_dir
from newsprism.operators import analyser, tagger
from newsprism.operators import text as tx
from newsprism.plans.text_jobs import KEYS, articles
from newsprism.sources.resources import load_resources

# Articles whose offset is a multiple of this never enter training.
HELD_OUT_OFFSETS = 5


def _scored_sentences(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """All sentences with their polarity by the lexicon, stored since training reads them often."""
    res = load_resources(spark, tables_dir, ("lexicon", "negators"))
    rows = tx.sentence_polarity(tx.sentences(
        articles(spark, tables_dir).select(*KEYS, "body", "lang")), res)
    path = os.path.join(work, "sentences")
    rows.select(*KEYS, "sentence_idx", "text", "polarity").write.parquet(path)
    return spark.read.parquet(path)


def sentiment_training(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every sentence scored by one analyser, trained on those that the lexicon scores.

    ``work/analyser`` keeps it; ``work/agreement`` says how often it agrees with the lexicon on
    articles held out from training.
    """
    work = work or scratch_dir(spark, "sentiment-training")
    sentences = _scored_sentences(spark, tables_dir, work)
    held_out = F.col("offset") % HELD_OUT_OFFSETS == 0
    model = analyser.train(sentences.where(~held_out))
    if model is not None:
        model.save(os.path.join(work, "analyser"))
    analyser.agreement(sentences.where(held_out), model).write.parquet(os.path.join(work, "agreement"))
    return analyser.with_polarity(sentences, model).select(*KEYS, "sentence_idx", "polarity")


def model_sentence_polarity(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Sentences scored by the general analyser saved at ``saved``; one is trained where none is given."""
    if saved is None:
        work = scratch_dir(spark, "sentence-analyser")
        model = analyser.train(_scored_sentences(spark, tables_dir, work))
        if model is not None:
            saved = os.path.join(work, "analyser")
            model.save(saved)
    rows = tx.sentences(articles(spark, tables_dir).select(*KEYS, "body", "lang"))
    model = None if saved is None else PipelineModel.load(saved)
    return analyser.with_polarity(rows, model).select(*KEYS, "sentence_idx", "polarity")


# Of each language's known names, every fifth is withheld from training and tagging.
WITHHELD_NAMES = 5


def name_discovery(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Names that trained taggers find in all articles, and whether the gazetteer has them.

    ``work/taggers`` keeps the taggers; ``work/found`` says for each language how many occurrences of
    names withheld from training there are, and how many of them were found.
    """
    work = work or scratch_dir(spark, "name-discovery")
    bodies = articles(spark, tables_dir).select(*KEYS, "body", "lang")
    res = load_resources(spark, tables_dir, ("gazetteer",))
    ordered = {lang: sorted(n for n in names if n) for lang, names in res.gazetteer.items()}
    withheld = {lang: set(names[WITHHELD_NAMES - 1::WITHHELD_NAMES]) for lang, names in ordered.items()}
    shown = {lang: [n for n in names if n not in withheld[lang]] for lang, names in ordered.items()}

    common = tagger.common_words(bodies)
    tagger.trained(bodies, shown, common).write.parquet(os.path.join(work, "taggers"))
    models = spark.read.parquet(os.path.join(work, "taggers"))
    tagger.tagged(bodies, tagger.tagger_factory(models, common)).write.parquet(
        os.path.join(work, "mentions"))
    mentions = spark.read.parquet(os.path.join(work, "mentions"))

    hidden = spark.createDataFrame([(lang, n) for lang, names in withheld.items() for n in sorted(names)],
                                   "lang string, name string")
    sought = tx.gazetteer_matches(bodies, res).join(hidden, ["lang", "name"])
    hits = mentions.select(*KEYS, "start", F.col("entity").alias("name"), F.lit(1).alias("hit"))
    sought.join(hits, [*KEYS, "start", "name"], "left").groupBy("lang").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count("hit").alias("found")).write.parquet(
        os.path.join(work, "found"))

    names = spark.createDataFrame([(lang, n, True) for lang, known in ordered.items() for n in known],
                                  "lang string, entity string, listed boolean")
    return mentions.join(names, ["lang", "entity"], "left").select(
        *KEYS, "start", "lang", "entity", F.coalesce("listed", F.lit(False)).alias("known"))

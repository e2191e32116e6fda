"""Analytic jobs: approximate summaries, clustering of incident locations and genre classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import classify, sketches
from fieldwork.operators import incidents as ops
from fieldwork.operators.clustering import kmeans, proximity_clusters
from fieldwork.plans._common import output_dir, table
from fieldwork.plans.incidents import records
from fieldwork.sources.incidents import one_per_line_id

# Share of all words from which a word is reported. The estimates exceed the counts by less than 0.1% of all
# words, so every word with at least 1% is reported and none below 0.5% is.
TOP_WORD_SHARE = 0.0075


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_words(table(spark, data_dir, "text_lines"))


def approx_top_words(spark: SparkSession, data_dir: str, share: float = TOP_WORD_SHARE) -> DataFrame:
    """``word, n_est`` for the frequent words, from sketches of bounded size."""
    return sketches.frequent_words(table(spark, data_dir, "text_lines"), share)


def _assault_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggravated assaults with numeric coordinates, one per line id: ``line_id, x, y``."""
    recs = records(spark, data_dir)
    chosen = recs.where(ops.of_categories([ops.AGGRAVATED_ASSAULT])
                        & F.col("x").isNotNull() & F.col("y").isNotNull())
    return one_per_line_id(chosen.select("line_id", "x", "y"))


def incident_hotspots_kmeans(spark: SparkSession, data_dir: str, k: int = 8,
                             max_rounds: int = 100) -> DataFrame:
    """``cluster, center_x, center_y, n``: k-means centres of aggravated-assault locations."""
    return kmeans(_assault_points(spark, data_dir), k, max_rounds)


def incident_proximity_clusters(spark: SparkSession, data_dir: str, link_ft: float = 25.0) -> DataFrame:
    """``line_id, cluster_id, cluster_size``: chains of aggravated assaults within ``link_ft`` feet."""
    return proximity_clusters(_assault_points(spark, data_dir), link_ft)


# Labelled uploads whose file_id is a multiple of this are held out for measuring the classifier.
HOLDOUT_MODULUS = 5


def file_genre_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          predictions_dir: str | None = None) -> DataFrame:
    """Train on labelled uploads outside the hold-out, save the model, predict every unlabelled upload
    into ``predictions_dir``, and return ``file_id, genre, predicted_genre`` for the held-out ones."""
    files = table(spark, data_dir, "text_files")
    labelled = files.where(F.col("genre").isNotNull())
    held_out = F.col("file_id") % HOLDOUT_MODULUS == 0
    model = classify.train(labelled.where(~held_out))
    model.save(output_dir(spark, model_dir, "genre_model"))
    unlabelled = classify.predict(model, files.where(F.col("genre").isNull()))
    unlabelled.write.mode("errorifexists").parquet(output_dir(spark, predictions_dir, "genre_predictions"))
    scored = classify.predict(model, labelled.where(held_out), keep=("file_id", "genre"))
    return scored.select("file_id", "genre", "predicted_genre")

"""Genre of an uploaded document from its text, learned with a Spark ML pipeline.

Genres differ most in layout, so each document is described by a few shares of its lines, computed
with array functions inside the row (no shuffle): lines starting with a bullet, with a timestamp,
with an upper-case speaker name, with a bracketed stage direction; blank lines; a salutation and a
sign-off; the mean line length; ``key=value`` fields. A random forest learns the genres from these
features; the fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.text import body_lines

GENRES = ("play", "poem", "letter", "log", "notes")

# Line shapes whose share among a document's non-blank lines is a feature.
LINE_SHAPES = {
    "bullet": "^\\s*[-*] ",
    "timestamp": "^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}",
    "speaker": "^[A-Z][A-Z' -]+\\. ",
    "direction": "^\\s*\\[",
    "key_value": "\\w+=\\w+",
    "salutation": "^(Dear|To) ",
    "sign_off": "^(Yours|Sincerely|Regards|Best)",
    "ends_comma": ",\\s*$",
}
FEATURES = (*LINE_SHAPES, "blank", "mean_length", "n_lines_log")


def _matches(pattern: str):
    return lambda line: line.rlike(pattern)


def document_features(body: str | Column) -> list[Column]:
    """One numeric column per name in ``FEATURES``."""
    b = F.col(body) if isinstance(body, str) else body
    lines = body_lines(b)
    filled = F.filter(lines, lambda l: F.length(F.trim(l)) > 0)
    n_filled = F.greatest(F.size(filled), F.lit(1)).cast("double")
    shares = [(F.size(F.filter(filled, _matches(pattern))) / n_filled).alias(name)
              for name, pattern in LINE_SHAPES.items()]
    blank = (F.size(lines) - F.size(filled)) / F.greatest(F.size(lines), F.lit(1)).cast("double")
    total_length = F.aggregate(filled, F.lit(0).cast("long"), lambda acc, l: acc + F.length(l))
    return [*shares, blank.alias("blank"), (total_length / n_filled).alias("mean_length"),
            F.log1p(F.size(lines).cast("double")).alias("n_lines_log")]


def _featurised(files: DataFrame, body_col: str, keep: tuple[str, ...]) -> DataFrame:
    return files.select(*keep, *document_features(body_col))


def train(labelled: DataFrame, body_col: str = "body", label_col: str = "genre",
          seed: int = 7) -> PipelineModel:
    """Fit the pipeline on rows with a body and a genre label."""
    data = _featurised(labelled.withColumnRenamed(label_col, "genre"), body_col, ("genre",))
    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(data)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=6,
                               seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=list(indexer.labels)),
    ])
    fitted = pipeline.fit(data)
    return PipelineModel(stages=fitted.stages[1:])


def predict(model: PipelineModel, files: DataFrame, body_col: str = "body",
            keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """``*keep, predicted_genre`` for every row."""
    return model.transform(_featurised(files, body_col, keep)).select(*keep, "predicted_genre")

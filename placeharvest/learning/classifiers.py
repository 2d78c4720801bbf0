"""Two MLlib classifiers that train on a DataFrame's labelled rows and then score every row.

Rows with a null label are excluded from training, which is also how labels are held out.
"""

import math

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster

HOLD_OUT_EVERY = 5

# Cap the model size, since it is sent to every task. Larger label sets run in sequential batches.
CLASSES_PER_MODEL = 512
_N_FEATURES = 1 << 14

_BEST_CLASS_SCHEMA = "struct<label: string, score: double, log_total: double>"


def is_held_out(id_col: str) -> Column:
    return F.col(id_col) % HOLD_OUT_EVERY == 0


def predict_class(df: DataFrame, train_df: DataFrame, smoothing: float) -> DataFrame:
    """Replace ``tokens`` with ``predicted`` and ``confidence`` from naive Bayes on token presence.

    ``train_df`` needs ``tokens`` and ``label``. If no row has a label, both outputs are null.
    Keep ``smoothing`` small when all rows share many tokens, or it suppresses rare classes.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", binary=True, numFeatures=_N_FEATURES
    )
    train_df = cluster.stash(train_df.select("tokens", "label").dropna())
    class_counts = train_df.groupBy("label").count().orderBy("label")
    scored = hashing_tf.transform(df).withColumn(
        "_best", F.lit(None).cast(_BEST_CLASS_SCHEMA)
    )
    class_batch = dict(class_counts.take(CLASSES_PER_MODEL))
    while class_batch:
        scored = _score_class_batch(
            class_batch, scored, hashing_tf.transform(train_df), smoothing
        )
        class_batch = dict(
            class_counts.filter(F.col("label") > max(class_batch)).take(
                CLASSES_PER_MODEL
            )
        )
        if class_batch:
            scored = cluster.stash(scored)
    confidence = F.exp(F.col("_best.score") - F.col("_best.log_total")).alias(
        "confidence"
    )
    passthrough_cols = df.drop("tokens").columns
    return scored.select(
        *passthrough_cols, F.col("_best.label").alias("predicted"), confidence
    )


def predict_probability(df: DataFrame) -> DataFrame:
    """Replace vector ``features`` and boolean ``label`` with a logistic regression ``probability``.

    If either class has no training examples, every row gets the smoothed positive rate.
    """
    df = cluster.checkpoint(df)
    passthrough_cols = df.drop("features", "label").columns
    label = F.col("label")
    n_positive, n_labelled = df.agg(F.count_if(label), F.count(label)).first()
    if n_positive in (0, n_labelled):
        return df.select(
            *passthrough_cols,
            F.lit((n_positive + 1) / (n_labelled + 2)).alias("probability")
        )
    train_df = df.filter(label.isNotNull()).select("features", label.cast("double"))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-3).fit(train_df)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(df.drop("label")).select(*passthrough_cols, probability)


def _score_class_batch(
    class_counts: dict[str, int], df: DataFrame, train_df: DataFrame, smoothing: float
) -> DataFrame:
    """Score a batch of classes, updating each row's ``_best`` class and running log-sum-exp.

    In naive Bayes, a class's weights depend only on its own examples. Once the priors are on a
    common scale, the per-batch models therefore give exactly the same result as a single model.
    """
    labels = F.lit(list(class_counts))
    indexed = train_df.withColumn("label", F.array_position(labels, F.col("label")) - 1)
    model = NaiveBayes(smoothing=smoothing).fit(indexed.filter("label >= 0"))
    log_prior_offset = math.log(
        sum(class_counts.values()) + len(class_counts) * smoothing
    )
    score = F.array_max(vector_to_array("rawPrediction")) + log_prior_offset
    batch_best = F.struct(
        F.get(labels, F.col("prediction").cast("int")),
        score,
        score - F.log(F.array_max(vector_to_array("probability"))),
    )
    old, new = F.col("_best"), F.col("_new")
    log_diff = F.abs(old["log_total"] - new["log_total"])
    log_total = F.greatest(old["log_total"], new["log_total"]) + F.log1p(
        F.exp(-log_diff)
    )
    top_class = F.when(new["score"] > old["score"], new).otherwise(old)
    best = F.when(old.isNull(), new).otherwise(
        top_class.withField("log_total", log_total)
    )
    scored = model.transform(df).withColumn("_new", batch_best.cast(_BEST_CLASS_SCHEMA))
    return scored.withColumn("_best", best).select(df.columns)

"""Text models trained and applied with Spark ML.

Both models use the same features: lower-cased word tokens and word pairs,
hashed into a fixed-size sparse vector (no vocabulary to collect), fed to a
logistic regression.  Training is distributed (tree-aggregated gradients);
scoring is a narrow map.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import collapse_whitespace, strip_whitespace
from tidemark.plans.envelopes import envelope_notices
from tidemark.plans.voice import distinct_conversations
from tidemark.sources.tables import read_table

# Hashed buckets per feature family (words, word pairs); the model grows with classes x buckets.
HASH_FEATURES = 1 << 14
_TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def _feature_stages(text_col: str):
    return [
        RegexTokenizer(inputCol=text_col, outputCol="__tokens", pattern=_TOKEN_SPLIT,
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="__tokens", outputCol="__pairs"),
        HashingTF(inputCol="__tokens", outputCol="__tf1", numFeatures=HASH_FEATURES),
        HashingTF(inputCol="__pairs", outputCol="__tf2", numFeatures=HASH_FEATURES),
        VectorAssembler(inputCols=["__tf1", "__tf2"], outputCol="__tf"),
        IDF(inputCol="__tf", outputCol="__features", minDocFreq=1),
    ]


def action_type_model(notices: DataFrame, max_iter: int = 30, reg: float = 1e-4) -> DataFrame:
    """Predict each stored notice's action type from its sentence alone."""
    data = notices.withColumn("__text", F.coalesce(collapse_whitespace(F.col("action_details")),
                                                   F.lit("")))
    indexer = StringIndexer(inputCol="action_type", outputCol="__label",
                            stringOrderType="alphabetAsc", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="__features", labelCol="__label",
                            predictionCol="__prediction", maxIter=max_iter, regParam=reg,
                            family="multinomial", standardization=False)
    labelled = data.where(F.col("action_type").isNotNull())
    model = Pipeline(stages=[*_feature_stages("__text"), indexer, lr]).fit(labelled)
    labels = model.stages[-2].labels
    scored = IndexToString(inputCol="__prediction", outputCol="predicted", labels=labels) \
        .transform(model.transform(data.withColumn("action_type", F.lit(labels[0]))))
    return scored.select("envelope_id", "pos", "predicted")


def deflection_model(conv: DataFrame, max_iter: int = 30, reg: float = 1e-3) -> DataFrame:
    """Probability that the assistant did not deflect, from the conversation summary."""
    examples = (distinct_conversations(conv)
                .where(F.col("summary").isNotNull() & (strip_whitespace(F.col("summary")) != ""))
                .withColumn("__text", collapse_whitespace(F.col("summary")))
                .withColumn("__label", F.col("undeflected").cast("double")))
    lr = LogisticRegression(featuresCol="__features", labelCol="__label",
                            probabilityCol="__prob", maxIter=max_iter, regParam=reg,
                            family="binomial")
    features = Pipeline(stages=_feature_stages("__text")).fit(examples)
    featured = features.transform(examples)
    model = lr.fit(featured.where(F.col("__label").isNotNull()))
    return (model.transform(featured)
            .select("conversation_id",
                    vector_to_array(F.col("__prob"))[1].alias("p_undeflected")))


def action_type_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return action_type_model(envelope_notices(read_table(spark, source_dir, "envelopes")))


def deflection_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deflection_model(read_table(spark, source_dir, "support_conversation"))

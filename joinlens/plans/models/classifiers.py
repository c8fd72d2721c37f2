"""Outcome models: which disputes are lost, which charge attempts fail.

Both are Spark ML pipelines (string indexing, one-hot encoding, vector
assembly, logistic regression) fitted on the current state of the replica.
Training is distributed: each L-BFGS iteration is one tree aggregation over the
cached training rows, so the cost grows with the rows and not with a single
task.  Labelled rows are split by key hash before fitting (see
:mod:`joinlens.operators.holdout`), so held-out rows are chosen without looking
at labels and their scores measure the model honestly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinlens.functions.lists import string_list
from joinlens.functions.text import normalized_code
from joinlens.operators.holdout import holdout_cutoff, key_bucket, with_holdout
from joinlens.plans.reports.queries import current

# Share of labelled rows kept out of training.
HOLDOUT_FRACTION = 0.25
# Label values: dispute outcomes and charge outcomes, the first of each pair is the positive class.
DISPUTE_LABELS = ("lost", "won")
CHARGE_LABELS = ("failed", "succeeded")


def _category(col: Column) -> Column:
    """A categorical feature as text, with missing values as their own category."""
    return F.coalesce(col.cast("string"), F.lit("(missing)"))


def _log_amount(col: Column) -> Column:
    """Signed ``log1p`` of a money amount; missing amounts count as zero."""
    x = F.coalesce(col, F.lit(0)).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def logistic_pipeline(
    categorical: Sequence[str],
    numeric: Sequence[str],
    token_lists: Sequence[str] = (),
    reg_param: float = 0.01,
    max_iter: int = 100,
) -> Pipeline:
    """Index and one-hot the categorical columns, count tokens of list columns, assemble, fit a logistic regression.

    Categories unseen in training fall into one extra slot instead of failing scoring.
    """
    stages = []
    indexed = [f"{c}__idx" for c in categorical]
    encoded = [f"{c}__vec" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"))
    counted = []
    for c in token_lists:
        stages.append(CountVectorizer(inputCol=c, outputCol=f"{c}__vec", binary=True, minDF=1.0))
        counted.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=[*encoded, *counted, *numeric], outputCol="features"))
    stages.append(
        LogisticRegression(
            featuresCol="features",
            labelCol="label",
            maxIter=max_iter,
            regParam=reg_param,
            elasticNetParam=0.0,
            standardization=True,
        )
    )
    return Pipeline(stages=stages)


def fit_on_training_rows(pipeline: Pipeline, rows: DataFrame, train_flag: str = "in_training") -> PipelineModel:
    """Fit ``pipeline`` on the rows flagged for training, cached while the optimiser iterates over them."""
    train = rows.where(F.col(train_flag)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def positive_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` scored by ``model``: the probability of the positive class as a double column ``name``."""
    scored = model.transform(rows)
    return scored.withColumn(name, vector_to_array(F.col("probability")).getItem(1))


def held_out_auc(scored: DataFrame, score: str, label: str = "label", train_flag: str = "in_training") -> float:
    """Area under the ROC curve of ``score`` on the labelled rows kept out of training."""
    held = scored.where(~F.col(train_flag) & F.col(label).isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(held)


# ---------------------------------------------------------------- disputes


def dispute_features(spark: SparkSession, source: str) -> DataFrame:
    """Current disputes other than inquiries, with their charge's fields as features and ``label`` (1 = lost).

    Only facts known while a dispute is open are used: the dispute's reason,
    amount, currency, refundability and response window, and the disputed
    charge's amount, outcome, failure code and links.  Status and sync times
    are never features.
    """
    disputes = current(spark, source, "dispute").where(
        F.col("status").isNull() | (F.col("status") != "warning_closed")
    )
    charges = current(
        spark,
        source,
        "charge",
        ["payment_intent_id", "customer", "amount", "currency", "failure_code", "outcome_type", "description",
         "balance_transaction_id", "created"],
    )
    c = charges.select(
        F.col("id").alias("_charge_id"),
        F.col("amount").alias("charge_amount"),
        F.col("created").alias("charge_created"),
        "payment_intent_id",
        "customer",
        "failure_code",
        "outcome_type",
        "description",
        "balance_transaction_id",
    )
    joined = disputes.join(c, disputes["charge_id"] == c["_charge_id"], "left")
    window_hours = (
        F.unix_seconds(F.col("evidence_details_due_by")) - F.unix_seconds(F.col("created"))
    ) / F.lit(3600.0)
    charge_age_days = (F.unix_seconds(F.col("created")) - F.unix_seconds(F.col("charge_created"))) / F.lit(86400.0)
    share = F.when(
        F.col("charge_amount") > 0, F.col("amount").cast("double") / F.col("charge_amount").cast("double")
    )
    positive, negative = DISPUTE_LABELS
    return joined.select(
        F.col("id").alias("dispute_id"),
        F.when(F.col("status") == positive, F.lit(1.0))
        .when(F.col("status") == negative, F.lit(0.0))
        .alias("label"),
        _category(F.col("reason")).alias("reason"),
        _category(normalized_code("currency")).alias("currency"),
        _category(F.col("is_charge_refundable")).alias("refundable"),
        _category(F.col("outcome_type")).alias("charge_outcome"),
        _category(F.col("failure_code")).alias("charge_failure_code"),
        _category(F.col("_charge_id").isNotNull()).alias("charge_known"),
        _category(F.col("customer").isNotNull()).alias("has_customer"),
        _category(F.col("payment_intent_id").isNotNull()).alias("has_intent"),
        _category(F.col("description").isNotNull()).alias("has_description"),
        _category(F.col("balance_transaction").isNotNull()).alias("funds_withdrawn"),
        _log_amount(F.col("amount")).alias("log_amount"),
        F.coalesce(window_hours, F.lit(0.0)).alias("response_hours"),
        F.coalesce(charge_age_days, F.lit(0.0)).alias("charge_age_days"),
        F.coalesce(share, F.lit(1.0)).alias("disputed_share"),
    )


DISPUTE_CATEGORICAL = (
    "reason",
    "currency",
    "refundable",
    "charge_outcome",
    "charge_failure_code",
    "charge_known",
    "has_customer",
    "has_intent",
    "has_description",
    "funds_withdrawn",
)
DISPUTE_NUMERIC = ("log_amount", "response_hours", "charge_age_days", "disputed_share")


def scored_disputes(spark: SparkSession, source: str, holdout: float = HOLDOUT_FRACTION) -> DataFrame:
    """Every current dispute except inquiries with ``label``, ``in_training`` and ``lost_probability``.

    Labelled disputes (won or lost) are split by hash of their id; the
    held-out share and every open dispute are scored by the fitted model.
    """
    rows = dispute_features(spark, source)
    cutoff = holdout_cutoff(rows.where(F.col("label").isNotNull()), "dispute_id", holdout)
    flagged = rows.withColumn(
        "in_training", F.col("label").isNotNull() & (key_bucket("dispute_id") > F.lit(cutoff))
    )
    model = fit_on_training_rows(logistic_pipeline(DISPUTE_CATEGORICAL, DISPUTE_NUMERIC), flagged)
    return positive_probability(model, flagged, "lost_probability")


def dispute_outcome_model(spark: SparkSession, source: str, holdout: float = HOLDOUT_FRACTION) -> DataFrame:
    """Loss probability of every current dispute that is not an inquiry, and whether its label trained the model."""
    scored = scored_disputes(spark, source, holdout)
    return scored.select(
        "dispute_id",
        F.col("lost_probability").cast(T.DoubleType()).alias("lost_probability"),
        F.col("in_training").cast(T.BooleanType()).alias("in_training"),
    )


# ---------------------------------------------------------------- charges


def charge_features(spark: SparkSession, source: str) -> DataFrame:
    """Current succeeded or failed charges with ``label`` (1 = failed) and features known at attempt time.

    Features: amount, currency, time of day and week of the attempt, whether a
    customer is attached, and the payment methods its intent allows.  Status,
    failure and outcome columns are never features.
    """
    positive, negative = CHARGE_LABELS
    charges = current(spark, source, "charge", ["payment_intent_id", "customer", "amount", "currency", "status", "created"])
    labelled = charges.where(F.col("status").isin(positive, negative))
    intents = current(spark, source, "payment_intent", ["payment_method_types"])
    intents = intents.select(F.col("id").alias("_intent_id"), string_list(intents, "payment_method_types").alias("_methods"))
    joined = labelled.join(intents, labelled["payment_intent_id"] == intents["_intent_id"], "left")
    methods = F.transform(
        F.filter(F.coalesce(F.col("_methods"), F.array().cast("array<string>")), lambda m: m.isNotNull()),
        lambda m: normalized_code(m),
    )
    return joined.select(
        F.col("id").alias("charge_id"),
        F.when(F.col("status") == positive, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        _category(normalized_code("currency")).alias("currency"),
        _category(F.col("customer").isNotNull()).alias("has_customer"),
        _category(F.floor(F.unix_seconds("created") / 3600) % 24).alias("hour_of_day"),
        _category(F.floor(F.unix_seconds("created") / 86400) % 7).alias("day_of_week"),
        _category(F.col("_methods").isNull()).alias("methods_unknown"),
        methods.alias("methods"),
        F.size(methods).cast("double").alias("method_count"),
        _log_amount(F.col("amount")).alias("log_amount"),
    )


CHARGE_CATEGORICAL = ("currency", "has_customer", "hour_of_day", "day_of_week", "methods_unknown")
CHARGE_NUMERIC = ("method_count", "log_amount")


def scored_charges(spark: SparkSession, source: str, holdout: float = HOLDOUT_FRACTION) -> DataFrame:
    """Every labelled current charge with ``label``, ``in_training`` and ``failure_probability``."""
    rows = charge_features(spark, source)
    split = with_holdout(rows, "charge_id", holdout, name="_held_out").withColumn(
        "in_training", ~F.col("_held_out")
    )
    model = fit_on_training_rows(
        logistic_pipeline(CHARGE_CATEGORICAL, CHARGE_NUMERIC, token_lists=("methods",)), split
    )
    return positive_probability(model, split, "failure_probability")


def charge_failure_model(spark: SparkSession, source: str, holdout: float = HOLDOUT_FRACTION) -> DataFrame:
    """Failure probability of every succeeded or failed current charge, and whether its label trained the model."""
    scored = scored_charges(spark, source, holdout)
    return scored.select(
        "charge_id",
        F.col("failure_probability").cast(T.DoubleType()).alias("failure_probability"),
        F.col("in_training").cast(T.BooleanType()).alias("in_training"),
    )

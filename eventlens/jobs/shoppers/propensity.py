"""Predict each user's next-day purchase probability with logistic regression on past activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log1p, zeroifnull

from eventlens.functions.numbers import sum_if
from eventlens.functions.times import DAY, HOUR, time_bucket_index
from eventlens.plans.lineage import checkpoint
from eventlens.sinks.tables import save_snapshot
from eventlens.sources.events import ACTION_COUNTS, action_counts, clean_actions

HOURS_PER_DAY = DAY // HOUR
FEATURES = (*ACTION_COUNTS, "active_hours")
REGULARIZATION = 0.01
# Round weights to this many decimals so that task completion order does not affect scores.
DECIMALS = 5


def purchase_propensity(behavior: DataFrame, output: str) -> DataFrame:
    """Return the last day's purchase ``score`` and ``bought`` label for each previously seen user.

    The last day is held out. Training uses the day before it for labels and earlier days for
    features. The weights are saved to ``<output>/model`` and read back for scoring.
    """
    hourly = checkpoint(
        clean_actions(behavior, "user_id", "ts")
        .groupBy("user_id", time_bucket_index("ts", HOUR).alias("hour"))
        .agg(*action_counts(), lit(1).alias("active_hours"))
    )
    first_hour, last_hour = hourly.agg(
        zeroifnull(F.min("hour")), zeroifnull(F.max("hour"))
    ).first()
    scoring_cutoff = last_hour - last_hour % HOURS_PER_DAY
    history = hourly.filter(col("hour") < scoring_cutoff)
    # A history shorter than two days is split at its midpoint instead.
    training_cutoff = max(
        scoring_cutoff - HOURS_PER_DAY, (first_hour + scoring_cutoff) // 2
    )
    model_table = save_snapshot(
        _fit_model(_build_training_examples(history, first_hour, training_cutoff)),
        f"{output}/model",
    )

    weights = model_table.read().first()
    log_odds = weights["intercept"] + sum(
        col(name) * weights[name] for name in FEATURES
    )
    score = 1 / (1 + exp(-log_odds))
    return _build_training_examples(hourly, first_hour, scoring_cutoff).select(
        "user_id", "bought", score.alias("score")
    )


def _build_training_examples(
    hourly: DataFrame, first_hour: int, cutoff_hour: int
) -> DataFrame:
    """Build features and labels for users active before ``cutoff_hour``.

    Features are log-scaled daily rates before the cutoff. ``bought`` flags a purchase at or after it.
    """
    is_before_cutoff = col("hour") < cutoff_hour
    num_days = max(cutoff_hour - first_hour, 1) / HOURS_PER_DAY
    log_rates = (
        log1p(sum_if(is_before_cutoff, name) / num_days).alias(name)
        for name in FEATURES
    )
    examples = hourly.groupBy("user_id").agg(
        *log_rates, (sum_if(~is_before_cutoff, "buys") > 0).alias("bought")
    )
    return examples.filter(col("active_hours") > 0)


def _fit_model(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row with the ``intercept`` and a weight per feature."""
    spark = examples.sparkSession
    labelled = examples.select(col("bought").cast("double").alias("label"), *FEATURES)
    # Add one all-zero example per class so the fit is defined even on empty or single-class data.
    pseudo_examples = spark.range(2, numPartitions=1).select(
        "id", *(lit(0.0) for _ in FEATURES)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = checkpoint(
        assembler.transform(labelled.union(pseudo_examples)).select("label", "features")
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(training)
    weights = zip(
        ("intercept", *FEATURES), (model.intercept, *model.coefficients), strict=True
    )
    columns = (
        lit(round(float(weight), DECIMALS)).alias(name) for name, weight in weights
    )
    return spark.range(1, numPartitions=1).select(*columns)

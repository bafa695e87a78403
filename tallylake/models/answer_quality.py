"""Predict which answers users would rate as not useful. Most are never rated, so training uses the few that are.

The model is a logistic regression on a few binary features of the turn, plus a per-agent offset.
The features have few combinations, so the regression is fitted on aggregated counts and its iterations never
rescan the logs. The number of agents is unbounded, so their offsets are estimated and applied with joins.
"""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, when, xxhash64

from tallylake import defaults
from tallylake.datasets.chat import ANSWER_KEY
from tallylake.functions import usage
from tallylake.functions.labels import flag
from tallylake.functions.times import event_time
from tallylake.operators.frames import persisted, union_all
from tallylake.operators.joins import salted_lookup_join
from tallylake.periods import as_utc
from tallylake.scratch import materialise
from tallylake.sources.lake import Lake

# Prior variance of the per-agent offsets, in log odds. It shrinks the offset of an agent with
# few ratings towards zero.
AGENT_VARIANCE = 0.5


def unhelpful_answer_model(
    spark: SparkSession,
    lake_dir: str,
    as_of: datetime = defaults.AS_OF,
    recent: timedelta = timedelta(weeks=3),
) -> DataFrame:
    """Predict the probability that each recent answer is rated not useful.

    The model trains only on older answers, so the ratings of the scored answers remain a valid holdout set.
    """
    lake = Lake(spark, lake_dir)
    answers = materialise(
        label_answers(lake.table("chat_logs"), lake.table("feedback_logs"))
    )
    is_recent = col("answered_at") >= as_utc(as_of) - recent
    train_df = answers.where(~is_recent).dropna(subset="label")

    log_odds = _fit_logistic_regression(train_df)
    scoring_df = salted_lookup_join(
        answers.where(is_recent), _estimate_agent_offsets(train_df, log_odds), "agent"
    )
    return scoring_df.select(
        ANSWER_KEY,
        _sigmoid(log_odds + expr("coalesce(offset, 0)")).alias("p_not_useful"),
    )


def label_answers(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per answer with its earliest timestamp, agent, features and label: 1 (not useful), 0 or null."""
    features = _traits()
    features_df = turns.select(
        ANSWER_KEY,
        event_time().alias("answered_at"),
        # Hash the id to a number so that Spark can use a hash aggregate instead of a sort aggregate.
        xxhash64("agent_id").alias("agent"),
        *[flag(condition).alias(name) for name, condition in features.items()],
    )
    label = when(usage.rated_not_useful(), 1).when(usage.rated_useful(), 0)
    combined_df = union_all(
        [features_df, ratings.select(ANSWER_KEY, label.alias("label"))]
    ).dropna(subset=ANSWER_KEY)
    answers = combined_df.groupBy(ANSWER_KEY).agg(
        F.min("answered_at").alias("answered_at"),
        *[F.max(name).alias(name) for name in ("agent", *features, "label")],
    )
    return answers.dropna(subset="answered_at")


def _traits() -> dict[str, Column]:
    """Return the binary feature expressions. None uses the message text, which is not stored by default."""
    return {
        "failed": expr("lower(status_code) not in ('success', '')"),
        "uncited": ~usage.has_entries("cited_resource"),
        "ungrounded": col("message_scope") == "no_resources",
        "narrowly_grounded": col("message_scope") == "specific_resources",
        "with_attachment": usage.has_entries("file_attachment"),
        "in_flow": usage.turn_in_flow(),
    }


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the regression and return its log odds as an expression over the feature columns."""
    feature_names = list(_traits())
    observed_df = train_df.selectExpr(
        f"array({', '.join(feature_names)}) as traits", "double(label) as label"
    )
    # Pseudo-observations labelled 0.5 (one all-zero row and one per feature) keep the fit defined for any data.
    prior_df = train_df.sparkSession.range(
        len(feature_names) + 1, numPartitions=1
    ).selectExpr(
        f"transform(sequence(1, {len(feature_names)}), trait -> int(trait = id)) as traits",
        "0.5d as label",
    )
    aggregated_df = (
        union_all([observed_df, prior_df])
        .groupBy("traits")
        .agg(avg("label").alias("label"), count("*").alias("answers"))
        .withColumn("features", array_to_vector(col("traits")))
    )
    # At most 2^n rows for n features, regardless of the size of the logs.
    with persisted(aggregated_df.coalesce(1)) as cached_df:
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="answers", tol=1e-4
        ).fit(cached_df)
    terms = [
        f"{float(weight)!r}d * {name}"
        for name, weight in zip(feature_names, model.coefficients, strict=True)
    ]
    return expr(" + ".join([f"{model.intercept!r}d", *terms]))


def _estimate_agent_offsets(train_df: DataFrame, log_odds: Column) -> DataFrame:
    """Estimate each agent's log-odds offset from the regression residuals with one penalised Newton step."""
    predictions = train_df.withColumn("p", _sigmoid(log_odds))
    offset = expr(
        f"sum(label - p) / (sum(p * (1 - p)) + {1 / AGENT_VARIANCE}d) as offset"
    )
    return predictions.groupBy("agent").agg(offset)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))

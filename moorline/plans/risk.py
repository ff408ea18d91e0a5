"""Predict which services will not be followed by another within the planned 180 days.

The model is a logistic regression on the service group's past delays, the season, and the deployment's type
and service history. To avoid data leakage, features use only records deployed on or before the service day.
"""

from datetime import date, datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join, union_by_name
from moorline.operators.latest import aggregate_min_max_per_key
from moorline.operators.schedule import DEFAULT_AS_OF, SERVICE_INTERVAL_DAYS
from moorline.plans.fleet import DEPLOYMENT_KEY, read_keyed_records
from moorline.plans.history import SERVICE_KEY, with_next_service, with_service_day
from moorline.sources.scratch import materialize, resolve_target_folder
from moorline.sources.tables import Versions

PLATFORMS = ("mooring", "shore", "estuary", "mixed")

# Feature columns and their default values when nothing is known about a service.
_FEATURE_DEFAULTS = {
    "kind": "",
    "standing": "",
    "pace": 0.0,
    "haste": 0.0,
    "spring": 0.0,
    "winter": 0.0,
}

# Smoothing pseudo-count: a group's mean delay (``pace``) starts from a prior of this many on-schedule trips.
_PRIOR_TRIPS = 2


def label_services(keyed_records: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per service with its history and the ``missed`` label, which is null until 180 days have passed."""
    services = aggregate_min_max_per_key(
        with_service_day(keyed_records),
        SERVICE_KEY,
        F.expr("max(site) AS site"),
        F.expr("max(cmp_type) AS cmp_type"),
        F.expr("max(nullif(service_group, '')) AS service_group"),
    )
    deployment_window = Window.partitionBy(*DEPLOYMENT_KEY).orderBy("service_day")
    is_outcome_known = F.date_add("service_day", SERVICE_INTERVAL_DAYS) < F.lit(
        as_of.date()
    )
    labeled_df = with_next_service(services).withColumns(
        {
            "missed": F.when(
                is_outcome_known,
                F.expr(
                    f"interval_days IS NULL OR interval_days > {SERVICE_INTERVAL_DAYS}"
                ),
            ),
            "days_since": F.datediff(
                "service_day", F.lag("service_day").over(deployment_window)
            ),
            "service_number": F.row_number().over(deployment_window),
            # Forward-fill the service group. A deployment that has not had one is treated as its own group.
            "team": F.coalesce(
                F.last("service_group", ignorenulls=True).over(deployment_window),
                "unique_id",
            ),
        }
    )
    return labeled_df.withColumn(
        "early_returns",
        F.count_if(F.col("days_since") < SERVICE_INTERVAL_DAYS / 2).over(
            deployment_window
        ),
    )


def with_features(services: DataFrame) -> DataFrame:
    """Compute model features for labeled services. Each is discretized to low cardinality, which ``fit`` relies on."""
    trip_key = ["site", "team", "service_day"]
    # Exclude outliers: intervals far from the plan are skipped trips or mistyped dates, not typical delays.
    delay_expr = f"days_since - {SERVICE_INTERVAL_DAYS}"
    avg_delay_expr = f"floor(avg({delay_expr}) FILTER (WHERE abs({delay_expr}) <= {SERVICE_INTERVAL_DAYS // 2})) AS slip"
    trips = services.groupBy(*trip_key).agg(F.expr(avg_delay_expr))
    team_window = Window.partitionBy("site", "team").orderBy("service_day")
    cumulative_delays = trips.withColumns(
        {
            "trips": F.count("slip").over(team_window),
            "slip": F.sum("slip").over(team_window),
        }
    )
    features = {
        "kind": f"family || ' on ' || if(cmp_type IN {PLATFORMS}, cmp_type, 'other')",
        # A new deployment name in an established group is often a misspelling that never recurs.
        "standing": "CASE WHEN service_number > 1 THEN 'known' WHEN trips > 0 THEN 'newcomer' ELSE 'founder' END",
        "pace": f"double(floor(coalesce(slip, 0) / (trips + {_PRIOR_TRIPS}) / 3)) / 10",
        "haste": "double(floor(4 * early_returns / service_number)) / 4",
        "spring": "sin(month(service_day) * pi() / 6)",
        "winter": "cos(month(service_day) * pi() / 6)",
    }
    feature_exprs = (f"{sql} AS {name}" for name, sql in features.items())
    return null_safe_join(services, cumulative_delays, trip_key).selectExpr(
        *SERVICE_KEY, "missed", *feature_exprs
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit the model to services with features and a non-null ``missed`` label.

    Services with identical features and label are aggregated into one weighted row. Discretization keeps
    this under half a million rows regardless of input size, so one pass over the data is enough.
    Sorting the rows before fitting makes the model bit-for-bit reproducible.
    """
    spark = examples.sparkSession
    weighted_df = examples.groupBy(
        *_FEATURE_DEFAULTS, F.expr("double(missed) AS label")
    ).count()
    # Add one synthetic example per class so that fitting works on empty or single-class data.
    synthetic_df = spark.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    synthetic_df = synthetic_df.withColumns(
        {name: F.lit(value) for name, value in _FEATURE_DEFAULTS.items()}
    )
    training_df = (
        materialize(union_by_name([weighted_df, synthetic_df]))
        .coalesce(1)
        .sortWithinPartitions(*_FEATURE_DEFAULTS, "label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_DEFAULTS), outputCol="features", numFeatures=4096
        ),
        LogisticRegression(weightCol="count", regParam=0.01, maxIter=20, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel, services: DataFrame) -> DataFrame:
    """Return each service with ``risk``, the predicted probability of ``missed``."""
    return model.transform(services).select(
        *SERVICE_KEY, "missed", vector_to_array("probability")[1].alias("risk")
    )


def late_service_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    learn_before: date = date(2023, 7, 1),
    score_from: date = date(2024, 1, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Train on past services, save the model, and score recent services for the risk of a late follow-up.

    With ``reuse_model``, skip training and score with the latest model saved in the target.
    """
    if learn_before + timedelta(days=SERVICE_INTERVAL_DAYS) > score_from:
        raise ValueError(
            f"outcomes take {SERVICE_INTERVAL_DAYS} days to show, and must be known before scoring starts"
        )
    model_store = Versions(resolve_target_folder(spark, target) / "late_service_model")
    if reuse_model and not model_store.exists():
        raise FileNotFoundError(f"{model_store.path} holds no model to reuse")
    services = materialize(
        with_features(
            materialize(label_services(read_keyed_records(spark, source), as_of))
        )
    )
    if reuse_model:
        model = PipelineModel.load(model_store.locations()[-1])
    else:
        model = fit(
            services.filter(
                (F.col("service_day") < F.lit(learn_before)) & F.isnotnull("missed")
            )
        )
        model_store.commit(
            lambda folder: model.save(str(folder)),
            {"learn_before": learn_before.isoformat()},
        )
    return score(model, services.filter(F.col("service_day") >= F.lit(score_from)))

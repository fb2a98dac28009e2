"""Learning jobs over call summaries: caller usage types, an error-status
model and a next-day forecast per service.

All three build their features with DataFrame aggregations and train with
``pyspark.ml``, so feature extraction, fitting and scoring run on the
cluster; only model coefficients and cluster centres reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.analytics import with_day
from callscope.session import work_dir

QUANTILE_ACCURACY = 10_000
HASHED_FEATURES = 1 << 14


def is_error(status):
    """Error statuses: codes starting with '4' or '5'."""
    return (status.startswith("4") | status.startswith("5")).cast("double")


def caller_profiles(summary: DataFrame, mix_columns: int = 64) -> DataFrame:
    """Per calling party: volume, service mix and latency profile.

    The service mix is the caller's share of rows per service, every service
    hashed to one of ``mix_columns`` columns; the latency profile is log-scaled median and 90th
    percentile latency and the error share.
    """
    rows = summary.where(F.col("service_caller").isNotNull())
    column = F.pmod(F.xxhash64("service_info"), F.lit(int(mix_columns)))
    lat = F.col("latency_ms")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct("tran_seq").alias("calls"),
            F.count_distinct("service_info").alias("services"),
            F.percentile_approx(lat, [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
            F.avg(is_error(F.col("status_code"))).alias("error_share")]
    aggs += [F.avg((column == i).cast("double")).alias(f"mix_{i}") for i in range(int(mix_columns))]
    prof = rows.groupBy("service_caller").agg(*aggs)
    return prof.select(
        "*", F.log1p(F.greatest(F.coalesce(F.col("q")[0], F.lit(0)), F.lit(0))).alias("log_p50"),
        F.log1p(F.greatest(F.coalesce(F.col("q")[1], F.lit(0)), F.lit(0))).alias("log_p90")).drop("q")


def cluster_callers(summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each calling party to one of k usage types with k-means.

    Features: service-mix shares, log latency percentiles, error share and
    log call volume, standardised. Returns one row per caller with its
    cluster, the distance to the cluster centre and the profile columns.
    """
    prof = caller_profiles(summary).withColumn("log_calls", F.log1p("calls"))
    mix = [c for c in prof.columns if c.startswith("mix_")]
    feats = mix + ["log_p50", "log_p90", "error_share", "log_calls"]
    prof = prof.fillna(0.0, subset=feats)
    # Fitting reads the profiles several times; they are one row per caller.
    work_dir(summary.sparkSession)
    prof = prof.checkpoint()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=int(k), seed=int(seed), featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(prof)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(prof)
    centre_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.zip_with(vector_to_array("features"), F.element_at(centre_of, F.col("cluster") + 1),
                      lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.select("service_caller", F.col("cluster").cast("int").alias("cluster"),
                      dist.alias("distance"), "calls", "rows", "services", "error_share",
                      F.expm1("log_p50").alias("p50_ms"), F.expm1("log_p90").alias("p90_ms"))


def error_examples(summary: DataFrame) -> DataFrame:
    """Summary rows with a status as examples: label, service, caller, hour of day, day."""
    return (with_day(summary).where(F.col("status_code").isNotNull())
            .select("tran_seq", "day",
                    F.coalesce("service_info", F.lit("(none)")).alias("service"),
                    F.coalesce("service_caller", F.lit("(none)")).alias("caller"),
                    F.substring("call_time", 12, 2).cast("int").alias("hour"),
                    is_error(F.col("status_code")).alias("label")))


def train_error_model(examples: DataFrame, holdout_days: int = 7, reg: float = 0.01):
    """Fit a logistic model of error status on the days before the last ``holdout_days``.

    Services, callers and hours are hashed to features, so no list of names
    reaches the driver. Returns (model, predictions for every example with
    those of the last days marked held_out, metrics dict with held-out AUC,
    accuracy and error base rate). Examples of fewer than two days leave nothing
    to learn from: the model is then None, as are the predictions and the metrics.
    """
    days = sorted(r["day"] for r in examples.select("day").distinct().collect())
    if len(days) < 2:
        unknown = F.lit(None).cast("double")
        scored = examples.select("tran_seq", "day", "service", "caller", "hour", "label", F.lit(True).alias("held_out"),
                                 unknown.alias("p_error"), unknown.alias("prediction"))
        return None, scored, dict.fromkeys(("auc", "accuracy", "error_rate", "test_rows", "cutoff_day"))
    cut = days[-int(holdout_days)] if len(days) > int(holdout_days) else days[-1]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["service", "caller", "hour"], categoricalCols=["hour"], outputCol="features",
                      numFeatures=HASHED_FEATURES),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=float(reg), maxIter=50),
    ]).fit(examples.where(F.col("day") < cut))
    every = model.transform(examples).select(
        "tran_seq", "day", "service", "caller", "hour", "label", (F.col("day") >= cut).alias("held_out"),
        vector_to_array("probability")[1].alias("p_error"), "prediction", "rawPrediction")
    scored = every.where("held_out")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("base"), F.count(F.lit(1)).alias("n")).first()
    metrics = {"auc": auc, "accuracy": stats["acc"], "error_rate": stats["base"], "test_rows": stats["n"],
               "cutoff_day": cut}
    return model, every.drop("rawPrediction"), metrics


def forecast_next_day(summary: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Forecast each service's hourly calls and median latency for the day after the data.

    For every (service, hour of day) the forecast is the weighted mean of the
    hourly call counts (days without calls count as zero) and the weighted
    median of the hourly medians over all days of the data. A day's weight
    halves with every ``half_life_days`` of age.
    """
    rows = with_day(summary).withColumn("hour", F.substring("call_time", 12, 2).cast("int"))
    first, last = rows.agg(F.min(F.to_date("day")), F.max(F.to_date("day"))).first()
    if last is None:
        return summary.sparkSession.createDataFrame(
            [], "service_info string, forecast_day string, hour int, calls_forecast double, "
                "median_latency_forecast_ms double, history_days int")
    days = (last - first).days + 1
    total = sum(2 ** (-age / half_life_days) for age in range(days))
    hourly = rows.groupBy("service_info", "day", "hour").agg(
        F.count_distinct("tran_seq").alias("calls"),
        F.percentile_approx("latency_ms", 0.5, QUANTILE_ACCURACY).alias("med"))
    weight = F.pow(F.lit(2.0), -F.datediff(F.lit(last), F.to_date("day")) / F.lit(float(half_life_days)))
    per_hour = hourly.withColumn("weight", weight).groupBy("service_info", "hour").agg(
        (F.sum(F.col("calls") * F.col("weight")) / F.lit(total)).alias("calls_forecast"),
        # The weights as counts; the least is one, so that no day is left out.
        F.percentile("med", 0.5, F.ceil(F.col("weight") * 1_000_000)).alias("median_latency_forecast_ms"))
    nxt = F.date_format(F.date_add(F.lit(last), 1), "yyyy-MM-dd")
    return per_hour.select("service_info", nxt.alias("forecast_day"), "hour", "calls_forecast",
                           "median_latency_forecast_ms", F.lit(days).alias("history_days"))

"""Learned models over creation behaviour, trained and applied with Spark ML.

Features are built with grouped aggregates (one row per account or per
domain and hour) and the models are fitted by Spark ML's distributed
optimisers, so neither training data nor scoring passes through the
driver. Train/test splits are made by hashing the entity id, which gives
the same split on every run and on every cluster size.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.session import to_utc

ACCOUNT_FEATURES = [
    "log_records",
    "domains",
    "active_hours",
    "max_per_hour",
    "night_share",
    "mean_title_length",
    "prefixed_title_share",
]


def _split(col: str, test_share_pct: int = 20):
    return F.when(F.pmod(F.xxhash64(F.col(col)), F.lit(100)) < test_share_pct, F.lit("test")).otherwise(F.lit("train"))


def account_features(events: DataFrame) -> DataFrame:
    """One row per named account with behaviour features and its latest bot flag."""
    named = events.where(F.col("user_id").isNotNull())
    hourly = named.groupBy("user_id", F.date_trunc("hour", "rev_timestamp").alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_hour = hourly.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_hours"), F.max("_n").alias("max_per_hour")
    )
    base = named.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_records"),
        F.count_distinct("domain").alias("domains"),
        F.avg((F.hour("rev_timestamp") < 6).cast("double")).alias("night_share"),
        F.avg(F.coalesce(F.length("page_title"), F.lit(0))).alias("mean_title_length"),
        F.avg(F.coalesce(F.col("page_title").rlike("^[^_:]+:").cast("double"), F.lit(0.0))).alias("prefixed_title_share"),
        F.max_by("user_is_bot", "seq").alias("is_bot"),
    )
    return base.join(per_hour, "user_id").select(
        "user_id",
        *[F.col(c).cast("double").alias(c) for c in ACCOUNT_FEATURES],
        "is_bot",
    )


def bot_account_classifier(events: DataFrame, test_share_pct: int = 20) -> DataFrame:
    """Train a logistic regression on the bot flag and score every account.

    Accounts whose hashed id falls in the test share are held out of the
    fit; ``split`` tells which is which, so accuracy can be measured on
    accounts the model never saw.
    """
    data = account_features(events).withColumn("label", F.col("is_bot").cast("double")).withColumn(
        "split", _split("user_id", test_share_pct)
    )
    # Bots are a few percent of accounts; each class gets equal total weight
    # so that the model cannot win by calling every account human.
    share = data.where(F.col("split") == "train").agg(F.avg("label")).first()[0] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    data = data.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share)))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ACCOUNT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "user_id",
        "is_bot",
        vector_to_array("probability")[1].alias("bot_probability"),
        (F.col("prediction") == 1.0).alias("predicted_bot"),
        "split",
    )


def hourly_series(events: DataFrame, start, end) -> DataFrame:
    """Pages per domain for every hour of ``[start, end)``, zeros included.

    The hours of each domain are generated per domain row (a bounded
    sequence), then the sparse counts are joined in.
    """
    lo, hi = to_utc(start), to_utc(end)
    span = events.where((F.col("rev_timestamp") >= F.lit(lo)) & (F.col("rev_timestamp") < F.lit(hi)))
    counts = span.groupBy("domain", F.date_trunc("hour", "rev_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("pages")
    )
    hours = counts.select("domain").distinct().select(
        "domain",
        F.explode(
            F.sequence(F.lit(lo), F.lit(hi - timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour"),
    )
    return hours.join(counts, ["domain", "hour"], "left").select(
        "domain", "hour", F.coalesce("pages", F.lit(0)).cast("double").alias("pages")
    )


#: The columns of a forecast.
FORECAST = "domain string, hour timestamp, actual long, forecast double, baseline double, split string"
LAG_FEATURES = ["lag_1", "lag_2", "lag_3", "lag_24", "mean_24"]


def busy_span(events: DataFrame) -> tuple[datetime, datetime] | None:
    """The first and the end of the last hour with an ordinary number of pages.

    Event times can be years off. Such hours hold few pages; an hour counts
    from a tenth of what the median page's hour holds.
    """
    hours = events.groupBy(F.date_trunc("hour", "rev_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("pages"))
    usual = hours.agg(F.percentile("pages", F.lit(0.5), F.col("pages"))).first()[0]
    if usual is None:
        return None
    first, last = hours.where(F.col("pages") >= usual / 10).agg(F.unix_seconds(F.min("hour")), F.unix_seconds(F.max("hour"))).first()
    return datetime.fromtimestamp(first, timezone.utc), datetime.fromtimestamp(last + 3600, timezone.utc)


def hourly_volume_forecast(events: DataFrame, start, end, train_until) -> DataFrame:
    """Forecast each hour's pages per domain from the hours before it, and the hour from ``end`` on.

    The coming hour has no ``actual`` and the split ``next``.

    Features are the last three hours, the same hour a day earlier and the
    mean of the last 24 hours; a linear model fitted on the hours before
    ``train_until`` forecasts every later hour. ``baseline`` is the 24-hour
    mean, the forecast to beat.
    """
    end = to_utc(end)
    series = hourly_series(events.where(F.col("rev_timestamp") < F.lit(end)), start, end + timedelta(hours=1))
    w = Window.partitionBy("domain").orderBy("hour")
    feats = series
    for lag in (1, 2, 3, 24):
        feats = feats.withColumn(f"lag_{lag}", F.lag("pages", lag).over(w))
    feats = feats.withColumn("mean_24", F.avg("pages").over(w.rowsBetween(-24, -1)))
    feats = feats.where(F.col("lag_24").isNotNull())
    cut = F.lit(to_utc(train_until))
    assembler = VectorAssembler(inputCols=LAG_FEATURES, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="pages", regParam=0.1).fit(
        assembler.transform(feats.where(F.col("hour") < cut))
    )
    scored = model.transform(assembler.transform(feats))
    return scored.select(
        "domain",
        "hour",
        F.when(F.col("hour") < F.lit(end), F.col("pages").cast("bigint")).alias("actual"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col("mean_24").alias("baseline"),
        F.when(F.col("hour") < cut, F.lit("train")).when(F.col("hour") < F.lit(end), F.lit("test")).otherwise(F.lit("next")).alias("split"),
    )


CLUSTER_FEATURES = ["log_records", "active_hours", "domains", "bot_share"]


def user_activity_clusters(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster named accounts by volume, active hours, reach and bot share (k-means).

    Features are standardised so that no single scale dominates the
    distance; k-means iterates on the cluster, one pass per iteration.
    """
    named = events.where(F.col("user_id").isNotNull())
    feats = named.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_records"),
        F.count_distinct(F.date_trunc("hour", "rev_timestamp")).cast("double").alias("active_hours"),
        F.count_distinct("domain").cast("double").alias("domains"),
        F.avg(F.col("user_is_bot").cast("double")).alias("bot_share"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("user_id", F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES)

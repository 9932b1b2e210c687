"""Forecasting, propensity and segmentation models trained on current orders."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.dates import build_date_range
from siltworks.runtime import materialize
from siltworks.sales.gold import customer_order_totals

# Round fitted values to this many decimals so that results do not depend on task completion order.
_DECIMALS = 6
# K-means stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def forecast_daily_orders(
    orders: DataFrame,
    train_start: date,
    train_end: date,
    horizon_days: int,
    level_weeks: int = 4,
) -> DataFrame:
    """Forecast daily order counts after `train_end` and return them alongside the actuals.

    A weekday's seasonal index is its average ratio to the weekly mean across the training period. Weeks are counted
    back from `train_end`, so the first may be partial. The forecast is that index (1 for an unseen weekday) times the
    median of the last `level_weeks` weekly means. A ratio cannot exceed 7 and the median is robust to outliers, so a
    one-day bulk import has little effect on the forecast.
    """
    end_date = train_end + timedelta(days=horizon_days)
    volumes = (
        orders.filter(F.col("OrderDate").between(train_start, end_date))
        .groupBy("OrderDate")
        .count()
    )
    daily = (
        build_date_range(orders.sparkSession, train_start, end_date, "OrderDate")
        .join(volumes, "OrderDate", "left")
        .fillna(0)
    )

    # The windows below run over just one row per calendar day.
    weeks_ago = F.floor(F.datediff(F.lit(train_end), "OrderDate") / 7)
    daily = daily.withColumn(
        "week_mean",
        F.when(weeks_ago >= 0, F.avg("count").over(Window.partitionBy(weeks_ago))),
    )
    seasonal_index = F.avg(F.try_divide("count", "week_mean")).over(
        Window.partitionBy(F.dayofweek("OrderDate"))
    )
    level = F.median(F.when(weeks_ago < level_weeks, F.col("week_mean"))).over(
        Window.partitionBy()
    )
    forecasts = daily.select(
        F.col("OrderDate").alias("forecast_date"),
        F.round(F.coalesce(seasonal_index * level, level, F.lit(0.0)), _DECIMALS).alias(
            "forecast_orders"
        ),
        F.col("count").alias("actual_orders"),
    )
    return forecasts.filter(F.col("forecast_date") > train_end)


def repeat_order_scores(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each customer's probability of ordering within the horizon that starts at `cutoff`.

    A logistic regression is trained on the horizon that ends at the cutoff, so no data from the cutoff onwards leaks
    into the scores. `reordered` holds the actual outcome.
    """
    horizon = timedelta(days=horizon_days)
    splits = {
        "learning": _features_and_label(cutoff - horizon, horizon),
        "scoring": _features_and_label(cutoff, horizon),
    }
    per_customer = orders.dropna(subset=["CustomerId", "OrderDate"]).groupBy(
        "CustomerId"
    )
    per_customer = per_customer.agg(
        *(aggregate.alias(name) for name, aggregate in splits.items())
    )
    is_training = F.col("learning.past_orders") > 0
    customers, metrics = materialize(
        per_customer.filter("scoring.past_orders > 0"),
        examples=F.count_if(is_training),
        reorders=F.count_if(is_training & F.col("learning.reordered")),
    )

    if 0 < metrics["reorders"] < metrics["examples"]:
        # Collapse identical examples into one weighted row to keep each optimizer iteration cheap.
        train_df = (
            customers.filter(is_training)
            .groupBy("learning.features", "learning.reordered")
            .count()
        )
        train_df, _ = materialize(train_df)
        input_cols = {
            "features": array_to_vector("features"),
            "label": F.col("reordered").cast("int"),
        }
        model = LogisticRegression(weightCol="count", regParam=1e-3).fit(
            train_df.withColumns(input_cols)
        )
        terms = (
            F.col("scoring.features")[i] * round(float(w), _DECIMALS)
            for i, w in enumerate(model.coefficients)
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _DECIMALS)))))
    else:
        score = F.lit((metrics["reorders"] + 1) / (metrics["examples"] + 2))
    return customers.select(
        "CustomerId", "scoring.past_orders", "scoring.reordered", score.alias("score")
    )


def value_tiers(orders: DataFrame, num_tiers: int) -> DataFrame:
    """Cluster customers by standardized log order count and log lifetime value. Tier 0 is the least valuable."""
    log_features = [
        F.log1p("order_count"),
        F.log1p(F.greatest(F.col("lifetime_value").cast("double"), F.lit(0.0))),
    ]
    customers, metrics = materialize(
        customer_order_totals(orders.dropna(subset=["CustomerId"])),
        **{
            f"mean{i}": F.round(F.avg(value), _DECIMALS)
            for i, value in enumerate(log_features)
        },
        **{
            f"deviation{i}": F.round(F.stddev_pop(value), _DECIMALS)
            for i, value in enumerate(log_features)
        },
    )
    features = [
        (
            (value - metrics[f"mean{i}"]) / metrics[f"deviation{i}"]
            if metrics[f"deviation{i}"]
            else F.lit(0.0)
        )
        for i, value in enumerate(log_features)
    ]
    centroids = sorted(_cluster_centres(customers, features, num_tiers), key=sum)
    distances = F.array(
        *(
            sum((x - float(c)) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return customers.withColumn(
        "cluster_no",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )


def _cluster_centres(
    df: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[Sequence[float]]:
    """Fit k-means on the exact features of all rows and return the centroids. Duplicates become one weighted point."""
    points = df.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("weight")
    )
    points, metrics = materialize(points.sortWithinPartitions("point"))
    if metrics["rows"] < 2:
        return [[0.0] * len(features)]
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
        seed=0,
    )
    return kmeans.fit(
        points.withColumn("features", array_to_vector("point"))
    ).clusterCenters()


def _features_and_label(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a customer's orders before `cutoff` into features, labelled by whether they reorder in the horizon."""
    order_date = F.col("OrderDate")
    is_past = order_date < cutoff
    recency_days = F.datediff(F.lit(cutoff), F.max(F.when(is_past, order_date)))
    features = F.array(
        F.log1p(F.count_if(is_past)),
        F.log1p(F.count_if(is_past & (order_date >= cutoff - horizon))),
        F.log(recency_days),
    )
    return F.struct(
        F.count_if(is_past).alias("past_orders"),
        F.some(~is_past & (order_date < cutoff + horizon)).alias("reordered"),
        features.alias("features"),
    )

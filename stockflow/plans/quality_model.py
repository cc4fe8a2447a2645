"""A model that scores every stock update for the chance that it is wrong.

Labels come from the hand-kept list of wrong updates: an update is positive when its
(location name, variant, raw update text) is listed.  Features describe the update
and its series: quantity, jump from the previous update, sign, hour of day, weekday,
arrival delay and how many updates the item had at the location that day.  A
logistic regression from Spark ML is trained on a hash-chosen share of the updates
and scores all of them; the held-out share gives the model's area under the ROC
curve.  Everything runs as distributed DataFrame and ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.operators.history import previous_in_series
from stockflow.plans.inventory import local_time, location_lookup, update_day
from stockflow.settings import Settings
from stockflow.sources.schemas import SCHEMAS

RAW_COLUMNS = SCHEMAS["inventory_levels"].fieldNames()

FEATURES = ["qty", "jump", "abs_jump", "is_negative", "first_in_series", "hour", "weekday", "delay_hours", "updates_that_day"]


def labelled_updates(valid_levels: DataFrame, variants: DataFrame, locations: DataFrame, wrong: DataFrame, settings: Settings) -> DataFrame:
    """Distinct valid change rows with features and the wrong-list label.

    An update whose item or location maps to several names is listed when any of them
    is; it keeps one row, named by its smallest location name and variant.

    The change log is shuffled once, by stock series.  Names and the list are translated to
    the ids of the log, which leaves small tables to join, and no row is ever multiplied.
    """
    series = ["inventory_item_id", "location_id"]
    base = valid_levels.select(*RAW_COLUMNS).repartition(*series).distinct()
    with_prev = previous_in_series(
        base.withColumn("updated_utc", T.utc_from_offset_text("updated_at")),
        keys=series,
        order=["updated_utc", "available", "updated_at", "current_indicator", "schema_src", "_sdc_received_at"],
        value="available",
        out="_prev",
    )
    items = variants.select("inventory_item_id", F.col("id").alias("variant_id")).distinct()
    places = location_lookup(locations, settings)
    listed = (
        wrong.select("inventory_location", "variant_id", F.col("inventory_update_utc_timestamp").alias("updated_at"))
        .join(places, "inventory_location")
        .join(items, "variant_id")
        .select(*series, "updated_at", F.lit(1.0).alias("_listed"))
        .distinct()
    )
    named = (
        with_prev.withColumn("updates_that_day", F.count(F.lit(1)).over(Window.partitionBy(*series, update_day("updated_at"))))
        .join(listed, [*series, "updated_at"], "left")
        .join(items.groupBy("inventory_item_id").agg(F.min("variant_id").alias("variant_id")), "inventory_item_id", "left")
        .join(places.groupBy("location_id").agg(F.min("inventory_location").alias("inventory_location")), "location_id", "left")
        .withColumns({"label": F.coalesce("_listed", F.lit(0.0)), "update_local_timestamp": local_time("updated_at")})
    )
    qty = F.coalesce(F.col("available"), F.lit(0)).cast("double")
    jump = F.when(F.col("_prev").isNotNull() & F.col("available").isNotNull(), (F.col("available") - F.col("_prev")).cast("double"))
    return named.select(
        "inventory_location", "variant_id", "location_id", "inventory_item_id", "updated_at", "available", "label",
        qty.alias("qty"),
        F.coalesce(jump, F.lit(0.0)).alias("jump"),
        F.abs(F.coalesce(jump, F.lit(0.0))).alias("abs_jump"),
        F.coalesce((F.col("available") < 0).cast("double"), F.lit(0.0)).alias("is_negative"),
        F.col("_prev").isNull().cast("double").alias("first_in_series"),
        F.hour("update_local_timestamp").cast("double").alias("hour"),
        F.dayofweek("update_local_timestamp").cast("double").alias("weekday"),
        F.coalesce(T.seconds_between("updated_utc", "_sdc_received_at") / F.lit(3600.0), F.lit(0.0)).alias("delay_hours"),
        F.col("updates_that_day").cast("double").alias("updates_that_day"),
    )


_SCORED = (
    "location_id", "inventory_item_id", "updated_at", "inventory_location", "variant_id", "available",
    "cast(label as int) as listed_wrong",
)


def bad_record_scores(labelled: DataFrame, holdout_share: float = 0.2) -> tuple[DataFrame, float]:
    """Train on the rows outside the hash-chosen holdout and score every row.

    ``labelled`` is read once for every pass over the data, so pass a stored table.
    Returns (scores, held-out area under the ROC curve).  Positive rows are weighted
    up to balance the classes.
    """
    split = F.pmod(F.xxhash64("location_id", "inventory_item_id", "updated_at"), F.lit(1000)) < F.lit(int(holdout_share * 1000))
    data = labelled.withColumn("_holdout", split)
    positives = data.where(~F.col("_holdout")).agg(F.avg("label")).first()[0] or 0.0
    if not 0 < positives < 1:  # one class only: nothing to tell apart
        return data.select(*map(F.expr, _SCORED), F.lit(float(positives)).alias("wrong_probability"), F.col("_holdout").alias("held_out")), float("nan")
    weight = (1.0 - positives) / positives
    data = data.withColumn("_weight", F.when(F.col("label") > 0, F.lit(weight)).otherwise(F.lit(1.0)))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="_weight", maxIter=50, regParam=0.01),
        ]
    ).fit(data.where(~F.col("_holdout")))
    scored = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored.where(F.col("_holdout")))
    out = scored.select(
        *map(F.expr, _SCORED),
        vector_to_array("probability")[1].alias("wrong_probability"),
        F.col("_holdout").alias("held_out"),
    )
    return out, float(auc)

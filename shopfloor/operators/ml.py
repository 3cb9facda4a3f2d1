"""Models and model inputs: robust outlier scores, failure labels, the
fault classifier, failure risk, behaviour clusters and degradation trends.

Models are MLlib estimators trained on DataFrames, so training and scoring
are distributed; features are built with built-in column expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules, schemas
from shopfloor.functions.expressions import seconds_between
from shopfloor.operators import faults, sequence
from shopfloor.operators.stats import exact_medians
from shopfloor.session import materialize
from shopfloor.sources import logs

M = "machine_id"
MAD_SCALE = 1.4826


def outlier_scores(readings: DataFrame) -> DataFrame:
    """Robust z-score of each reading per machine, state and sensor:
    (value - median) / (1.4826 x median absolute deviation).

    Readings keep their one row; each gets the medians of its machine and
    state, a table small enough to be broadcast or split by Spark."""
    keys, sensors = [M, "status"], schemas.READINGS
    values = [F.col(c).cast("double").alias(c) for c in sensors]
    x = materialize(readings.where(F.col("status").isNotNull()).select("metric_id", M, "ts", "status", *values), "readings")

    def with_medians(df: DataFrame, medians: DataFrame, prefix: str) -> DataFrame:
        return df.join(medians.withColumnsRenamed({c: prefix + c for c in sensors}), keys, "left")

    medians = materialize(exact_medians(x, keys, sensors), "medians")
    away = with_medians(x, medians, "med_")
    deviations = exact_medians(away.select(*keys, *[F.abs(F.col(c) - F.col(f"med_{c}")).alias(c) for c in sensors]), keys, sensors)
    scale = lambda c: F.lit(MAD_SCALE) * F.col(f"mad_{c}")
    z = [F.when(F.col(f"mad_{c}") != 0, (F.col(c) - F.col(f"med_{c}")) / scale(c)).alias(f"z_{c}") for c in sensors]
    scored = with_medians(away, deviations, "mad_").select("metric_id", M, "ts", "status", *z)
    return scored.withColumn("max_abs_z", F.greatest(*[F.abs(f"z_{c}") for c in sensors]))


def failure_labels(sm: DataFrame, iv: DataFrame, as_of, horizon_s: int = 3600, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Time from each reading to its machine's next unplanned stop, and a
    within-horizon label that is NULL when the data ends first. A forward
    as-of join by union and backward fill; stops sort before readings at the
    same instant so only later stops count."""
    from shopfloor.operators.states import as_of_lit

    end = as_of_lit(as_of)
    stops = iv.where(F.col("status") == "unplanned_downtime").select(
        M, F.col("start_ts").alias("ts"), F.lit(0).alias("_k"), F.lit("").alias("metric_id"), F.col("start_ts").alias("_f")
    )
    rd = sm.select(M, "ts", F.lit(1).alias("_k"), "metric_id", F.lit(None).cast("timestamp").alias("_f"))
    u = sequence.fill_backward(stops.unionByName(rd), [M], ["ts", "_k", "metric_id"], "_f", "next_failure_ts", bucket_s=bucket_s)
    u = u.where(F.col("_k") == 1)
    ttf = seconds_between("next_failure_ts", "ts")
    label = F.when(ttf <= horizon_s, True).when(seconds_between(end, "ts") >= horizon_s, False)
    return u.select("metric_id", M, "ts", "next_failure_ts", ttf.alias("time_to_failure_s"), label.alias("fails_within_1h"))


LOG_FEATURES = ["temperature", "vibration", "pressure", "rpm", "power"]

# Highest healthy temperature and vibration of any state at full wear (running: 45 x 1.2 + 8 and 2.5 x 1.5 + 0.5).
HEALTHY_MAX_TEMPERATURE = 62.0
HEALTHY_MAX_VIBRATION = 4.25


def fault_classifier(labelled: DataFrame, dim: DataFrame, seed: int = 7) -> DataFrame:
    """Normal versus anomalous per logged reading. Machines whose id ends in
    an even digit train a random forest; readings of the others are scored.
    Features are the values, the machine's limits and value-to-limit ratios."""
    d = dim.select(M, "max_temperature", "max_vibration", "optimal_pressure", "rated_speed", "max_rpm")
    x = labelled.join(d, M, "left")
    for c, v in [("max_temperature", 85.0), ("max_vibration", 5.0), ("optimal_pressure", 6.5)]:
        x = x.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    x = x.withColumn("rated_speed", F.coalesce(F.col("rated_speed"), F.col("max_rpm"), F.lit(1500)).cast("double"))
    x = x.select(
        "*",
        (F.col("temperature") / F.col("max_temperature")).alias("temp_ratio"),
        (F.col("vibration") / F.col("max_vibration")).alias("vib_ratio"),
        (F.col("pressure") / F.col("optimal_pressure")).alias("press_ratio"),
        (F.col("rpm") / F.col("rated_speed")).alias("rpm_ratio"),
        F.col("anomalous").cast("double").alias("_y"),
    )
    # One feature shared by all fault types: how many values lie beyond both the machine's limit
    # and every healthy state's envelope (full wear), so a fault type absent from training can
    # still score high. Limits alone are not enough: some machines run healthy above their
    # catalogue vibration maximum.
    out_of_limits = [
        (F.col("temperature") >= F.lit(1.05) * F.col("max_temperature")) & (F.col("temperature") > F.lit(HEALTHY_MAX_TEMPERATURE)),
        (F.col("vibration") >= F.lit(1.1) * F.col("max_vibration")) & (F.col("vibration") > F.lit(HEALTHY_MAX_VIBRATION)),
        (F.col("pressure") <= F.lit(0.6) * F.col("optimal_pressure")) & (F.col("rpm") > F.lit(0.5) * F.col("rated_speed")),
        F.col("rpm") > F.floor(F.lit(0.98) * F.col("rated_speed")) + F.lit(1),
        F.col("power") > F.lit(max(rules.POWER_MAX.values())),
    ]
    x = x.withColumn("out_of_limits", sum(F.coalesce(c, F.lit(False)).cast("double") for c in out_of_limits))
    feats = LOG_FEATURES + ["max_temperature", "max_vibration", "optimal_pressure", "rated_speed", "press_ratio", "rpm_ratio", "out_of_limits"]
    for c in feats:
        x = x.withColumn(c, F.col(c).cast("double"))
    digit = F.substring(F.col(M), -1, 1).try_cast("int")
    odd = F.coalesce(digit % 2 == 1, F.lit(False))
    train, test = x.where(~odd), x.where(odd)
    imp = Imputer(inputCols=feats, outputCols=[f"{c}_i" for c in feats], strategy="median")
    va = VectorAssembler(inputCols=[f"{c}_i" for c in feats], outputCol="_features", handleInvalid="keep")
    rf = RandomForestClassifier(featuresCol="_features", labelCol="_y", numTrees=40, maxDepth=8, seed=seed)
    model = Pipeline(stages=[imp, va, rf]).fit(train)
    scored = model.transform(test)
    score = vector_to_array("probability")[1]
    return scored.select("run_id", "line_no", "anomalous", score.alias("score"), (score >= 0.5).alias("predicted"))


#: Largest robust z-score of a reading that still counts as normal.
NORMAL_Z = 3.5


def logged_states(parsed: DataFrame) -> DataFrame:
    """run_id, line_no and status of every logged reading: where its machine's
    last transition led, or before the first one, where that came from."""
    x = parsed.where(F.col("kind").isin("transition", "reading")).select(
        "run_id", "line_no", M, "kind", "from_status", "to_status", F.timestamp_seconds("line_no").alias("_at")
    )
    place, cut = (["run_id", M], ["line_no"]), ("_at", logs.BLOCK_LINES)
    x = sequence.fill_forward(materialize(x, "log-states"), *place, "to_status", "_now", *cut)
    x = sequence.fill_backward(x, *place, "from_status", "_next", *cut)
    return x.where(F.col("kind") == "reading").select("run_id", "line_no", F.coalesce("_now", "_next").alias("status"))


def detector_comparison(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Recall per fault type, false alarms and precision of the fixed rules, the
    outlier scores and the fault classifier, on the logged readings of the
    machines that the classifier did not learn from."""
    line = ["run_id", "line_no"]
    labelled = materialize(logs.log_labelled_readings(parsed), "labelled-readings")
    scored = fault_classifier(labelled, dim).select(*line, F.col("predicted").alias("classifier"))
    readings = labelled.join(scored, line).join(logged_states(parsed), line).select(
        *line, M, "label", "status", "classifier", "temperature", "vibration", "pressure",
        F.col("rpm").alias("speed_rpm"), F.col("power").alias("power_consumption"),
        F.concat_ws(":", *line).alias("metric_id"), F.timestamp_seconds("line_no").alias("ts"),
    )
    readings = materialize(readings, "logged-readings")
    outliers = outlier_scores(readings).select("metric_id", (F.col("max_abs_z") > NORMAL_Z).alias("outliers"))
    flagged = faults.rule_fault_flags(readings, dim, carry=["label", "classifier"]).join(outliers, "metric_id", "left")
    detectors = ["rules", "outliers", "classifier"]
    alarms = flagged.select("label", F.col("any_fault").alias("rules"), *detectors[1:]).unpivot("label", detectors, "detector", "alarm")
    counts = alarms.groupBy("detector", "label").agg(F.count("*").alias("n"), F.count_if("alarm").alias("alarms"))
    # Every detector has a row for each fault type, found or not, and one for all of them.
    kinds = F.array(*[F.struct(F.lit(t).alias("fault_type"), F.array(*map(F.lit, labels)).alias("labels")) for t, labels in [*((t, [t]) for t in rules.FAULT_TYPES), ("any", rules.FAULT_TYPES)]])
    rows = parsed.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, detectors))).alias("detector"), kinds.alias("k")).select("detector", F.inline("k"))
    met = rows.join(counts, "detector", "left").groupBy("detector", "fault_type")
    of_type, normal = F.array_contains("labels", F.col("label")), F.col("label") == "normal"
    total = lambda which, c: F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0))
    out = met.agg(total(of_type, "n").alias("labelled"), total(of_type, "alarms").alias("caught"), total(normal, "alarms").alias("_false"))
    false_alarms = F.when(F.col("fault_type") == "any", F.col("_false"))
    return out.select(
        "detector", "fault_type", "labelled", "caught",
        F.try_divide("caught", "labelled").alias("recall"),
        false_alarms.alias("false_alarms"),
        F.try_divide(F.col("caught"), F.col("caught") + false_alarms).alias("precision"),
    )


def failure_risk(features: DataFrame, labels: DataFrame, readings: DataFrame, split_ts: str, seed: int = 7) -> DataFrame:
    """Chance that the machine fails within the horizon from trailing
    features; logistic regression trained before ``split_ts``, scored after."""
    key = ["metric_id", M, "ts"]
    x = (
        features.join(labels.select(*key, "fails_within_1h"), key, "inner")
        .join(readings.select(*key, *schemas.READINGS, "operating_hours"), key, "inner")
        .where(F.col("fails_within_1h").isNotNull())
    )
    cols = [
        "temp_mean_5m", "temp_std_5m", "vib_mean_5m", "vib_std_5m", "temp_mean_1h", "vib_mean_1h", "power_mean_1h",
        "temp_delta", "vib_delta", *schemas.READINGS, "operating_hours",
    ]
    for c in cols:
        x = x.withColumn(c, F.col(c).cast("double"))
    # Every pass of the training reads this table instead of making the features anew.
    x = materialize(x.select(*key, "fails_within_1h", *cols, F.col("fails_within_1h").cast("double").alias("_y")), "risk-features")
    split = F.lit(split_ts).cast("timestamp")
    train = x.where(F.col("ts") < split)
    test = x.where(F.col("ts") >= split)
    imp = Imputer(inputCols=cols, outputCols=[f"{c}_i" for c in cols], strategy="mean")
    va = VectorAssembler(inputCols=[f"{c}_i" for c in cols], outputCol="_raw", handleInvalid="keep")
    sc = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=[imp, va, sc, lr]).fit(train)
    p = vector_to_array("probability")[1]
    return model.transform(test).select(*key, F.col("fails_within_1h").alias("label"), p.alias("probability"))


def behaviour_clusters(rollup: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group machine-windows by their mean sensor pattern with k-means on
    standardised features; returns the cluster and distance to its centre."""
    feats = [f"{c}_avg" for c in schemas.READINGS]
    # Imputer, scaler, every pass of k-means and the scoring read this table instead of making the rollup anew.
    x = materialize(rollup.select(M, "window_start", "readings", *[F.col(c).cast("double").alias(c) for c in feats]), "cluster-features")
    imp = Imputer(inputCols=feats, outputCols=[f"{c}_i" for c in feats], strategy="mean")
    va = VectorAssembler(inputCols=[f"{c}_i" for c in feats], outputCol="_raw", handleInvalid="keep")
    sc = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    km = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[imp, va, sc, km]).fit(x)
    out = model.transform(x)
    centers = model.stages[-1].clusterCenters()
    cen = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    fv = vector_to_array("_features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(fv, F.element_at(cen, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, y: acc + y,
        )
    )
    return out.select(M, "window_start", "readings", *feats, F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


def _slope_r2(y: F.Column, x: F.Column) -> tuple[F.Column, F.Column]:
    """Slope and r2 over the rows that have both values; null without spread."""
    pair_x, pair_y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    slope = F.when(F.var_pop(pair_x) > 0, F.regr_slope(y, x))
    r2 = F.when((F.var_pop(pair_x) > 0) & (F.var_pop(pair_y) > 0), F.regr_r2(y, x))
    return slope, r2


def degradation_trend(readings: DataFrame, context: DataFrame, dim: DataFrame) -> DataFrame:
    """Least-squares slopes of running temperature, vibration and yield per
    operating hour per machine, beside catalogue degradation rates."""
    hours = F.col("operating_hours")
    temp, vib = _slope_r2(F.col("temperature"), hours), _slope_r2(F.col("vibration"), hours)
    running = readings.where(F.col("status") == "running").groupBy(M).agg(
        F.count(F.lit(1)).alias("running_readings"),
        temp[0].alias("temp_slope"), temp[1].alias("temp_r2"), vib[0].alias("vib_slope"), vib[1].alias("vib_r2"),
    )
    good = F.when(F.col("result").isin(rules.RESULTS), (F.col("result") == "ok").cast("double"))
    inspected = context.groupBy(M).agg(_slope_r2(good, hours)[0].alias("yield_slope"))
    d = dim.select(M, "temperature_increase_rate", "vibration_increase_rate", "quality_degradation_rate")
    return running.join(inspected, M, "full").join(d, M, "left").select(
        M,
        F.coalesce(F.col("running_readings"), F.lit(0)).cast("long").alias("running_readings"),
        "temp_slope", "temp_r2", "vib_slope", "vib_r2", "yield_slope",
        "temperature_increase_rate", "vibration_increase_rate", "quality_degradation_rate",
    )

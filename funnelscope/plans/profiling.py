"""Subscriber table profiling: types, nulls, distributions, retention by level, correlations.

Many columns are profiled in one pass each: wide aggregates for per-column
statistics, and an unpivot to (column, value) followed by one grouped
aggregate for frequencies, retention rates and box statistics -- never a job
per column.  Exact quartiles bracket their ranks and sort only the brackets;
``eda_quantiles_approx`` reads a sketch in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.functions.columns import keyed_uniform, safe_div
from funnelscope.operators.encoding import Encoded, encode_subscribers
from funnelscope.operators.moments import correlations
from funnelscope.operators.quantiles import exact_quantiles
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.tables import read_table

TARGET = "current_sub_TF"
Z95 = 1.959963984540054  # standard normal quantile at 0.975
LEVEL_ATTRIBUTES = (
    "package_type",
    "preferred_genre",
    "intended_use",
    "attribution_technical",
    "attribution_survey",
    "op_sys",
    "plan_type",
    "payment_type",
    "male_TF",
    "trial_completed",
    "initial_credit_card_declined",
    "num_trial_days",
    "payment_period",
    "num_weekly_services_utilized",
    "num_ideal_streaming_services",
)
BOX_COLUMNS = ("age", "monthly_price", "discount_price", "join_fee", "payment_period")
QUARTILES = [0.25, 0.5, 0.75]
AGE_LIMIT = 100.0
HIST_BINS = 20
DENSITY_POINTS = 200
SPLIT_SEED = 169
FOLD_SEED = 178
FOLDS = 5
TEST_SHARE = 0.33


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.IntegerType)) and f.name != "subid"
    ]


def _long(df: DataFrame, columns: list[str], value: Column | None = None, extra: list[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``column_name, value`` (values as doubles unless given)."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("double")).alias("value"))
        for c in columns
    ]
    return df.select(*extra, F.explode(F.array(*structs)).alias("p")).select(
        *extra, "p.column_name", "p.value"
    )


# --------------------------------------------------------------------------- per-column statistics

def describe(subscribers: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles and max per numeric column."""
    cols = _numeric_columns(subscribers)
    long = _long(subscribers, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return moments.join(exact_quantiles(long, QUARTILES), "column_name").select(
        "column_name", "count", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def quantiles_approx(subscribers: DataFrame, probabilities=(0.25, 0.5, 0.75), rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles per numeric column in one pass (relative rank error ``rank_error``)."""
    cols = _numeric_columns(subscribers)
    long = _long(subscribers, cols).where(F.col("value").isNotNull())
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", probs, accuracy).alias("values"),
    )
    return agg.select(
        "column_name",
        F.posexplode(F.arrays_zip(probs.alias("probability"), F.col("values").alias("value"))).alias("k", "z"),
        "count",
    ).select("column_name", F.col("z.probability").alias("probability"), F.col("z.value").alias("value"), "count")


def null_profile(subscribers: DataFrame) -> DataFrame:
    """Type, null count (NaN included) and null share of every column."""
    fields = subscribers.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f.name).isNull()).alias(f"n{k}") for k, f in enumerate(fields)
    ]
    wide = subscribers.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{k}").alias("null_count"),
        )
        for k, f in enumerate(fields)
    ]
    return wide.select("_rows", F.explode(F.array(*structs)).alias("p")).select(
        "p.column_name",
        "p.data_type",
        "p.null_count",
        safe_div(F.col("p.null_count"), F.col("_rows")).alias("null_share"),
    )


def _level_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.StringType, T.BooleanType, T.IntegerType))
    ]


def _text_long(df: DataFrame, columns: list[str], extra: list[Column] = ()) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns]
    return df.select(*extra, F.explode(F.array(*structs)).alias("p"))


def frequencies(subscribers: DataFrame) -> DataFrame:
    """Counts, shares and log counts of every value of text, boolean and integer columns."""
    cols = _level_columns(subscribers)
    long = _text_long(subscribers, cols).select(
        F.col("p.k").alias("column_name"), F.col("p.v").alias("value")
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # Non-null totals per column come from their own aggregate (one row per
    # column), not a window: a near-unique column would put all its distinct
    # values into one window task.
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name",
        "value",
        "count",
        (F.col("count") / F.col("_total")).alias("share"),
        F.log(F.col("count").cast("double")).alias("log_count"),
    )


def mean_by_level(subscribers: DataFrame, attributes=LEVEL_ATTRIBUTES, target: str = TARGET) -> DataFrame:
    """Mean of the 0/1 target per attribute level, with a normal 95% interval."""
    y = F.col(target).cast("double").alias("_y")
    long = _text_long(subscribers, list(attributes), [y]).select(
        F.col("p.k").alias("attribute"), F.col("p.v").alias("level"), "_y"
    ).where(F.col("level").isNotNull())
    agg = long.groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("mean"),
        F.stddev_samp("_y").alias("std"),
    )
    half = F.lit(Z95) * F.col("std") / F.sqrt(F.col("n").cast("double"))
    return agg.select(
        "attribute", "level", "n", "mean", "std",
        (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
    )


def _kept_values(subscribers: DataFrame, columns: list[str]) -> DataFrame:
    long = _long(subscribers, columns).where(F.col("value").isNotNull())
    age_ok = (F.col("column_name") != "age") | (F.col("value") < AGE_LIMIT)
    return long.where(age_ok)


def histogram(subscribers: DataFrame, columns=("age", "weekly_consumption_hour"), bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bin counts between each column's kept minimum and maximum."""
    values = _kept_values(subscribers, list(columns))
    bounds = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    near = F.floor((F.col("value") - F.col("lo")) / w).cast("int") + 1
    # the division may round across an edge, so the edges themselves decide
    raw = (
        F.when(F.col("value") >= F.col("lo") + near * w, near + 1)
        .when(F.col("value") < F.col("lo") + (near - 1) * w, near - 1)
        .otherwise(near)
    )
    bin_no = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = (
        values.join(F.broadcast(bounds), "column_name")  # one row per profiled column
        .groupBy("column_name", bin_no.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = subscribers.sparkSession
    grid = F.broadcast(bounds).crossJoin(
        spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    )
    width = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(w)
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density(subscribers: DataFrame, column: str = "age", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid.

    Values are first reduced to (value, count); each partition then adds its
    values' kernels at every grid point with NumPy, and Spark sums the
    partitions' grids -- no value-by-point product is ever materialised.
    """
    values = _kept_values(subscribers, [column])
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).first()
    spark = subscribers.sparkSession
    schema = "point int, x double, density double"
    n, s = stats["n"], stats["s"]
    if not n or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    grid = np.linspace(stats["lo"] - 3 * h, stats["hi"] + 3 * h, points)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["value"].to_numpy(dtype="float64")
            c = pdf["count"].to_numpy(dtype="float64")
            u = (grid[:, None] - v[None, :]) / h
            acc += (np.exp(-0.5 * u * u) * c[None, :]).sum(axis=1)
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "k": acc})

    counted = values.groupBy("value").agg(F.count(F.lit(1)).cast("double").alias("count"))
    sums = counted.mapInPandas(partial, "point int, k double").groupBy("point").agg(F.sum("k").alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    xs = spark.createDataFrame([(i, float(x)) for i, x in enumerate(grid)], "point int, x double")
    return xs.join(sums, "point", "left").select(
        "point", "x", (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(norm)).alias("density")
    )


def box_stats(subscribers: DataFrame, columns=BOX_COLUMNS) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    values = _kept_values(subscribers, list(columns))
    q = exact_quantiles(values, QUARTILES).select(
        "column_name",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    inside = (F.col("value") >= lo_fence) & (F.col("value") <= hi_fence)
    agg = values.join(F.broadcast(q), "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return agg.join(q, "column_name").select(
        "column_name", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


# (rule name, column, operator, cut-off, drop NULLs); otherwise a NULL counts as false.
DEFAULT_RULES = (
    ("age < 100", "age", "<", 100.0, True),
    ("monthly_price > 4", "monthly_price", ">", 4.0, False),
    ("discount_price > 4", "discount_price", ">", 4.0, False),
    ("join_fee > 0", "join_fee", ">", 0.0, False),
)
_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def threshold_share(subscribers: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Counts on each side of each strict cut-off rule, with the share on the true side."""
    aggs = []
    for k, (_, column, op, cut, drop_nulls) in enumerate(rules):
        cond = _OPS[op](F.col(column), F.lit(cut))
        aggs.append(F.count_if(cond).alias(f"t{k}"))
        false_side = (~cond) if drop_nulls else ~F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(false_side).alias(f"f{k}"))
    wide = subscribers.agg(*aggs)
    structs = [
        F.struct(F.lit(r[0]).alias("rule"), F.col(f"t{k}").alias("n_true"), F.col(f"f{k}").alias("n_false"))
        for k, r in enumerate(rules)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("p")).select(
        "p.rule", "p.n_true", "p.n_false",
        safe_div(F.col("p.n_true"), F.col("p.n_true") + F.col("p.n_false")).alias("share_true"),
    )


# --------------------------------------------------------------------------- correlation

def profiling_encoding(subscribers: DataFrame) -> Encoded:
    return encode_subscribers(subscribers, for_clustering=False)


def correlation_matrix(encoded: Encoded) -> DataFrame:
    """Pearson r for every unordered pair of features, ``col_a`` before ``col_b`` by name."""
    names = encoded.names
    cols = [f"f{i}" for i in range(len(names))]
    corr = correlations(encoded.frame, cols)
    spark = encoded.frame.sparkSession
    lookup = spark.createDataFrame(list(enumerate(names)), "k int, name string")
    a = F.broadcast(lookup.select(F.col("k").alias("i"), F.col("name").alias("na")))
    b = F.broadcast(lookup.select(F.col("k").alias("j"), F.col("name").alias("nb")))
    named = corr.join(a, "i").join(b, "j")
    first = F.col("na") < F.col("nb")
    return named.select(
        F.when(first, F.col("na")).otherwise(F.col("nb")).alias("col_a"),
        F.when(first, F.col("nb")).otherwise(F.col("na")).alias("col_b"),
        "corr",
    )


def target_correlations(encoded: Encoded, target: str = TARGET) -> DataFrame:
    """``feature, r`` of every feature against the target."""
    names = encoded.names
    t = names.index(target)
    cols = [f"f{i}" for i in range(len(names))]
    pairs = [(min(t, k), max(t, k)) for k in range(len(names)) if k != t]
    corr = correlations(encoded.frame, cols, pairs)
    spark = encoded.frame.sparkSession
    lookup = spark.createDataFrame(list(enumerate(names)), "k int, feature string")
    other = F.when(F.col("i") == t, F.col("j")).otherwise(F.col("i"))
    return corr.select(other.alias("k"), F.col("corr").alias("r")).join(F.broadcast(lookup), "k").select(
        "feature", "r"
    )


def target_correlation(encoded: Encoded, cutoff: float = 0.2, target: str = TARGET) -> DataFrame:
    """Features with |r| above ``cutoff``, ranked from the highest r down (ties by name)."""
    r = target_correlations(encoded, target).where(F.abs(F.col("r")) > F.lit(cutoff))
    w = Window.orderBy(F.col("r").desc(), F.col("feature"))  # over the few kept features
    return r.select("feature", "r", F.row_number().over(w).alias("rank"))


def _r2(df: DataFrame, model, features_col: str, label: str) -> float:
    pred = model.transform(df).select(F.col(label).cast("double").alias("y"), F.col("prediction").alias("p"))
    row = pred.agg(
        F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    ).first()
    if not row["n"]:
        return float("nan")
    sst = row["syy"] - row["sy"] * row["sy"] / row["n"]
    return float("nan") if sst == 0 else 1.0 - row["sse"] / sst


def regression_r2(
    encoded: Encoded,
    features: list[str] | None = None,
    target: str = TARGET,
    cutoff: float = 0.2,
    test_share: float = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = SPLIT_SEED,
    fold_seed: int = FOLD_SEED,
) -> DataFrame:
    """Train, test and cross-validated R^2 of OLS of the target on a few features."""
    spark = encoded.frame.sparkSession
    if features is None:
        ranked = target_correlations(encoded, target).where(F.abs(F.col("r")) > F.lit(cutoff))
        top = ranked.orderBy(F.abs(F.col("r")).desc(), "feature").limit(5).collect()
        features = [r["feature"] for r in top]
    label = "_y"
    cols = [encoded.column(f) for f in features] or ["_none"]
    # without a feature the model is its intercept: the one input is 0 everywhere
    data = encoded.frame.withColumn("_none", F.lit(0.0)).select(
        "subid", F.col(encoded.column(target)).alias(label), *[F.col(c) for c in cols]
    ).dropna(subset=cols)
    data = data.withColumns(
        {
            "_test": keyed_uniform(seed, "subid") < F.lit(test_share),
            "_fold": F.floor(keyed_uniform(fold_seed, "subid") * folds).cast("int"),
        }
    )
    vec = VectorAssembler(inputCols=cols, outputCol="_x").transform(data)
    lr = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=0.0, standardization=False)
    train, test = vec.where(~F.col("_test")), vec.where(F.col("_test"))
    model = lr.fit(train)
    train_r2 = float(model.summary.r2)
    test_r2 = _r2(test, model, "_x", label)
    scores = []
    for k in range(folds):
        fold_model = lr.fit(train.where(F.col("_fold") != k))
        scores.append(_r2(train.where(F.col("_fold") == k), fold_model, "_x", label))
    cv = float(np.mean(scores))
    n_train = int(model.summary.numInstances)
    n_test = test.count()
    return spark.createDataFrame(
        [(n_train, n_test, train_r2, test_r2, cv)],
        "n_train bigint, n_test bigint, train_r2 double, test_r2 double, cv_r2 double",
    )


# --------------------------------------------------------------------------- table entry points

def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def eda_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_subs(spark, data_dir))


def eda_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_subs(spark, data_dir))


def eda_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies(_subs(spark, data_dir))


def eda_mean_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_by_level(_subs(spark, data_dir))


def eda_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_subs(spark, data_dir))


def eda_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density(_subs(spark, data_dir))


def eda_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_subs(spark, data_dir))


def eda_threshold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_share(_subs(spark, data_dir))


def eda_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles_approx(_subs(spark, data_dir))


def eda_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(profiling_encoding(_subs(spark, data_dir)))


def eda_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_correlation(profiling_encoding(_subs(spark, data_dir)))


def eda_regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_r2(profiling_encoding(_subs(spark, data_dir)))


def subscriber_profiling_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whole profiling run; writes the profile tables and returns the null profile.

    Tables: ``describe``, ``frequencies``, ``mean_by_level``, ``threshold_share``,
    ``correlation_matrix``, ``target_correlation`` and ``null_profile``.  The
    encoded features are written once and both correlation tables read them.
    """
    out = output_dir or job_dir(spark, "subscriber_profiling_job")
    subs = _subs(spark, data_dir)
    write_table(describe(subs), f"{out}/describe")
    write_table(frequencies(subs), f"{out}/frequencies")
    write_table(mean_by_level(subs), f"{out}/mean_by_level")
    write_table(threshold_share(subs), f"{out}/threshold_share")
    enc = profiling_encoding(subs)
    write_table(enc.frame, f"{out}/encoded")
    written = Encoded(spark.read.parquet(f"{out}/encoded"), enc.names)
    write_table(correlation_matrix(written), f"{out}/correlation_matrix")
    write_table(target_correlation(written), f"{out}/target_correlation")
    write_table(null_profile(subs), f"{out}/null_profile")
    return spark.read.parquet(f"{out}/null_profile")

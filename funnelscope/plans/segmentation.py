"""Customer segmentation: basket clusters of restaurant tickets and subscriber clusters.

Ticket lines are validated and reduced to one feature row per ticket in a
single grouped aggregate (item quantities by conditional sums, hour, store
flags).  The feature table is written once and every fit reads it, cutting the
lineage before the iterative k-means jobs.  Profiles, store segments and hour
tables are grouped aggregates over the labelled tickets.

Subscriber features come from the shared encoder; standardisation is a
projection with broadcast constants, and principal-component variances are the
eigenvalues of a p x p covariance assembled from distributed pair moments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import keyed_uniform, strict_timestamp_ntz
from funnelscope.operators import clustering, mixture
from funnelscope.operators.encoding import Encoded, encode_subscribers
from funnelscope.operators.moments import correlations
from funnelscope.session import checkpointed, job_dir
from funnelscope.sources.sinks import write_and_read, write_table
from funnelscope.sources.tables import read_table

ITEMS = ("wrap", "soup", "noodles", "juice")
STORES = tuple(range(1, 10))
K = 3
TEST_SHARE = 0.33
SPLIT_SEED = 33
CUT_OFF = "2019-10-01"


# --------------------------------------------------------------------------- ticket lines

def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` of raw ticket lines.

    Valid: ``order_timestamp`` is a real ``yyyy-MM-dd HH:mm:ss`` time (optional
    fraction of up to six digits), ``item_name`` is present and ``item_count``
    is at least 1.  Valid lines gain ``order_time`` (TIMESTAMP_NTZ); the
    quarantine keeps the raw columns and a ``reason``.
    """
    t = strict_timestamp_ntz("order_timestamp")
    tagged = raw.withColumn("order_time", t)
    reason = (
        F.when(F.col("order_time").isNull(), F.lit("bad_timestamp"))
        .when(F.col("item_name").isNull(), F.lit("missing_item"))
        .when(F.col("item_count").isNull() | (F.col("item_count") < 1), F.lit("bad_count"))
    )
    tagged = tagged.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return valid, quarantine


def ticket_items(valid: DataFrame) -> DataFrame:
    """One row per (ticket, item) with the summed count and the ticket's time and store."""
    return valid.groupBy("ticket_id", "item_name").agg(
        F.sum("item_count").cast("long").alias("item_count"),
        F.max("order_time").alias("order_time"),
        F.max("location").alias("location"),
        F.max("lat").alias("lat"),
        F.max("long").alias("long"),
    )


def item_names(valid: DataFrame, preferred=ITEMS) -> list[str]:
    """Item names found in the lines: the usual menu order first, then any others sorted."""
    found = [r[0] for r in valid.select("item_name").distinct().collect()]
    known = [i for i in preferred if i in found]
    return known + sorted(i for i in found if i not in known)


def basket_features(
    valid: DataFrame, items: list[str] | None = None, stores=STORES, with_time: bool = False
) -> DataFrame:
    """One row per ticket: summed quantity per item, hour of day, store and store flags.

    ``with_time`` adds ``order_time``, the ticket's latest.
    """
    items = item_names(valid) if items is None else list(items)
    qty = [
        F.coalesce(F.sum(F.when(F.col("item_name") == i, F.col("item_count"))), F.lit(0))
        .cast("long")
        .alias(i)
        for i in items
    ]
    # the latest line that names a store decides; at equal times the lowest store number
    named = F.when(F.col("location").isNotNull(), F.struct("order_time", (-F.col("location")).alias("store")))
    per_ticket = valid.groupBy("ticket_id").agg(
        *qty, F.max("order_time").alias("_t"), (-F.max(named)["store"]).alias("location")
    )
    flags = [F.coalesce((F.col("location") == s).cast("int"), F.lit(0)).alias(f"store_{s}") for s in stores]
    return per_ticket.select(
        "ticket_id", *items, F.hour("_t").alias("hour"), "location", *flags,
        *([F.col("_t").alias("order_time")] if with_time else []),
    )


def feature_columns(features: DataFrame) -> list[str]:
    """The unscaled clustering features: item quantities, hour and store flags."""
    return [c for c in features.columns if c not in ("ticket_id", "location", "order_time")]


def store_coordinates(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("location").isNotNull()).groupBy(
        F.col("location").alias("store")
    ).agg(F.max("lat").alias("lat"), F.max("long").alias("long"))


def label_tickets(features: DataFrame, k: int = K, seed: int = clustering.SEED) -> tuple[DataFrame, clustering.KMeansResult]:
    cols = feature_columns(features)
    result = clustering.fit_kmeans(features, cols, k, seed=seed)
    return features.withColumn("cluster", result.label()), result


def cluster_profile(labelled: DataFrame, items: list[str], stores=STORES) -> DataFrame:
    """Per cluster: tickets, mean quantities and hour, and tickets per store."""
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("tickets"),
        *[F.avg(i).alias(f"mean_{i}") for i in items],
        F.avg("hour").alias("mean_hour"),
        *[F.sum(f"store_{s}").cast("long").alias(f"store_{s}") for s in stores],
    )


def cluster_hours(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster", "hour").agg(F.count(F.lit(1)).alias("tickets"))


def store_cluster(labelled: DataFrame, coords: DataFrame) -> DataFrame:
    """Most frequent cluster(s) of each store (ties kept), with the store's coordinates."""
    counts = (
        labelled.where(F.col("location").isNotNull())
        .groupBy(F.col("location").alias("store"), "cluster")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    w = Window.partitionBy("store").orderBy(F.col("tickets").desc())  # stores x k rows
    top = counts.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    return top.join(coords, "store", "left").select("store", "cluster", "lat", "long", "tickets")


def split_stability(features: DataFrame, items: list[str], k: int = K, seed: int = SPLIT_SEED) -> DataFrame:
    """Cluster profiles of separate fits on the training, the test and all tickets."""
    in_test = keyed_uniform(seed, "ticket_id") < TEST_SHARE
    profiles = []
    for fit, part in {"train": features.where(~in_test), "test": features.where(in_test), "all": features}.items():
        profile = cluster_profile(label_tickets(part, k)[0], items)
        profiles.append(profile.withColumn("fit", F.lit(fit)))
    every = profiles[0].union(profiles[1]).union(profiles[2])
    share = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("fit"))  # k rows per fit
    return every.select("fit", "cluster", "tickets", share.alias("share"), *every.columns[2:-1])


def centre_distance(cols: list[str], centres: np.ndarray) -> Column:
    """Euclidean distance to the centre that ``cluster`` names."""
    rows = F.array(*(F.array(*map(F.lit, map(float, c))) for c in centres))
    apart = F.zip_with(mixture.vector(cols), F.get(rows, F.col("cluster")), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))


# --------------------------------------------------------------------------- subscribers

def subscriber_features(subscribers: DataFrame) -> Encoded:
    return encode_subscribers(subscribers, for_clustering=True)


def _varies(column: str) -> Column:
    """Whether a column holds two values; a merged deviation may miss 0 by rounding."""
    return F.min(column) < F.max(column)


def standardize(encoded: Encoded) -> DataFrame:
    """Long ``subid, feature, z`` with z = (value - mean) / population deviation (0 if constant)."""
    cols = [f"f{i}" for i in range(len(encoded.names))]
    stats = encoded.frame.agg(
        *[F.avg(c).alias(f"m{c}") for c in cols],
        *[F.when(_varies(c), F.stddev_pop(c)).alias(f"s{c}") for c in cols],
    ).first()
    z = []
    for c, name in zip(cols, encoded.names):
        m, s = stats[f"m{c}"], stats[f"s{c}"]
        expr = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        z.append(F.struct(F.lit(name).alias("feature"), expr.alias("z")))
    return encoded.frame.select("subid", F.explode(F.array(*z)).alias("p")).select(
        "subid", "p.feature", "p.z"
    )


def pca_variance(encoded: Encoded) -> DataFrame:
    """Eigenvalues of the covariance (denominator n - 1) of the standardised features."""
    names = encoded.names
    p = len(names)
    cols = [f"f{i}" for i in range(p)]
    rows = correlations(encoded.frame, cols).collect()  # p(p-1)/2 numbers
    n = encoded.frame.count()
    var = encoded.frame.agg(*[_varies(c).alias(c) for c in cols]).first()
    corr = np.zeros((p, p))
    for i, c in enumerate(cols):
        corr[i, i] = 1.0 if var[c] else 0.0
    for r in rows:
        vary = var[cols[r["i"]]] and var[cols[r["j"]]]
        v = r["corr"] if vary and r["corr"] is not None else 0.0
        corr[r["i"], r["j"]] = corr[r["j"], r["i"]] = v
    cov = corr * (n / (n - 1)) if n > 1 else corr * 0.0
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    eig = np.where(np.abs(eig) < 1e-9, 0.0, eig)
    trace = float(np.trace(cov))
    spark = encoded.frame.sparkSession
    data = [(k + 1, float(e), float(e / trace) if trace else None) for k, e in enumerate(eig)]
    return spark.createDataFrame(data, "component int, variance double, ratio double")


def label_subscribers(encoded: Encoded, k: int = K, seed: int = clustering.SEED) -> tuple[DataFrame, clustering.KMeansResult]:
    """Cluster on unscaled features; centres ordered with features sorted by name."""
    order = sorted(range(len(encoded.names)), key=lambda i: encoded.names[i])
    cols = [f"f{i}" for i in order]
    result = clustering.fit_kmeans(encoded.frame, cols, k, seed=seed)
    return encoded.frame.select("subid", result.label().alias("cluster")), result


def subscriber_cluster_means(encoded: Encoded, result: clustering.KMeansResult) -> DataFrame:
    """Per cluster: subscribers and the mean of every feature (long form)."""
    wide = encoded.frame.withColumn("cluster", result.label()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("subscribers"), *[F.avg(f"f{i}").alias(f"f{i}") for i in range(len(encoded.names))]
    )
    pairs = [F.struct(F.lit(n).alias("feature"), F.col(f"f{i}").alias("mean")) for i, n in enumerate(encoded.names)]
    long = wide.select("cluster", "subscribers", F.explode(F.array(*pairs)).alias("p"))
    return long.select("cluster", "subscribers", "p.feature", "p.mean")


def channel_mix(subscribers: DataFrame, labels: DataFrame) -> DataFrame:
    """Subscribers per segment and acquisition channel, and how many of them stay.

    ``ratio`` compares the channel's share of the segment with its share of all labelled
    subscribers.
    """
    counts = (
        subscribers.where("attribution_technical is not null")
        .select("subid", "age", "current_sub_TF", F.col("attribution_technical").alias("channel"))
        .join(labels, "subid")
        .groupBy("cluster", "channel")
        .agg(
            F.count("*").alias("subscribers"),
            F.avg("age").alias("mean_age"),
            F.count_if("current_sub_TF").alias("n_current"),
        )
    )

    def total(*by: str) -> Column:
        return F.sum("subscribers").over(Window.partitionBy(*by))  # one row per segment and channel

    share = F.col("subscribers") / total("cluster")
    return counts.select(
        "cluster",
        "channel",
        "subscribers",
        share.alias("cluster_share"),
        (share / (total("channel") / total())).alias("ratio"),
        "mean_age",
        "n_current",
        (F.col("n_current") / F.col("subscribers")).alias("retention"),
    )


# --------------------------------------------------------------------------- table entry points

def _written_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Features computed once per call; returns (features, valid lines, item names)."""
    valid, _ = split_lines(read_table(spark, data_dir, "transactions"))
    items = item_names(valid)
    return checkpointed(basket_features(valid, items)), valid, items


def _written_encoding(spark: SparkSession, data_dir: str) -> Encoded:
    enc = subscriber_features(read_table(spark, data_dir, "subscribers"))
    return Encoded(checkpointed(enc.frame), enc.names)


def transactions_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ticket-item table and the quarantined lines; return the ticket-item table."""
    out = output_dir or job_dir(spark, "transactions_ingest")
    valid, quarantine = split_lines(read_table(spark, data_dir, "transactions"))
    write_table(quarantine, f"{out}/quarantine")
    write_table(ticket_items(valid), f"{out}/ticket_items")
    return spark.read.parquet(f"{out}/ticket_items")


def seg_basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = split_lines(read_table(spark, data_dir, "transactions"))
    return basket_features(valid)


def seg_kmeans_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _, _ = _written_features(spark, data_dir)
    labelled, _ = label_tickets(features)
    return labelled.select("ticket_id", "cluster")


def seg_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _, items = _written_features(spark, data_dir)
    labelled, _ = label_tickets(features)
    return cluster_profile(labelled, items)


def seg_cluster_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _, _ = _written_features(spark, data_dir)
    labelled, _ = label_tickets(features)
    return cluster_hours(labelled)


def seg_store_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    features, valid, _ = _written_features(spark, data_dir)
    labelled, _ = label_tickets(features)
    return store_cluster(labelled, store_coordinates(valid))


def seg_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _, _ = _written_features(spark, data_dir)
    rows = clustering.elbow(features, feature_columns(features))
    return spark.createDataFrame(rows, "k int, wcss double")


def seg_subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_features(read_table(spark, data_dir, "subscribers")).long()


def seg_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(_written_encoding(spark, data_dir))


def seg_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca_variance(_written_encoding(spark, data_dir))


def seg_kmeans_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    # the raw table is narrower than its encoding, so every pass encodes it anew
    labels, _ = label_subscribers(subscriber_features(read_table(spark, data_dir, "subscribers")))
    return labels


def channel_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels bring which subscriber segments, and who stays."""
    return channel_mix(read_table(spark, data_dir, "subscribers"), seg_kmeans_subscribers(spark, data_dir))


def basket_segmentation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = K
) -> DataFrame:
    """Raw ticket lines to clustered tickets, profiles and store segments.

    Writes ``quarantine``, ``features``, ``labels``, ``cluster_profile``,
    ``cluster_hours`` and ``store_cluster``; returns the store segments.
    """
    out = output_dir or job_dir(spark, "basket_segmentation_job")
    valid, quarantine = split_lines(read_table(spark, data_dir, "transactions"))
    write_table(quarantine, f"{out}/quarantine")
    items = item_names(valid)
    write_table(basket_features(valid, items), f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    labelled, _ = label_tickets(features, k)
    write_table(labelled, f"{out}/labels")
    labelled = spark.read.parquet(f"{out}/labels")
    write_table(cluster_profile(labelled, items), f"{out}/cluster_profile")
    write_table(cluster_hours(labelled), f"{out}/cluster_hours")
    write_table(store_cluster(labelled, store_coordinates(valid)), f"{out}/store_cluster")
    return spark.read.parquet(f"{out}/store_cluster")


def subscriber_segmentation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = K
) -> DataFrame:
    """Encode, explore, choose k and cluster subscribers; hand labels keyed by subid on.

    Writes ``encoded``, ``pca_variance``, ``elbow`` (k = 1..15), ``labels`` and
    ``cluster_means``; returns the labels.
    """
    out = output_dir or job_dir(spark, "subscriber_segmentation_job")
    enc = subscriber_features(read_table(spark, data_dir, "subscribers"))
    write_table(enc.frame, f"{out}/encoded")
    encoded = Encoded(spark.read.parquet(f"{out}/encoded"), enc.names)
    write_table(pca_variance(encoded), f"{out}/pca_variance")
    cols = [f"f{i}" for i in sorted(range(len(enc.names)), key=lambda i: enc.names[i])]
    wcss = clustering.elbow(encoded.frame, cols)
    write_table(spark.createDataFrame(wcss, "k int, wcss double"), f"{out}/elbow")
    labels, result = label_subscribers(encoded, k)
    write_table(labels, f"{out}/labels")
    write_table(subscriber_cluster_means(encoded, result), f"{out}/cluster_means")
    return spark.read.parquet(f"{out}/labels")


def seg_split_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _, items = _written_features(spark, data_dir)
    return split_stability(features, items)


def seg_gmm(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = K) -> DataFrame:
    """Gaussian mixture of the tickets, started from the k-means segments; a row per component.

    Writes ``labels`` (each ticket's most probable component) and ``component_profile``.
    """
    out = output_dir or job_dir(spark, "seg_gmm")
    features, _, items = _written_features(spark, data_dir)
    cols = feature_columns(features)
    fitted = mixture.fit_mixture(features, cols, clustering.fit_kmeans(features, cols, k).centres)
    labelled = features.withColumn("cluster", mixture.most_probable(cols, fitted))
    labelled = write_and_read(spark, labelled, f"{out}/labels")
    write_table(cluster_profile(labelled, items), f"{out}/component_profile")
    rows = [(i, float(w), m.tolist(), c.tolist()) for i, (w, m, c) in enumerate(zip(*fitted))]
    components = spark.createDataFrame(rows, "cluster int, weight double, mean array<double>, covariance array<array<double>>")
    tickets = labelled.groupBy("cluster").agg(F.count("*").alias("tickets"))
    return components.join(tickets, "cluster", "left").fillna(0, ["tickets"])


def basket_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cut_off: str = CUT_OFF, k: int = K
) -> DataFrame:
    """Fit segments on the tickets before ``cut_off``, assign later ones, and report the mix by month.

    Writes ``centres``, which later scoring reads back, and ``labels`` keyed by ticket.
    Items first sold from the cut-off on are no features.
    """
    out = output_dir or job_dir(spark, "basket_scoring_job")
    valid, _ = split_lines(read_table(spark, data_dir, "transactions"))
    limit = F.lit(cut_off).cast("timestamp_ntz")
    items = item_names(valid.where(F.col("order_time") < limit))
    features = checkpointed(basket_features(valid, items, with_time=True))
    cols = feature_columns(features)
    fitted = clustering.fit_kmeans(features.where(F.col("order_time") < limit), cols, k)
    rows = [(i, c.tolist()) for i, c in enumerate(fitted.centres)]
    stored = write_and_read(spark, spark.createDataFrame(rows, "cluster int, centre array<double>"), f"{out}/centres")
    centres = np.array([r.centre for r in stored.orderBy("cluster").collect()])
    scored = features.withColumn("cluster", clustering.nearest(cols, centres)).select(
        "ticket_id",
        "cluster",
        F.trunc("order_time", "month").alias("month"),
        (F.col("order_time") >= limit).alias("scored"),
        centre_distance(cols, centres).alias("distance"),
    )
    labels = write_and_read(spark, scored, f"{out}/labels")
    mix = labels.groupBy("month", "cluster", "scored").agg(F.count("*").alias("tickets"), F.avg("distance").alias("mean_distance"))
    share = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("month"))  # k rows per month
    return mix.select("month", "cluster", "scored", "tickets", share.alias("share"), "mean_distance")

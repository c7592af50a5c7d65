"""Models learned from the landed data with Spark ML: crash scores and component labels from
complaint narratives, rated EV range from efficiency, narrative topics and station clusters.

Training and scoring are distributed ``pyspark.ml`` pipelines (hashed term features, IDF,
logistic regression, naive Bayes, linear regression, k-means), and topics are fitted by
``kerbside.operators.topics``; nothing but fitted model parameters is collected to Spark's driver. Records are split into training and held-out rows
by key: keys divisible by 5 are held out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    NGram,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.dedup import first_per_key
from kerbside.operators.topics import learn_topics, with_main_topic
from kerbside.plans.complaint_reports import listed_components
from kerbside.plans.registry import station_registry, vehicle_latest_specs
from kerbside.plans.similarity import haversine_m
from kerbside.session import checkpointed
from kerbside.tables import read_table

HELD_OUT = 5


def held_out(key: str) -> F.Column:
    return F.col(key) % HELD_OUT == 0


def earliest_complaints(feed: DataFrame, values: list[str]) -> DataFrame:
    return first_per_key(feed, ["odiNumber"], values, ["ingested_at", "request_id"])


def text_features(out: str = "features", idf: bool = True, bits: int = 18) -> list:
    """Words and word pairs of the narrative, hashed into 2^bits term counts (optionally IDF)."""
    stages = [
        RegexTokenizer(inputCol="summary", outputCol="_words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=1 << bits),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=1 << bits),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf" if idf else out),
    ]
    if idf:
        stages.append(IDF(inputCol="_tf", outputCol=out))
    return stages


def crash_from_summary(feed: DataFrame) -> DataFrame:
    """Probability that a complaint involved a crash, from its first narrative alone.

    The narratives and their features are stored once, because every step of the fit reads them.
    """
    recs = earliest_complaints(feed, ["summary", "crash"]).fillna("", ["summary"])
    recs = checkpointed(recs.withColumn("label", F.col("crash").cast("double")))
    train = recs.filter(~held_out("odiNumber"))
    features = Pipeline(stages=text_features()).fit(train)
    learner = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.02, elasticNetParam=0.0)
    model = learner.fit(checkpointed(features.transform(train).select("features", "label")))
    scored = model.transform(features.transform(recs.filter(held_out("odiNumber"))))
    return scored.select("odiNumber", vector_to_array("probability")[1].alias("crash_score"))


def component_labels(feed: DataFrame) -> DataFrame:
    """Per complaint number: summary and component set of its earliest landing with components."""
    rows = feed.filter(F.col("components").isNotNull())
    recs = earliest_complaints(rows, ["summary", "components"]).fillna("", ["summary"])
    pieces = listed_components(recs.select("odiNumber", "components"))
    labels = pieces.groupBy("odiNumber").agg(F.array_sort(F.collect_set("component")).alias("labels"))
    return recs.select("odiNumber", "summary").join(labels, "odiNumber", "left").withColumn(
        "labels", F.coalesce("labels", F.array().cast("array<string>"))
    )


def component_from_summary(feed: DataFrame, min_share_of_top: float = 0.8, terms: int = 300) -> DataFrame:
    """Predicted component set of each held-out complaint, from its narrative alone.

    Narratives carry much filler text, so the ``terms`` word and word-pair features that best
    separate the components (ANOVA F-test) are selected first. A multinomial naive Bayes model
    is then trained on one row per (complaint, component); its posterior gives the most likely
    component plus any other reaching ``min_share_of_top`` of the top posterior. Both fits are
    distributed aggregations over the training rows. The features are stored once, because every
    step of the fits reads them.
    """
    recs = component_labels(feed)
    features = Pipeline(stages=text_features(out="_all", idf=False, bits=16)).fit(recs)
    recs = checkpointed(features.transform(recs).select("odiNumber", "labels", "_all"))
    train = recs.filter(~held_out("odiNumber")).select("_all", F.explode("labels").alias("component"))
    indexer = StringIndexer(inputCol="component", outputCol="label", handleInvalid="skip").fit(train)
    names = indexer.labelsArray[0]
    selector = (
        UnivariateFeatureSelector(featuresCol="_all", outputCol="features", labelCol="label",
                                  selectionMode="numTopFeatures")
        .setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(terms)
    )
    model = Pipeline(stages=[
        selector, NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ]).fit(indexer.transform(train))
    test = recs.filter(held_out("odiNumber"))
    probs = model.transform(test).select("odiNumber", vector_to_array("probability").alias("p"))
    top = F.array_max("p")
    picked = F.filter(
        F.transform(F.sequence(F.lit(0), F.size("p") - 1), lambda i: F.when(F.col("p")[i] >= top * min_share_of_top, i)),
        lambda i: i.isNotNull(),
    )
    lookup = F.array(*[F.lit(n) for n in names])
    predicted = F.array_sort(F.transform(picked, lambda i: lookup[i]))
    return probs.select("odiNumber", predicted.alias("predicted"))


def ev_range_regression(specs: DataFrame) -> DataFrame:
    """Predicted rated range (miles) of held-out electric vehicles from their efficiency.

    Range is battery energy over consumption, so the model is linear in the consumption
    (kWh/100 mi) and in its inverse. Class and drive were tried as one-hot features and
    made held-out error worse on small vehicle tables, so they are left out.
    """
    evs = vehicle_latest_specs(specs).filter((F.col("atvType") == "EV") & (F.col("range") > 0))
    evs = evs.select(
        "id", F.col("range").cast("double").alias("label"), F.coalesce("combE", F.lit(0.0)).alias("combE"),
    ).withColumn("inv_combE", F.when(F.col("combE") > 0, 100.0 / F.col("combE")).otherwise(0.0))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["combE", "inv_combE"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label"),
    ])
    train, test = evs.filter(~held_out("id")), evs.filter(held_out("id"))
    if train.isEmpty():
        # Nothing to learn from: every held-out vehicle is returned without a prediction.
        return test.select("id", F.lit(None).cast("double").alias("predicted_range"))
    model = pipeline.fit(train)
    return model.transform(test).select("id", F.col("prediction").alias("predicted_range"))


def complaint_topic_clusters(feed: DataFrame, topics: int = 12) -> DataFrame:
    """Topic of every complaint narrative (LDA over its words), with the topic's leading terms.

    Topics group narratives by shared vocabulary, independent of the component codes filed. The word counts
    are stored once, because every pass of the fit reads them.
    """
    recs = earliest_complaints(feed, ["summary", "components"]).filter(F.col("summary").isNotNull())
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="summary", outputCol="_words", pattern=r"[^\p{L}]+", toLowercase=True),
        StopWordsRemover(inputCol="_words", outputCol="_kept"),
        CountVectorizer(inputCol="_kept", outputCol="features", vocabSize=1 << 24),
    ]).fit(recs)
    counted = checkpointed(words.transform(recs).select("odiNumber", "components", "features"))
    learned = learn_topics(counted, topics)
    vocab = words.stages[2].vocabulary
    leading = [(t, [vocab[w] for w in ws]) for t, ws in enumerate(learned.leading_words(8))]
    terms = feed.sparkSession.createDataFrame(leading, "topic int, top_terms array<string>")
    return with_main_topic(counted, learned).join(F.broadcast(terms), "topic").select(
        "odiNumber", "topic", "topic_weight", "top_terms", "components"
    )


def station_geo_clusters(feed: DataFrame, clusters: int = 40) -> DataFrame:
    """Current stations grouped into geographic service clusters (k-means on the unit sphere).

    Each station gets its cluster, the cluster's station count, its centre and the station's
    great-circle distance to it; small far-spread clusters mark underserved areas.
    """
    reg = station_registry(feed).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.radians("latitude"), F.radians("longitude")
    pts = reg.select(
        "id", "latitude", "longitude", "fuel_type_code",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=clusters, seed=11, featuresCol="features", predictionCol="cluster").fit(assembled)
    centers = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    spark = feed.sparkSession
    cdf = spark.createDataFrame(centers, "cluster int, cx double, cy double, cz double").select(
        "cluster", F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"),
    )
    out = model.transform(assembled).select("id", "latitude", "longitude", "cluster")
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_stations"))
    joined = out.join(F.broadcast(cdf), "cluster").join(sizes, "cluster")
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("center_latitude"), F.col("center_longitude")) / 1000.0
    return joined.select(
        "id", "cluster", "cluster_stations", "center_latitude", "center_longitude", dist.alias("km_to_center")
    )


# Runners.

def run_crash_from_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crash_from_summary(read_table(spark, tables_dir, "complaint_feed"))


def run_component_from_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return component_from_summary(read_table(spark, tables_dir, "complaint_feed"))


def run_ev_range_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_range_regression(read_table(spark, tables_dir, "vehicle_specs"))


def run_complaint_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_topic_clusters(read_table(spark, tables_dir, "complaint_feed"))


def run_station_geo_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_geo_clusters(read_table(spark, tables_dir, "station_feed"))


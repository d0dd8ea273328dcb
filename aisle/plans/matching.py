"""Learning and matching on product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.functions.text import tokens
from aisle.operators.listings import latest_per, listing_items
from aisle.session import checkpoint_dir, work_path
from aisle.sources import tables as T

CHAR_NGRAM = 4
VOTES = 5  # categories that one feature of a name votes for
TASK_FEATURES = 200_000  # features of names that one task learns from or scores
JACCARD_MIN = 0.9


def _latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    items = (listing_items(T.listing_captures(spark, data_dir), dedupe=False)
             .filter(F.col("id").isNotNull()))
    return latest_per(items.select("id", "fetched_at", "capture_id", "item_pos", "name", "category_id"), ["id"])


def name_features(name: Column) -> Column:
    """The distinct lower-case words of a name and its character 4-grams.

    Shop names often glue two words together, so the 4-grams carry the
    category words too.  Words begin with a space, which keeps them apart.
    """
    lower = F.lower(F.coalesce(name, F.lit("")))
    words = F.transform(F.filter(F.split(lower, r"\s+"), lambda word: word != ""), lambda word: F.concat(F.lit(" "), word))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(lower) - CHAR_NGRAM + 1, F.lit(1)))
    return F.array_distinct(F.concat(words, F.transform(starts, lambda i: F.substring(lower, i, CHAR_NGRAM))))


def feature_tasks(names: DataFrame, features: Column) -> int:
    """The number of tasks that all ``names`` need, which have so many ``features`` each.

    Features compress so well that tasks sized by shuffled bytes would hold
    many times more in memory, and ever more as the catalog grows.
    """
    found = names.agg(F.sum(features)).first()[0] or 0
    return max(found // TASK_FEATURES + 1, names.sparkSession.sparkContext.defaultParallelism)


def feature_votes(train: DataFrame) -> DataFrame:
    """``feature``, ``category`` and ``vote``, learned from rows of ``features`` and ``label``.

    A feature votes for a category by the share of its products that lie
    there, times its inverse document frequency.  Each feature keeps the
    categories it votes for most, so that a common one doesn't match them all.
    """
    total = train.count()
    counts = (train.select(F.explode("features").alias("feature"), F.col("label").alias("category"))
              .groupBy("feature", "category").agg(F.count("*").alias("n"))
              .repartition(feature_tasks(train, F.size("features")), "feature"))
    found = F.sum("n").over(Window.partitionBy("feature"))
    best = F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("n"), "category"))
    return (counts.withColumn("vote", F.col("n") / found * F.log(F.lit(float(total)) / found)).withColumn("_rank", best)
            .filter(F.col("_rank") <= VOTES).select("feature", "category", "vote"))


def predict_leaf_category(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Predict each product's category from the words and character 4-grams of its name.

    Labels come from the primary category path of the product's latest
    listing; ids with ``id % holdout_mod == 0`` are held out of training.
    What is learned is a table of votes, joined with the names and summed, so
    its size is no matter of the driver's memory.  A name without any known
    feature gets the most common category.
    """
    latest = _latest_products(spark, data_dir).select(
        "id", F.col("category_id").try_cast("bigint").alias("label"), (F.col("id") % holdout_mod == 0).alias("held_out"), "name")
    # Learning and scoring both read the data; materialise it once.
    checkpoint_dir(spark)
    latest = latest.checkpoint()
    tasks = feature_tasks(latest, F.char_length("name"))  # a name has about as many features as characters
    data = (latest.repartition(tasks, "id")
            .select("id", "label", "held_out", name_features(F.col("name")).alias("features")).checkpoint())
    train = data.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    common = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    # The few votes of a task are hashed and the names stream past them, so a feature that most names
    # share takes no more memory than a rare one.  Votes are summed only where all of a product's meet.
    votes = feature_votes(train).hint("shuffle_hash")
    sums = (data.select("id", F.explode("features").alias("feature")).join(votes, "feature")
            .select("id", "category", "vote").repartition(tasks, "id")
            .groupBy("id", "category").agg(F.round(F.sum("vote"), 9).alias("votes")))
    chosen = sums.groupBy("id").agg(F.max(F.struct("votes", (-F.col("category")).alias("least"))).alias("best"))
    return data.join(chosen, "id", "left").select(
        "id", "label", "held_out",
        F.coalesce(-F.col("best.least"), F.lit(common and common["label"]).cast("bigint")).alias("predicted_category"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different token sets with Jaccard ``similarity`` >= ``threshold``.

    ``sets`` has one distinct sorted array ``toks`` per row.  Exact prefix
    filtering: tokens are ordered by frequency (rarest first); two sets with
    Jaccard >= t must share a token among the first ``|s| - ceil(t * |s|) + 1``
    of each, so only sets that share such a rare token are compared.
    """
    freq = (sets.select(F.explode("toks").alias("tok")).groupBy("tok")
            .agg(F.count(F.lit(1)).alias("df")))
    ranked = (sets.select("toks", F.explode("toks").alias("tok")).join(freq, "tok")
              .groupBy("toks").agg(F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("_o")))
    size = F.size("toks")
    prefix_len = size - F.ceil(F.lit(threshold) * size).cast("int") + 1
    prefix = F.transform(F.slice("_o", 1, prefix_len), lambda s: s["tok"])
    prefixes = ranked.select("toks", size.alias("n"), F.explode(prefix).alias("tok"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    cand = (a.join(b, (F.col("a.tok") == F.col("b.tok")) & (F.col("a.toks") < F.col("b.toks"))
                   & (F.col("b.n") >= F.lit(threshold) * F.col("a.n"))
                   & (F.col("a.n") >= F.lit(threshold) * F.col("b.n")))
            .select(F.col("a.toks").alias("a"), F.col("b.toks").alias("b")))
    sim = (F.size(F.array_intersect("a", "b")).cast("double")
           / F.size(F.array_union("a", "b")).cast("double"))
    return cand.withColumn("similarity", sim).filter(F.col("similarity") >= threshold).distinct()


def near_duplicate_products(spark: SparkSession, data_dir: str,
                            threshold: float = JACCARD_MIN) -> DataFrame:
    """Pairs of stored products whose name token sets have Jaccard >= ``threshold``.

    Names are tokenised once and each distinct token set is compared once,
    however many products carry it; the pairs of sets then become pairs of ids.
    """
    products = T.stored_products(spark, data_dir).filter(F.col("name").isNotNull())
    path = work_path(spark, "name_tokens")
    (products.select("id", tokens(F.col("name")).alias("toks")).filter(F.size("toks") > 0)
     .distinct().write.parquet(path))
    named = spark.read.schema("id bigint, toks array<string>").parquet(path)
    sets = named.select("toks").distinct()
    pairs = similar_sets(sets, threshold).unionByName(
        sets.select(F.col("toks").alias("a"), F.col("toks").alias("b"), F.lit(1.0).alias("similarity")))
    ids = (pairs.join(named.select(F.col("toks").alias("a"), F.col("id").alias("_a")), "a")
           .join(named.select(F.col("toks").alias("b"), F.col("id").alias("_b")), "b")
           .filter((F.col("a") != F.col("b")) | (F.col("_a") < F.col("_b"))).filter(F.col("_a") != F.col("_b")))
    return (ids.groupBy(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"))
            .agg(F.max("similarity").alias("similarity")))

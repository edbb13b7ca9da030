"""Discovery jobs over the whole history: near-duplicate abstracts, co-author groups,
a subject classifier for untagged entries, and unsupervised abstract topics."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from paperflow.functions import fields, text
from paperflow.operators.enrich import StopWords, with_categories, with_main_label
from paperflow.operators.graph import components
from paperflow.operators.identities import identities
from paperflow.operators.related import related
from paperflow.operators.similarity import near_duplicate_sets
from paperflow.plans.common import load_entries, load_stop_words, load_taxonomy
from paperflow.session import ensure_reliable_checkpoints
from paperflow.sources import tables

LABEL = "human_readable_main_category"

# Words are hashed into so many features for the topic model.
TOPIC_FEATURES = 1 << 18
TOPIC_SCHEMA = "topic int, terms array<string>, weights array<double>, papers bigint"


def near_duplicate_abstracts(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of papers (versions merged) whose abstract token sets are nearly the same."""
    e = tables.spread(load_entries(spark, folder, ["id", "summary"]))
    abstracts = e.groupBy(fields.base_id(fields.paper_key("id")).alias("item")).agg(F.array_join(F.collect_list("summary"), " ").alias("all"))
    texts = abstracts.select("item", text.tokens(F.lower("all")).alias("tokens"))
    pairs = near_duplicate_sets(texts, threshold)
    return pairs.select(F.col("a").alias("base_a"), F.col("b").alias("base_b"), "similarity")


def coauthor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every author name with the smallest name of its co-authorship group and the group size."""
    e = tables.spread(load_entries(spark, folder, ["authors"]))
    names = F.array_distinct(F.filter(F.transform(F.coalesce("authors", F.array().cast("array<string>")),
                                                  text.normalise_name), lambda n: n.isNotNull()))
    rows = e.select(names.alias("names")).where(F.size("names") > 0)
    # Each name links to the smallest name of its row: linear in the row, same components.
    edges = rows.select(F.explode("names").alias("a"), F.array_min("names").alias("b"))
    nodes = rows.select(F.explode("names").alias("node")).distinct()
    comp = components(edges)
    labelled = nodes.join(comp, "node", "left").select(
        F.col("node").alias("author"), F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("author", "component", "size")


def author_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every author name and paper (versions merged), with the person of that name who wrote it.

    People of one name are told apart by their co-authors; author and ``person`` identify someone.
    """
    e = tables.spread(load_entries(spark, folder, ["id", "authors"]))
    names = e.select(fields.base_id(fields.paper_key("id")).alias("item"), F.explode("authors").alias("name"))
    found = identities(names.select("item", text.normalise_name("name").alias("name")).where("name IS NOT NULL"))
    return found.select(F.col("name").alias("author"), F.col("item").alias("base_id"), "person", F.col("items").alias("papers"))


def _labelled_entries(spark: SparkSession, folder: str) -> DataFrame:
    taxonomy = load_taxonomy(spark, folder)
    e = tables.spread(load_entries(spark, folder, ["id", "title", "summary", "tags"]))
    staged = with_main_label(with_categories(e), taxonomy)
    return staged.select("id", fields.paper_key("id").alias("key"), LABEL,
                         F.concat_ws(" ", "title", "summary").alias("text"))


def _words(col: str) -> F.Column:
    return text.search_tokens(col)


def classifier_split(df: DataFrame, parts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Train and held-out rows: one in ``parts`` papers is held out, by a hash of its key, so
    all rows of a paper fall on the same side however often the split is computed."""
    held = F.pmod(F.xxhash64("key"), F.lit(parts)) == 0
    return df.where(~held), df.where(held)


def train_classifier(labelled: DataFrame, kind: str = "multinomial") -> PipelineModel:
    """Naive Bayes over hashed TF-IDF of title and abstract words.  Kind ``complement`` judges a subject by the
    papers of all others, which suits subjects with few papers."""
    hashing = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16)
    stages = [
        StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="skip"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType=kind, smoothing=1.0),
    ]
    # The fit makes several passes; they read hashed word counts, which are much smaller than texts and words.
    counts = hashing.transform(labelled).select(LABEL, "tf").persist()
    try:
        indexer, *rest = Pipeline(stages=stages).fit(counts).stages
    finally:
        counts.unpersist()
    return PipelineModel([indexer, hashing, *rest])


def main_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted main-category label for entries whose tags are missing or unknown.

    Trains on the entries whose main category has a taxonomy label; reports for the
    others the predicted label and its probability.  ``held_out_accuracy`` (the same on
    every row) is the model's accuracy on the fifth of the labelled papers it did not
    train on.
    """
    e = _labelled_entries(spark, folder).withColumn("words", _words("text"))
    known = e.where(F.col(LABEL) != "Other")
    train, held = classifier_split(known)
    model = train_classifier(train)
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    # Held-out papers with a label that no training paper has count as wrong.
    right = model.transform(held).where(F.col("prediction") == F.col("label")).count()
    accuracy = right / max(1, held.count())
    unknown = e.where(F.col(LABEL) == "Other")
    predicted = to_label.transform(PipelineModel(model.stages[1:]).transform(unknown))
    return predicted.select("id", "key", "predicted_label",
                            F.array_max(vector_to_array("probability")).alias("probability"),
                            F.lit(accuracy).cast("double").alias("held_out_accuracy"))


def misfiled_papers(spark: SparkSession, folder: str, folds: int = 4) -> DataFrame:
    """Papers with the subject that their words suggest beside the one they are filed under.

    Papers are dealt into ``folds`` by a hash of their id without version, and each fold is judged
    by a model of the others, so neither a paper's own tags nor those of its other versions
    speak for it.  Where the others hold no subject at all, that of some other paper is suggested.
    """
    ensure_reliable_checkpoints(spark)
    e = tables.spread(tables.read_table(spark, folder, "subject_entries", ["id", "title", "summary", "tags", "fetched_at"]))
    staged = with_main_label(with_categories(e), load_taxonomy(spark, folder)).select(
        fields.paper_key("id").alias("key"), F.col(LABEL), "fetched_at", F.concat_ws(" ", "title", "summary").alias("text"))
    newest = F.struct(-F.unix_micros("fetched_at"), F.col(LABEL))
    papers = (staged.groupBy("key").agg(F.min_by(F.struct(LABEL, "text"), newest).alias("r"))
              .select("key", fields.base_id("key").alias("base"), f"r.{LABEL}", _words("r.text").alias("words"))
              .withColumn("fold", F.pmod(F.xxhash64("base"), F.lit(folds)))).checkpoint()
    known = papers.where(F.col(LABEL) != "Other")
    judged = []
    for fold in range(folds):
        train, mine = known.where(F.col("fold") != fold), papers.where(F.col("fold") == fold)
        if train.isEmpty():
            judged.append(mine.select("key", "base", LABEL, F.lit(None).cast("string").alias("found")))
            continue
        model = train_classifier(train, "complement")
        to_label = IndexToString(inputCol="prediction", outputCol="found", labels=model.stages[0].labels)
        judged.append(to_label.transform(PipelineModel(model.stages[1:]).transform(mine)).select("key", "base", LABEL, "found"))
    ends = known.agg(F.min(F.struct("base", LABEL)).alias("low"), F.max(F.struct("base", LABEL)).alias("high")).first()
    other = F.lit(None).cast("string")
    if ends["low"]:
        other = F.when(F.col("base") != ends["low"]["base"], ends["low"][LABEL]).when(
            F.col("base") != ends["high"]["base"], ends["high"][LABEL])
    suggested = reduce(DataFrame.unionByName, judged).withColumn("suggested_label", F.coalesce("found", other))
    misfiled = (F.col(LABEL) != "Other") & (F.col("suggested_label") != F.col(LABEL))
    return suggested.select("key", F.col(LABEL).alias("listed_label"), "suggested_label",
                            F.coalesce(misfiled, F.lit(False)).alias("misfiled"))


def related_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten papers most related to each stored paper by shared keywords, for a list beside the paper."""
    papers = tables.paper_store(spark, folder, ["_id", "keywords"])
    found = related(papers.select(F.col("_id").alias("id"), fields.base_id("_id").alias("base"), "keywords"))
    return found.withColumnRenamed("id", "_id")


def _without_stop_words(abstracts: DataFrame, stops: StopWords) -> DataFrame:
    """The ``words`` of every distinct (key, summary), repeats included; abstracts of stop words only are left out."""
    if stops.inlined:
        left_out = [r["word"] for r in stops.table.where("word IS NOT NULL").collect()]
        kept = F.filter(_words("summary"), lambda w: ~w.isin(left_out)) if left_out else _words("summary")
        # Comes out of a generator, so that the filter does not split the text once more.
        return abstracts.select(F.explode(F.array(kept)).alias("words")).where(F.size("words") > 0)
    rows = abstracts.select("key", F.sha2("summary", 256).alias("digest"), F.explode(_words("summary")).alias("word"))
    # A document's list is no longer than its abstract.
    return (rows.join(stops.table, "word", "left_anti").groupBy("key", "digest")
            .agg(F.collect_list("word").alias("words")).select("words"))


def abstract_topic_clusters(spark: SparkSession, folder: str, k: int = 8, terms: int = 10) -> DataFrame:
    """Unlabelled topics of the abstracts: top words of each topic and its papers.

    The words of each distinct (paper, abstract), stop words removed, are hashed into a fixed
    number of features and fed to LDA; every document takes part in every pass and counts
    under its dominant topic.  A topic's words are the most frequent ones of its top features.
    """
    stops = load_stop_words(spark, folder)
    e = tables.spread(load_entries(spark, folder, ["id", "summary"]))
    docs = _without_stop_words(e.select(fields.paper_key("id").alias("key"), "summary").distinct(), stops)
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=TOPIC_FEATURES)
    vectors = hashing.transform(docs).persist()
    try:
        lda = LDA(k=k, maxIter=10, optimizer="online", subsamplingRate=1.0, seed=7).fit(vectors)
        counts = vectors.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        one = hashing.transform(counts.select("word", "n", F.array("word").alias("words")))
        # At most one word for each of the TOPIC_FEATURES features.
        words = {r["feature"]: r["word"] for r in one.groupBy(F.unwrap_udt("features")["indices"][0].alias("feature")).agg(
            F.max_by("word", F.struct("n", "word")).alias("word")).collect()}
        dist = vector_to_array("topicDistribution")
        papers = lda.transform(vectors).select(dist.alias("d")).groupBy(
            (F.array_position("d", F.array_max("d")) - 1).alias("topic")).agg(F.count(F.lit(1)).alias("papers"))
        sizes = {r["topic"]: r["papers"] for r in papers.collect()}
    finally:
        vectors.unpersist()
    weights = lda.topicsMatrix().toArray()
    weights = weights / weights.sum(axis=0)
    seen = np.array(sorted(words), int)
    summary = []
    for topic in range(k):
        top = seen[np.argsort(-weights[seen, topic], kind="stable")[:terms]]
        summary.append((topic, [words[f] for f in top], weights[top, topic].tolist(), sizes.get(topic, 0)))
    return spark.createDataFrame(summary, TOPIC_SCHEMA)

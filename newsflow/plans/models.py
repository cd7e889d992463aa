"""Feature and model jobs over the labelled examples.

The labelled examples are computed once per job and written to the shared checkpoint
folder (``checkpoint()``), which cuts the lineage: model fitting passes over the data
many times, and a lost executor then re-reads the written rows instead of re-running
the linking and price lookups.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions.encoding import HORIZONS
from newsflow.operators.features import (
    assemble_features,
    feature_indexer,
    hashing_tf,
    reduce_pca,
    tf_idf,
    vector_weights,
    with_tokens,
    without_zeros,
)
from newsflow.operators.models import (
    LOGISTIC_MAX_ITER,
    OneVsRestModel,
    TunedModel,
    boosted_trees,
    fit_one_vs_rest,
    class_probabilities,
    decoded_predictions,
    evaluate,
    fit_logistic_ovr,
    index_labels,
    prepare,
    random_forest,
    right_sized,
    split_train_test,
    indexed_features,
    tune_logistic_ovr,
)
from newsflow.operators.stats import best_params
from newsflow.plans import prices as prices_sql
from newsflow.plans.labeling import build_labeled_dataset
from newsflow.session import checkpoint_root, scratch_path
from newsflow.sources.tables import load_table, table_path

LABEL_COLUMNS = tuple(f"label_{h}m" for h in HORIZONS)


def labelled_examples(spark: SparkSession, root: str) -> DataFrame:
    """The labelled examples, materialised once in the shared checkpoint folder."""
    t = {n: load_table(spark, root, n) for n in ("articles", "aliases", "bars", "ticker_info")}
    checkpoint_root(spark)
    return build_labeled_dataset(t["articles"], t["aliases"], t["bars"], t["ticker_info"]).checkpoint()


def _content_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "articles").where(F.col("content").isNotNull()).select("content")


def run_hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    """Hashed term counts of every article content."""
    return hashing_tf(with_tokens(_content_rows(spark, root))).select("content", "tf")


def _tfidf_rows(spark: SparkSession, root: str) -> DataFrame:
    return tf_idf(hashing_tf(with_tokens(_content_rows(spark, root))))


def run_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of every article content, IDF fitted on all of them."""
    return _tfidf_rows(spark, root).select("content", "tfidf")


def run_vector_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF vectors as plain arrays of their 80,000 weights."""
    return _tfidf_rows(spark, root).select("content", vector_weights("tfidf").alias("weights"))


def _features(labelled: DataFrame) -> DataFrame:
    return assemble_features(tf_idf(hashing_tf(with_tokens(labelled))))


def run_tfidf_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the TF-IDF of labelled article content with the labels, as a Parquet table."""
    path = out or scratch_path(spark, "tfidf-features")
    rows = without_zeros(tf_idf(hashing_tf(with_tokens(labelled_examples(spark, root)))), "tfidf", "features")
    rows.select("news_id", *LABEL_COLUMNS, "features").write.parquet(path)
    return spark.read.parquet(path)


def run_assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The 80,042-wide feature vector of each labelled example."""
    return _features(labelled_examples(spark, root)).select("news_id", "features")


def run_reduce_pca(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """TF-IDF of article content projected on its first ``k`` principal components."""
    return reduce_pca(_tfidf_rows(spark, root), k, "tfidf", "pca").select("content", "pca")


def run_split_train_test(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The seeded 80/20 assignment of each labelled example."""
    return split_train_test(labelled_examples(spark, root), seed).select("news_id", "split")


def run_index_labels(spark: SparkSession, root: str) -> DataFrame:
    """7-minute labels indexed by falling frequency."""
    rows = labelled_examples(spark, root).where(F.col("label_7m").isNotNull())
    indexed, _ = index_labels(rows, "label_7m")
    return indexed.select("news_id", "label_7m", "label_index")


def run_decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label indices mapped back to the label text."""
    rows = labelled_examples(spark, root).where(F.col("label_7m").isNotNull())
    indexed, labels = index_labels(rows, "label_7m")
    decoded = IndexToString(inputCol="label_index", outputCol="decoded", labels=labels).transform(indexed)
    return decoded.select("news_id", "label_index", "decoded")


def run_index_features(spark: SparkSession, root: str, max_categories: int = 2) -> DataFrame:
    """Assembled features with few-valued features recoded as categories."""
    feats = _features(labelled_examples(spark, root))
    model = feature_indexer(feats, "features", max_categories=max_categories)
    return model.transform(feats).select("news_id", "indexed")


def _split(spark: SparkSession, root: str, label_col: str, seed: int = 42,
           labelled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    base = labelled if labelled is not None else labelled_examples(spark, root)
    rows = split_train_test(base.where(F.col(label_col).isNotNull()), seed)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def run_train_logistic_ovr(spark: SparkSession, root: str, label_col: str = "label_7m") -> DataFrame:
    """Held-out predictions of one-vs-rest logistic regression without intercept."""
    train, test = _split(spark, root, label_col)
    pred = decoded_predictions(fit_logistic_ovr(train, label_col), test, label_col)
    return pred.select("news_id", F.col(label_col).alias("label"), "prediction")


def _cv_table(spark: SparkSession, tuned) -> DataFrame:
    return spark.createDataFrame(tuned.grid, "grid_pos int, elastic_net double, reg_param double, mean_metric double")


def run_cross_validate(spark: SparkSession, root: str, label_col: str = "label_7m") -> DataFrame:
    """Mean weighted F1 of each tuning point over three folds of the training rows."""
    return _cv_table(spark, tuned_model(spark, root, label_col))


def run_best_params(spark: SparkSession, root: str, label_col: str = "label_7m") -> DataFrame:
    """The tuning point with the best mean weighted F1."""
    return best_params(_cv_table(spark, tuned_model(spark, root, label_col)))


def run_predict(spark: SparkSession, root: str, label_col: str = "label_7m") -> DataFrame:
    """Held-out predictions of the tuned model with per-class scores."""
    tuned = tuned_model(spark, root, label_col)
    _, test = _split(spark, root, label_col)
    pred = decoded_predictions(tuned, test, label_col)
    return pred.select("news_id", "prediction", class_probabilities(tuned.labels).alias("probability"))


def run_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the 15-minute label taken as a prediction of the 7-minute label."""
    rows = labelled_examples(spark, root).where(F.col("label_7m").isNotNull() & F.col("label_15m").isNotNull())
    return evaluate(rows.select(F.col("label_7m").alias("label"), F.col("label_15m").alias("prediction")))


def _input_signature(spark: SparkSession, root: str) -> str:
    """A digest of the labelled set's input files: paths, sizes and modification times.

    Spark's file source lists them, so it works on any storage that the tables are on;
    the files' content isn't read.
    """
    paths = [table_path(root, n) for n in ("articles", "aliases", "bars", "ticker_info")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    digest = files.agg(F.count("*").alias("n"), F.sum(file).alias("sum")).first()
    return hashlib.sha1(f"{digest['n']}:{digest['sum']}".encode()).hexdigest()[:16]


TUNING_SCHEMA = ("grid_pos int, elastic_net double, reg_param double, mean_metric double, chosen boolean, "
                 "labels array<string>")


def save_tuned(spark: SparkSession, tuned: TunedModel, path: str) -> None:
    """Save a tuned classifier and its tuning table, the chosen point marked, in a new folder."""
    tuned.save(f"{path}/model")
    table = _cv_table(spark, tuned).select(
        "*", (F.col("grid_pos") == F.lit(tuned.best_pos)).alias("chosen"),
        F.array(*[F.lit(x) for x in tuned.labels]).alias("labels"),
    )
    # Written last: its presence means the model beside it is complete.
    table.coalesce(1).write.mode("overwrite").json(f"{path}/tuning")


def load_tuned(spark: SparkSession, path: str) -> TunedModel | None:
    """The classifier that :func:`save_tuned` left at ``path``; None if there is no complete one."""
    try:
        rows = spark.read.schema(TUNING_SCHEMA).json(f"{path}/tuning").orderBy("grid_pos").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    grid = [(r.grid_pos, r.elastic_net, r.reg_param, r.mean_metric) for r in rows]
    labels = list(rows[0].labels)
    ovr = OneVsRestModel.load(f"{path}/model/ovr", len(labels), LogisticRegressionModel)
    best = next(r.grid_pos for r in rows if r.chosen)
    return TunedModel(PipelineModel.load(f"{path}/model/features"), ovr, labels, grid, best)


def tuned_model(spark: SparkSession, root: str, label_col: str = "label_7m", seed: int = 42,
                labelled: DataFrame | None = None, models: str | None = None) -> TunedModel:
    """The tuned classifier for one label, fitted once per state of the input files.

    It is saved in the folder ``models`` under a key made of the input files' state, the label
    and the seed, and loaded from there while those stay the same.  Give a lasting folder to
    share models between applications; by default they live in this one's checkpoint folder.
    """
    key = f"{_input_signature(spark, root)}-{label_col}-{seed}-{LOGISTIC_MAX_ITER}"
    path = f"{(models or checkpoint_root(spark) + '/newsflow-models').rstrip('/')}/{key}"
    tuned = load_tuned(spark, path)
    if tuned is None:
        train, _ = _split(spark, root, label_col, seed, labelled)
        tuned = tune_logistic_ovr(train, label_col, seed=seed)
        save_tuned(spark, tuned, path)
    return tuned


def train_and_evaluate(spark: SparkSession, root: str, label_col: str = "label_7m", seed: int = 42,
                       labelled: DataFrame | None = None, models: str | None = None) -> DataFrame:
    """Tune on the training split, refit, score the test split and report metrics.

    Metric rows: accuracy, weighted precision / recall / F1, test_rows and the test
    share of the most frequent label (majority_share).  The tuned model and its tuning
    table are saved in the folder ``models`` (see :func:`tuned_model`).
    """
    labelled = labelled if labelled is not None else labelled_examples(spark, root)
    tuned = tuned_model(spark, root, label_col, seed, labelled, models)
    _, test = _split(spark, root, label_col, seed, labelled)
    pred = decoded_predictions(tuned, test, label_col)
    metrics = evaluate(pred.select(F.col(label_col).alias("label"), "prediction")).where(
        ~F.col("metric").isin("precision", "recall")
    )
    counts = test.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    extra = counts.agg(F.sum("n").cast("double").alias("test_rows"), (F.max("n") / F.sum("n")).alias("majority_share"))
    extra = extra.select(F.explode(F.array(
        F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").alias("value")),
        F.struct(F.lit("majority_share").alias("metric"), F.col("majority_share").alias("value")),
    )).alias("m")).select("m.metric", "m.value")
    return metrics.unionByName(extra)


def run_train_and_evaluate(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Held-out metrics of the tuned 7-minute text classifier; the model is saved."""
    return train_and_evaluate(spark, root, "label_7m", models=models)


def run_compare_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the tuned classifier for each reaction horizon, best first.

    The labelled set is built once.  The horizons are tuned one after another: tuning already
    fits many models at a time, and the driver holds the optimiser's history of each.
    """
    labelled = labelled_examples(spark, root)
    results = []
    for h in HORIZONS:
        metrics = train_and_evaluate(spark, root, f"label_{h}m", labelled=labelled)
        rows = {r.metric: r.value for r in metrics.collect()}
        results.append((h, rows.get("accuracy"), int(rows.get("test_rows") or 0)))
    out = spark.createDataFrame(results, "horizon_min int, accuracy double, test_rows bigint")
    # Four rows: ranking them in one ordered pass is trivial.
    w = Window.orderBy(F.desc("accuracy"), F.asc("horizon_min"))
    return out.select("horizon_min", "accuracy", "test_rows", F.row_number().over(w).cast("int").alias("rank"))


# Training rows per partition for the trees.  Their tasks return a split for each node and not a
# gradient as wide as the features, so many partitions cost little and share out the search.
TREE_ROWS_PER_PARTITION = 2_000


def tree_predictions(labelled: DataFrame, kind: str, label_col: str = "label_15m") -> DataFrame:
    """``(news_id, label, prediction)`` of held-out rows by a ``forest`` or ``boosted`` trees."""
    rows = prepare(labelled, label_col)
    indexed, labels = index_labels(indexed_features(rows), label_col)
    split = split_train_test(indexed)
    train = right_sized(split.where(F.col("split") == "train"), TREE_ROWS_PER_PARTITION).cache()
    test = split.where(F.col("split") == "test")
    if kind == "forest":
        scored = random_forest(10).fit(train).transform(test)
    else:
        scored = fit_one_vs_rest(train, lambda: boosted_trees(5), len(labels)).transform(test)
    decoded = IndexToString(inputCol="pred_index", outputCol="_p", labels=labels).transform(scored)
    out = decoded.select("news_id", F.col(label_col).alias("label"), F.col("_p").cast("double").alias("prediction"))
    return out


def run_train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out 15-minute label predictions of a 10-tree random forest."""
    return tree_predictions(labelled_examples(spark, root), "forest")


def run_train_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Held-out 15-minute label predictions of one-vs-rest boosted trees (5 rounds)."""
    return tree_predictions(labelled_examples(spark, root), "boosted")


# DuckDB statement of the metrics job above: the 15-minute label scored as a prediction
# of the 7-minute label, from the confusion counts.
PREDICTION_METRICS_SQL = f"""
WITH l AS ({prices_sql.LABELED_DATASET_SQL}),
p AS (SELECT label_7m AS y, label_15m AS p FROM l WHERE label_7m IS NOT NULL AND label_15m IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n, sum(CASE WHEN y = p THEN 1 ELSE 0 END)::DOUBLE AS correct FROM p),
per AS (
  SELECT c.y, count(*)::DOUBLE AS s, sum(CASE WHEN c.y = c.p THEN 1 ELSE 0 END)::DOUBLE AS tp,
         (SELECT count(*) FROM p q WHERE q.p = c.y)::DOUBLE AS pc
  FROM p c GROUP BY c.y
),
m AS (
  SELECT s, tp, CASE WHEN pc > 0 THEN tp / pc ELSE 0.0 END AS prec, tp / s AS rec FROM per
),
f AS (SELECT s, prec, rec, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM m),
w AS (SELECT sum(s * prec) AS wp, sum(s * rec) AS wr, sum(s * f1) AS wf FROM f)
SELECT metric, value FROM (
  SELECT 'accuracy' AS metric, correct / n AS value FROM n
  UNION ALL SELECT 'precision', correct / n FROM n
  UNION ALL SELECT 'recall', correct / n FROM n
  UNION ALL SELECT 'weighted_precision', wp / n FROM w, n
  UNION ALL SELECT 'weighted_recall', wr / n FROM w, n
  UNION ALL SELECT 'weighted_f1', wf / n FROM w, n
) WHERE (SELECT n FROM n) > 0
"""

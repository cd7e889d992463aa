"""Predict the price reaction to articles as they arrive, with a model learned from earlier ones.

The classifier is tuned once on the labelled articles before a given day and saved; every
run, also one after a restart, scores with the saved one.  Articles are read as a stream and
each batch's predictions are appended to a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.encoding import one_hot_category, one_hot_sector
from newsflow.functions.times import parse_news_time
from newsflow.operators.linking import enrich_ticker_info, match_aliases, resolve_unique_ticker
from newsflow.operators.models import TunedModel, decoded_predictions, tune_logistic_ovr
from newsflow.plans.labeling import build_labeled_dataset
from newsflow.plans.models import load_tuned, save_tuned
from newsflow.session import checkpoint_root, scratch_path
from newsflow.sources.tables import load_table, table_path

PREDICTION_COLUMNS = ("news_ts", "news_title", "url", "ticker", "prediction")
# The stored predictions; ``article`` names the input row and ``batch`` the micro-batch that scored it.
PREDICTION_SCHEMA = ("article string, news_ts timestamp_ntz, news_title string, url string, ticker string, "
                     "prediction double, batch bigint")


def earlier_examples(articles: DataFrame, aliases: DataFrame, bars: DataFrame, ticker_info: DataFrame,
                     day: dt.date) -> DataFrame:
    """Labelled articles whose last price, an hour after publication, was known before ``day``.

    Their ids come from what they say, not from their place in the files, so that later
    articles don't move them to other folds when the model is tuned.
    """
    known = parse_news_time("news_time") + F.make_dt_interval(mins=F.lit(60))
    earlier = articles.where(known < F.lit(day).cast("timestamp_ntz"))
    rows = build_labeled_dataset(earlier, aliases, bars, ticker_info).where("label_7m is not null")
    content_id = F.xxhash64("news_ts", "ticker", "news_title", "content")
    return rows.withColumn("news_id", content_id).orderBy("news_id").checkpoint()


def read_article_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored article records as they arrive, each with ``article``, its file and place there.

    ``path`` is a folder or a single file, which Spark accepts for a stream only as a pattern.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    folder, _, name = path.rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}").select("*", place.alias("article"))


def score_articles(articles: DataFrame, aliases: DataFrame, ticker_info: DataFrame, model: TunedModel | None,
                   day: dt.date) -> DataFrame:
    """A prediction for each article from ``day`` on that names one company of the taxonomy.

    Articles need no prices.  Predictions are 1.0 (down), 2.0 (flat) or 3.0 (up), and null
    without a ``model``.  Repeated articles are each scored.
    """
    news = articles.select(
        F.col("article").alias("news_id"), parse_news_time("news_time").alias("news_ts"),
        "news_title", "keywords", "content", "url",
    ).where(F.col("news_ts") >= F.lit(day).cast("timestamp_ntz"))
    linked = news.join(resolve_unique_ticker(match_aliases(news, aliases)), "news_id")
    rows = enrich_ticker_info(linked, ticker_info).withColumns({
        "sector_features": one_hot_sector("sector"), "category_features": one_hot_category("category"),
    })
    scored = decoded_predictions(model, rows) if model else rows.withColumn("prediction", F.lit(None).cast("double"))
    return scored.select(F.col("news_id").alias("article"), *PREDICTION_COLUMNS)


def start_scoring(stream: DataFrame, aliases: DataFrame, ticker_info: DataFrame, model: TunedModel | None,
                  day: dt.date, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Score all articles that have arrived and append the predictions to the table ``sink_dir``.

    After a failure Spark repeats the last batch under the same number; what it had already
    written is left out then, so no article is lost or stored twice.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], PREDICTION_SCHEMA).write.mode("append").partitionBy("batch").parquet(sink_dir)

    def append(articles: DataFrame, batch: int) -> None:
        stored = articles.sparkSession.read.schema(PREDICTION_SCHEMA).parquet(sink_dir).where(F.col("batch") == batch)
        scored = score_articles(articles, aliases, ticker_info, model, day)
        new = scored.join(stored.select("article"), "article", "left_anti").withColumn("batch", F.lit(batch))
        new.write.mode("append").partitionBy("batch").parquet(sink_dir)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def run_score_incoming_news(spark: SparkSession, root: str, day: str = "2023-04-03", out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Predict the 7-minute reaction to every article from ``day`` on; returns the predictions so far.

    ``out`` holds the model, the predictions and the stream's progress.  A later run with the
    same ``out`` scores only what has arrived since, with the same model.
    """
    checkpoint_root(spark)
    out, since = out or scratch_path(spark, "scoring"), dt.date.fromisoformat(day)
    aliases, ticker_info = load_table(spark, root, "aliases"), load_table(spark, root, "ticker_info")
    model = load_tuned(spark, f"{out}/model")
    if model is None:
        articles, bars = load_table(spark, root, "articles"), load_table(spark, root, "bars")
        examples = earlier_examples(articles, aliases, bars, ticker_info, since)
        if not examples.isEmpty():
            save_tuned(spark, tune_logistic_ovr(examples), f"{out}/model")
            model = load_tuned(spark, f"{out}/model")
    stream = read_article_stream(spark, table_path(root, "articles"), max_files_per_trigger)
    start_scoring(stream, aliases, ticker_info, model, since, f"{out}/predictions", f"{out}/progress").awaitTermination()
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{out}/predictions").select(*PREDICTION_COLUMNS)

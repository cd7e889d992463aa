"""Text features: hashed term counts, inverse document frequency and the assembled vector.

Vectors stay sparse end to end: 80,000 hashed buckets plus 10 sector and 32 category
slots, about 80 KB per row if densified, a few hundred bytes sparse.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import tokenize
from newsflow.operators.components import principal_components, project

NUM_FEATURES = 80_000
SECTOR_WIDTH = 10
CATEGORY_WIDTH = 32


def with_tokens(df: DataFrame, text_col: str = "content", out: str = "tokens") -> DataFrame:
    """Add the tokens of ``text_col`` (lower-cased, split on white space, stop words kept).

    A missing text has no tokens.
    """
    return df.withColumn(out, F.coalesce(tokenize(text_col), F.array().cast("array<string>")))


def hashing_tf(df: DataFrame, tokens_col: str = "tokens", out: str = "tf", num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed raw term counts: each token goes to ``murmur3(token) mod num_features``."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)


def tf_idf(df: DataFrame, tf_col: str = "tf", out: str = "tfidf") -> DataFrame:
    """Scale counts by ``ln((N + 1) / (df + 1))`` fitted on the given rows; no normalising."""
    return IDF(inputCol=tf_col, outputCol=out, minDocFreq=0).fit(df).transform(df)


def without_zeros(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the sparse vectors of ``col`` without stored zeros (terms that every row has)."""
    packed = VectorAssembler(inputCols=[col], outputCol=out).transform(df)
    return packed.withColumn(out, F.col(out).alias(out, metadata={}))


def vector_weights(col: str) -> F.Column:
    """A vector as a plain array of doubles in index order."""
    return vector_to_array(F.col(col), "float64")


def assembler(tfidf_col: str = "tfidf", out: str = "features") -> VectorAssembler:
    """Concatenate TF-IDF, then the sector and the category one-hots (given as vectors)."""
    return VectorAssembler(inputCols=[tfidf_col, "_sector_vec", "_category_vec"], outputCol=out)


def with_one_hot_vectors(df: DataFrame) -> DataFrame:
    """The sector and category one-hot arrays as (sparse-friendly) vectors."""
    return df.withColumns({
        "_sector_vec": array_to_vector(F.col("sector_features")),
        "_category_vec": array_to_vector(F.col("category_features")),
    })


def assemble_features(df: DataFrame, tfidf_col: str = "tfidf", out: str = "features") -> DataFrame:
    """One 80,042-wide vector: TF-IDF, sector slots 80,000-80,009, category slots 80,010-80,041."""
    return assembler(tfidf_col, out).transform(with_one_hot_vectors(df)).drop("_sector_vec", "_category_vec")


def varying_features(df: DataFrame, features_col: str) -> list[int]:
    """Indices of the features that don't have the same value in every row."""
    bounds = df.select(Summarizer.metrics("min", "max").summary(F.col(features_col)).alias("s")).first()["s"]
    return np.flatnonzero(bounds["min"].toArray() != bounds["max"].toArray()).tolist()


def distinct_value_rows(df: DataFrame, features_col: str, most: int) -> DataFrame:
    """At most ``most`` rows with all values that each feature has in ``df``, or ``most`` of them if it has more.

    An estimator that only looks at how many and which values a feature has learns the same from
    these rows as from all.  Zeros that sparse vectors leave out are counted and not visited, so the
    work grows with the words of the texts and not with the width of the vectors.
    """
    first = df.select(features_col).first()
    if first is None:
        return df.select(features_col)
    vector = F.unwrap_udt(F.col(features_col))
    places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - F.lit(1)))
    cells = df.select(F.explode(F.arrays_zip(places.alias("place"), vector["values"].alias("value"))).alias("cell"))
    counts = cells.where("cell.value != 0").groupBy("cell.place", "cell.value").agg(F.count("*").alias("n"))
    feature = Window.partitionBy("place")
    ranked = counts.withColumns({
        "rank": F.row_number().over(feature.orderBy("value")) - F.lit(1),
        "rows": F.sum("n").over(feature),
    })
    found = ranked.where(F.col("rank") < most).select("place", "value", "rank", "rows").toArrow()
    place, value, rank, rows = (column.to_numpy() for column in found.itercolumns())
    full = rows == df.count()  # without any zero
    held = np.zeros((most, first[0].size))
    held[:, place[full & (rank == 0)]] = value[full & (rank == 0)]
    row = np.where(full, rank, rank + 1)
    held[row[row < most], place[row < most]] = value[row < most]
    return df.sparkSession.createDataFrame([(Vectors.dense(x),) for x in held], [features_col])


def feature_indexer(df: DataFrame, features_col: str, out: str = "indexed", max_categories: int = 2) -> VectorIndexerModel:
    """The model that recodes features with at most ``max_categories`` values in ``df`` as categories."""
    indexer = VectorIndexer(inputCol=features_col, outputCol=out, maxCategories=max_categories)
    return indexer.fit(distinct_value_rows(df, features_col, max_categories + 1))


def reduce_pca(df: DataFrame, k: int, features_col: str = "tfidf", out: str = "pca") -> DataFrame:
    """Project vectors onto their first ``k`` principal components (see :mod:`newsflow.operators.components`)."""
    width = df.select(features_col).first()
    if width is None:
        return df.withColumn(out, F.lit(None).cast("array<double>"))
    if k > width[0].size:
        raise ValueError(f"vectors of width {width[0].size} have no {k} components")
    return project(df, features_col, principal_components(df.select(features_col), k), out)

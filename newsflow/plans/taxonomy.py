"""Jobs over the ticker taxonomy and the alias dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions.encoding import one_hot_category, one_hot_sector
from newsflow.operators.dictionary import curate_aliases, patch_aliases, prune_aliases
from newsflow.operators.stats import count_by, taxonomy_cardinality, taxonomy_stats, tickers_missing_sector
from newsflow.plans import sql_parts
from newsflow.session import scratch_path
from newsflow.sources.tables import load_table


def _info(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ticker_info")


def run_taxonomy_stats(spark: SparkSession, root: str) -> DataFrame:
    """Missing sectors, rows per sector and category, and distinct counts in one table."""
    return taxonomy_stats(_info(spark, root))


def run_count_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy rows per non-null sector."""
    return count_by(_info(spark, root), "sector")


def run_count_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy rows per non-null category."""
    return count_by(_info(spark, root), "category")


def run_taxonomy_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sectors, categories and industry groups."""
    return taxonomy_cardinality(_info(spark, root))


def run_tickers_missing_sector(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy tickers without a sector."""
    return tickers_missing_sector(_info(spark, root))


def run_one_hot_sector(spark: SparkSession, root: str) -> DataFrame:
    """Each taxonomy row's width-10 sector one-hot."""
    return _info(spark, root).select("ticker", "sector", one_hot_sector("sector").alias("sector_features"))


def run_one_hot_category(spark: SparkSession, root: str) -> DataFrame:
    """Each taxonomy row's width-32 category one-hot."""
    return _info(spark, root).select("ticker", "category", one_hot_category("category").alias("category_features"))


def run_alias_curation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the curated alias dictionary: edits applied, stop-word entries dropped, ranked.

    Returns the Parquet table at ``out``, a folder that must not exist yet.
    """
    path = out or scratch_path(spark, "curated-aliases")
    curate_aliases(
        load_table(spark, root, "aliases"), load_table(spark, root, "alias_edits"), load_table(spark, root, "stop_words")
    ).write.parquet(path)
    return spark.read.parquet(path)


def run_patch_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary with the curated edits applied."""
    return patch_aliases(load_table(spark, root, "aliases"), load_table(spark, root, "alias_edits"))


def run_prune_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary without stop-word aliases or tickers."""
    return prune_aliases(load_table(spark, root, "aliases"), load_table(spark, root, "stop_words"))


# DuckDB statements of what the jobs above return, over views named after the tables.
SECTOR_COUNTS_SQL = "SELECT sector, count(*)::BIGINT AS n FROM ticker_info WHERE sector IS NOT NULL GROUP BY sector"

CATEGORY_COUNTS_SQL = (
    "SELECT category, count(*)::BIGINT AS n FROM ticker_info WHERE category IS NOT NULL GROUP BY category"
)

TAXONOMY_CARDINALITY_SQL = """
SELECT count(DISTINCT sector)::BIGINT AS n_sectors, count(DISTINCT category)::BIGINT AS n_categories,
       count(DISTINCT industry_group)::BIGINT AS n_groups
FROM ticker_info
"""

MISSING_SECTOR_SQL = "SELECT ticker FROM ticker_info WHERE sector IS NULL"

TAXONOMY_STATS_SQL = """
SELECT 'sector' AS kind, sector AS name, count(*)::BIGINT AS n FROM ticker_info WHERE sector IS NOT NULL GROUP BY sector
UNION ALL
SELECT 'category', category, count(*)::BIGINT FROM ticker_info WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'missing_sector', ticker, 1::BIGINT FROM ticker_info WHERE sector IS NULL
UNION ALL
SELECT 'distinct', 'sector', count(DISTINCT sector)::BIGINT FROM ticker_info
UNION ALL
SELECT 'distinct', 'category', count(DISTINCT category)::BIGINT FROM ticker_info
UNION ALL
SELECT 'distinct', 'industry_group', count(DISTINCT industry_group)::BIGINT FROM ticker_info
"""

SECTOR_ONE_HOT_SQL = f"SELECT ticker, sector, {sql_parts.one_hot_sector('sector')} AS sector_features FROM ticker_info"

CATEGORY_ONE_HOT_SQL = (
    f"SELECT ticker, category, {sql_parts.one_hot_category('category')} AS category_features FROM ticker_info"
)

_STOP_CTE = r"""
stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS w FROM stop_words
         WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> '')"""

_PATCH_CTE = r"""
edits AS (SELECT edit_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, alias, ticker FROM alias_edits),
kept AS (
  SELECT a.alias, a.ticker, a.alias_pos::BIGINT AS alias_rank FROM aliases a
  WHERE NOT EXISTS (SELECT 1 FROM edits e WHERE e.action = 'remove' AND e.alias = a.alias
                    AND (e.ticker IS NULL OR e.ticker = a.ticker))
),
adds AS (
  SELECT alias, ticker, min(edit_id) AS edit_id FROM edits
  WHERE action = 'add' AND alias IS NOT NULL AND ticker IS NOT NULL GROUP BY alias, ticker
),
new_pairs AS (
  SELECT alias, ticker, edit_id FROM adds d
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.alias = d.alias AND k.ticker = d.ticker)
),
patched AS (
  SELECT alias, ticker, alias_rank FROM kept
  UNION ALL
  SELECT alias, ticker, ((SELECT max(alias_pos) FROM aliases) + row_number() OVER (ORDER BY edit_id))::BIGINT
  FROM new_pairs
)"""

PATCHED_ALIASES_SQL = "WITH " + _PATCH_CTE + "\nSELECT alias, ticker, alias_rank FROM patched"

PRUNED_ALIASES_SQL = "WITH " + _STOP_CTE + """
SELECT alias, ticker, alias_pos::BIGINT AS alias_rank FROM aliases
WHERE alias NOT IN (SELECT w FROM stop) AND lower(ticker) NOT IN (SELECT w FROM stop)
"""

CURATED_ALIASES_SQL = "WITH " + _PATCH_CTE + "," + _STOP_CTE + """
SELECT alias, ticker, alias_rank FROM patched
WHERE alias NOT IN (SELECT w FROM stop) AND lower(ticker) NOT IN (SELECT w FROM stop)
"""

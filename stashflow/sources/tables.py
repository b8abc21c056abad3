"""Reading the stored market tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTING_COLUMNS = ["seq", "ts", "accountName", "stashID", "stashName", "id", "name", "typeLine",
                   "note", "league", "x", "y", "icon", "extra"]

# Columns of the stored listing table, in order.
LISTING_TABLE_COLUMNS = ["id", "itemName", "count", "sellerID", "x", "y", "note", "icon",
                         "league", "price", "stashName", "privateMessage"]

PRICE_TABLE_COLUMNS = ["id", "name", "avgPrice", "STD", "threshold"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_pages")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def item_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_board")


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_board")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")

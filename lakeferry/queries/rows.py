"""Queries that export, reload, decrypt and reconcile table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, lit, size

from lakeferry import storage
from lakeferry.frames import repartition_if_small
from lakeferry.operators import decrypt, json_rows
from lakeferry.operators.keyed import nest_children
from lakeferry.plans.files import export_with_schema, refresh_table
from lakeferry.queries.inputs import Workspace, read_table
from lakeferry.reports.tables import reconcile_copy
from lakeferry.schema import Schema, with_required
from lakeferry.session import new_scratch_path
from lakeferry.sinks import ndjson

_ITEM_COLUMNS = ("l_linenumber", "l_partkey", "l_quantity", "l_shipdate")


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user profile as a compact JSON object that is safe to embed in HTML."""
    users = read_table(spark, data_dir, "db_users").select(
        "user_id", "user_name", "email", "age", "is_active", "bio"
    )
    return json_rows.rows_to_json(users, keep=["user_id"], escape_markup=True)


def decrypt_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plaintext of each encrypted value, or the reason decryption failed."""
    encrypted_df = read_table(spark, data_dir, "sealed_values")
    key_ring = read_table(spark, data_dir, "key_ring")
    return decrypt.decrypt_column(encrypted_df, key_ring).select(
        "value_id", "outcome", "plain_text"
    )


BOTH_LAYOUTS_SQL = "SELECT unnest(['single', 'sharded']) AS layout, doc_id, text, lang, source, n_chars FROM documents"


def ndjson_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long-text `documents` table as single-file and sharded NDJSON, and read both back."""
    documents = read_table(spark, data_dir, "documents")
    export_dir = new_scratch_path(spark, "export")
    lines = json_rows.rows_to_json(documents)
    ndjson.write_file(lines, f"{export_dir}/single")
    ndjson.write_shards(lines, f"{export_dir}/sharded")

    def read_export(layout: str) -> DataFrame:
        df = spark.read.json(
            storage.escape_glob(f"{export_dir}/{layout}"),
            documents.schema,
            mode="FAILFAST",
        )
        return df.select(lit(layout).alias("layout"), "*")

    return read_export("single").union(read_export("sharded"))


ORDER_TOTALS_SQL = """
SELECT o_orderstatus, count(*) AS n_orders,
       CAST(sum(CASE WHEN abs(o_totalprice) < 1e16 THEN CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)) END)
            AS DOUBLE) AS total_price
FROM orders GROUP BY o_orderstatus
"""


def orders_export_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders, reload them using a schema file, and aggregate count and total price by status."""
    loaded_df = _export_and_load(
        repartition_if_small(read_table(spark, data_dir, "orders")), sharded=False
    )
    price = col("o_totalprice").try_cast("decimal(18, 2)")
    return loaded_df.groupBy("o_orderstatus").agg(
        count("*").alias("n_orders"), F.sum(price).cast("double").alias("total_price")
    )


ORDER_ITEMS_SQL = """
SELECT o_orderkey, o_orderstatus, CAST(count(l_orderkey) OVER (PARTITION BY o_orderkey) AS INTEGER) AS item_count,
       CAST(l_linenumber AS BIGINT) AS l_linenumber, l_partkey, l_quantity, l_shipdate
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
"""


def orders_nested_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders with nested line items, reload them, and explode the items into rows."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderstatus")
    items = read_table(spark, data_dir, "lineitem").select(
        col("l_orderkey").alias("o_orderkey"), *_ITEM_COLUMNS
    )
    loaded_df = _export_and_load(
        nest_children(orders, items, "o_orderkey", "items"), sharded=True
    )
    orders_with_counts = loaded_df.withColumn("item_count", size("items"))
    return orders_with_counts.select(
        "o_orderkey", "o_orderstatus", "item_count", inline_outer("items")
    )


COPY_RECONCILIATION_SQL = """
WITH target AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM wh_users
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
), different AS (
    SELECT user_id, user_name, email, city_id, age, balance, score, is_active, joined_on, last_login, updated_at,
           avatar, bio
    FROM target EXCEPT SELECT * FROM db_users
)
SELECT DISTINCT user_id, coalesce(n, 0) AS target_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN s.updated_at IS NULL THEN 'deleted'
            WHEN user_id NOT IN (SELECT user_id FROM different) THEN 'same'
            WHEN s.updated_at > t.updated_at THEN 'stale' ELSE 'differs' END AS finding
FROM db_users s FULL JOIN target t USING (user_id)
"""


def source_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source users table with its warehouse copy by `user_id`."""
    source = read_table(spark, data_dir, "db_users")
    target = read_table(spark, data_dir, "wh_users")
    return reconcile_copy(source, target, key="user_id", version="updated_at")


def _export_and_load(orders: DataFrame, sharded: bool) -> DataFrame:
    """Export `orders` as NDJSON with a schema file, load the export into a new table, and return its rows."""
    workspace = Workspace(orders.sparkSession)
    schema = Schema.of(with_required(orders.schema, "o_orderkey"))
    table = workspace.table("orders")
    schema_path = workspace.path("schema.json")
    pattern = export_with_schema(
        orders, workspace.path("export"), schema_path, schema, sharded=sharded
    )
    refresh_table(workspace.spark, pattern, schema_path, table.name, workspace.temp_dir)
    return table.read()

"""Products bought by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.ranking import top_n_per_group

# Products of one user that a single task pairs with the user's others.
BLOCK = 256


def common_buyers(bought: DataFrame) -> DataFrame:
    """``product_id``, ``related_product_id`` and the ``common_buyers`` of every two products that share one.

    ``bought`` holds (user_id, product_id) once each. A user's products are gathered in blocks of about BLOCK, and each product
    meets one block at a time. So a user with very many products is spread over many tasks, and no task
    holds more than a block. Pairs are counted before they are shuffled.
    """
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    sized = bought.join(sizes, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    blocks = sized.groupBy("user_id", block.alias("block")).agg(F.collect_list("product_id").alias("others"))
    seekers = sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = seekers.join(blocks, ["user_id", "block"]).select("product_id", F.explode("others").alias("related_product_id"))
    return pairs.filter("product_id <> related_product_id").groupBy("product_id", "related_product_id").agg(
        F.count(F.lit(1)).alias("common_buyers"))


def related_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` others that most of its buyers bought too, for recommendations.

    Among equals the product with fewer buyers comes first (it is the closer companion), then the smaller id. ``share`` is
    the part of the product's buyers that bought the other one. Repeated purchases count once.
    """
    bought = silver.filter("event_type = 'purchase' AND product_id IS NOT NULL AND user_id IS NOT NULL").select(
        "user_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    others = buyers.select(F.col("product_id").alias("related_product_id"), F.col("buyers").alias("other_buyers"))
    found = common_buyers(bought).join(others, "related_product_id")
    order = [F.desc("common_buyers"), F.asc("other_buyers"), F.asc("related_product_id")]
    return top_n_per_group(found, ["product_id"], order, n).join(buyers, "product_id").select(
        "product_id", "rank", "related_product_id", "common_buyers", (F.col("common_buyers") / F.col("buyers")).alias("share"))


RELATED_PRODUCTS_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, product_id FROM silver_events WHERE event_type = 'purchase' AND product_id IS NOT NULL
), buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.product_id ORDER BY common_buyers DESC, o.n, related_product_id) AS rank
  FROM pairs p JOIN buyers o ON o.product_id = p.related_product_id
)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, related_product_id, common_buyers, common_buyers / b.n AS share
FROM ranked r JOIN buyers b ON b.product_id = r.product_id WHERE rank <= 10
"""

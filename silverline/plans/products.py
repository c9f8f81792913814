"""The shop's product list: one name per product, with every spelling found in sales.

Two texts are the same product if they differ only in upper and lower case or in
white space at their ends.  The list is made from one row per spelling, so its
cost beyond the first aggregation follows the number of spellings, not of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from silverline.plans import sales as sales_plan
from silverline.plans.gold import MONEY, money_sum
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import GOLD, Zones

PRODUCT_MASTER = "product_master"
SCHEMA = StructType([StructField("spelling", StringType()), StructField("product", StringType()), StructField("n_sales", LongType()), StructField("revenue", MONEY)])
#: The characters that Unicode calls white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def product_key(text: Column) -> Column:
    """What the spellings of one product have in common."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))


def name_products(sales: DataFrame) -> DataFrame:
    """One row per product text of ``sales`` with the name of its product: the spelling with most sales.

    Of equally frequent spellings the first in code point order is the name.
    """
    spellings = sales.groupBy(F.col("product").alias("spelling")).agg(F.count(F.lit(1)).alias("n_sales"), money_sum().alias("revenue"))
    most_used = Window.partitionBy(product_key(F.col("spelling"))).orderBy(F.desc("n_sales"), F.asc("spelling"))
    return spellings.select("spelling", F.first("spelling").over(most_used).alias("product"), "n_sales", "revenue")


def write_product_master(sales: DataFrame, zones: Zones) -> DataFrame:
    """Replace the Gold table ``product_master`` with the products of ``sales``, and read it."""
    zones.write(name_products(sales), GOLD, PRODUCT_MASTER)
    return zones.read(GOLD, PRODUCT_MASTER, SCHEMA)


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product list of all valid sales."""
    return write_product_master(sales_plan.load_valid_sales(spark, source_dir), Zones(spark, fresh_folder(spark, "product-master")))


# DuckDB lowers every capital sigma to the same letter, so those that end a word are replaced before.
_KEY_SQL = f"lower(regexp_replace(trim(spelling, '{WHITE_SPACE}'), '(\\p{{L}})\u03a3(\\P{{L}}|$)', '\\1\u03c2\\2', 'g'))"

# The most frequent spelling of each product, for every spelling.
PRODUCT_MASTER_SQL = f"""
SELECT spelling, first_value(spelling) OVER (PARTITION BY {_KEY_SQL} ORDER BY n_sales DESC, spelling) AS product, n_sales, revenue
FROM (
  SELECT product AS spelling, count(*) AS n_sales, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
  FROM ({sales_plan.VALID_SALES_SQL}) v GROUP BY product) s
"""

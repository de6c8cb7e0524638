"""Cities as markets, whatever way their names are spelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_total
from ordermart.functions.text import title_case, without_accents
from ordermart.operators.views import delivered

BLANKS = r"[\s\p{Z}]+"


def clean_city(city: Column | str) -> Column:
    """A city as typed without what follows a slash, in lower case, with single blanks; NULL if nothing is left."""
    text = F.lower(F.substring_index(F.col(city) if isinstance(city, str) else city, "/", 1))
    return F.nullif(F.trim(F.regexp_replace(text, BLANKS, " ")), F.lit(""))


def city_market_profile(fact_orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customers, sellers, delivered orders and their value per city of a state.

    Names that differ only in case, blanks, accents or what follows a slash are one
    city, shown as most of its rows spell it.  A customer or seller listed in two
    cities counts in both.  Rows are counted per spelling and orders summed per
    customer first, so no city gathers its rows in one task.
    """
    places = [df.select(F.col(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("typed")) for df, p in ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))]
    typed = places[0].union(places[1]).union(places[2]).groupBy("state", "typed").agg(F.count(F.lit(1)).alias("n")).withColumn("name", clean_city("typed")).where("name IS NOT NULL")
    names = typed.groupBy("state", without_accents("name").alias("key"), "name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("spellings"))
    cities = names.groupBy("state", "key").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name"), F.sum("spellings").alias("spellings"))

    members = lambda df, p: df.select(F.col(f"{p}_state").alias("state"), without_accents(clean_city(f"{p}_city")).alias("key"), f"{p}_id").where("key IS NOT NULL").distinct()
    spent = delivered(fact_orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), money_total("total_value").alias("value"))
    buyers = members(customers, "customer").join(spent, "customer_id", "left").groupBy("state", "key").agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("value").cast("double").alias("total_value"))
    shops = members(sellers, "seller").groupBy("state", "key").agg(F.count(F.lit(1)).alias("sellers"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return cities.join(buyers, ["state", "key"], "left").join(shops, ["state", "key"], "left").select(
        "state", title_case("name").alias("city"), "spellings", none("customers"), none("sellers"), none("orders"), "total_value"
    )

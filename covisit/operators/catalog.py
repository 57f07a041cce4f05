"""What product pages show: facts of products, and items to show beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.functions.events import MS_PER_DAY, VIEW
from covisit.operators.recommend import ORDER_DECIMALS
from covisit.operators.similarity import directed_pairs

# The facts of a viewed product that a page shows.
FACTS = ("event struct<details: struct<product: struct<title: string, brand: struct<name: string>, "
         "price: struct<current: double>, url: string, images: array<string>, "
         "main_category_path: array<struct<name: string>>>>>")


def latest_products(valid_with_line: DataFrame) -> DataFrame:
    """One row per viewed product with the facts of its latest view: item_key, title, brand,
    price, url, image, category, first_seen_ms, last_seen_ms.

    Of views at the same time the one filed later counts, then the greater line. Only that
    one line per product is parsed for its facts, and map tasks pass on one line each."""
    views = valid_with_line.where((F.col("event_type") == VIEW) & F.col("view_item").isNotNull())
    latest = views.groupBy(F.col("view_item").alias("item_key")).agg(
        F.max(F.struct("local_ms", "dt", "line")).alias("last"), F.min("local_ms").alias("first_seen_ms"))
    product = F.from_json("last.line", FACTS)["event"]["details"]["product"]
    return latest.select("item_key", "first_seen_ms", F.col("last.local_ms").alias("last_seen_ms"), product.alias("p")).select(
        "item_key", "p.title", F.col("p.brand.name").alias("brand"), F.col("p.price.current").alias("price"), "p.url",
        F.get("p.images", F.lit(0)).alias("image"), F.col("p.main_category_path.name").alias("category"),
        "first_seen_ms", "last_seen_ms")


def page_feed(catalog: DataFrame, pairs: DataFrame, units: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` items to show beside every product of the catalog: page_key, rank,
    item_key, source, title, price, url. Neighbours come first, by score, then best sellers.

    ``pairs`` are item_a, item_b, score, and ``units`` item_key, units. A page leaves out at most
    itself and its neighbours, so twice ``k`` best sellers suffice for all pages; they go to
    all tasks as one row."""
    facts = catalog.select("item_key", "title", "price", "url")
    shown = F.struct("item_key", "source", "title", "price", "url")
    near = (directed_pairs(pairs).withColumnRenamed("item_key", "page_key")
            .join(facts.withColumn("source", F.lit("neighbor")), F.col("neighbor_key") == F.col("item_key")))
    order = Window.partitionBy("page_key").orderBy(F.round("score", ORDER_DECIMALS).desc(), "item_key")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    ordered = lambda items: F.transform(F.array_sort(items), lambda x: x["shown"])
    listed = near.groupBy("page_key").agg(ordered(F.collect_list(F.struct("place", shown.alias("shown")))).alias("near"))
    best = (units.join(facts.withColumn("source", F.lit("top_seller")), "item_key")
            .orderBy(F.desc("units"), "item_key").limit(2 * k))
    place = F.row_number().over(Window.orderBy(F.desc("units"), "item_key"))  # of 2k rows
    sellers = best.withColumn("place", place).agg(
        ordered(F.collect_list(F.struct("place", shown.alias("shown")))).alias("best")).select("best").scalar()
    pages = (catalog.select(F.col("item_key").alias("page_key")).join(listed, "page_key", "left")
             .withColumn("best", sellers).withColumn("near", F.coalesce("near", F.slice("best", 1, 0))))
    others = F.filter("best", lambda x: (x["item_key"] != F.col("page_key"))
                      & ~F.exists("near", lambda n: n["item_key"] == x["item_key"]))
    return (pages.select("page_key", F.posexplode(F.slice(F.concat("near", others), 1, k)).alias("at", "shown"))
            .select("page_key", (F.col("at") + 1).cast("int").alias("rank"), "shown.*"))


def orders_after_views(views: DataFrame, order_lines: DataFrame, days: int = 7) -> DataFrame:
    """viewed_key, ordered_key, buyers (users who ordered one within ``days`` after viewing
    the other), viewers and share.

    Views are joined with the orders of the same user in the same or the next span of
    ``days``, so that even a user with very many events is spread over spans."""
    span = days * MS_PER_DAY
    seen = views.select("user", F.col("item_key").alias("viewed_key"), F.col("local_ms").alias("viewed_ms")).distinct()
    bought = order_lines.select("user", F.col("item_key").alias("ordered_key"), F.col("local_ms").alias("ordered_ms")).distinct()
    number = F.floor(F.col("viewed_ms") / F.lit(float(span)))
    joined = (seen.withColumn("span", F.explode(F.array(number, number + 1)))
              .join(bought.withColumn("span", F.floor(F.col("ordered_ms") / F.lit(float(span)))), ["user", "span"])
              .where((F.col("ordered_ms") > F.col("viewed_ms")) & (F.col("ordered_ms") - F.col("viewed_ms") <= span)))
    buyers = (joined.select("user", "viewed_key", "ordered_key").distinct()
              .groupBy("viewed_key", "ordered_key").agg(F.count("*").alias("buyers")))
    viewers = seen.select("user", "viewed_key").distinct().groupBy("viewed_key").agg(F.count("*").alias("viewers"))
    return buyers.join(viewers, "viewed_key").select(
        "viewed_key", "ordered_key", "buyers", "viewers", (F.col("buyers") / F.col("viewers")).alias("share"))

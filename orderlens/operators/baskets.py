"""Products that are bought by the same customers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.views import global_positions
from orderlens.plans.warehouse import written_once

SCORES_AT_ONCE = 1_000_000  # bounds the memory of a task that scores products


def common_buyers(buyers: DataFrame, block: int = 200) -> DataFrame:
    """``a, b, common_buyers`` for every two items (``a < b``) that share a customer; ``buyers`` has distinct rows.

    A customer who bought more than ``block`` products is split into blocks of products, and every two
    blocks meet as a join key of their own, so no task pairs all of such a customer's products.
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy("customer_id")) / block)
    dealt = buyers.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")))
    first = dealt.select("customer_id", F.col("item").alias("a"), F.col("own").alias("low"),
                         F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    second = dealt.select("customer_id", F.col("item").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("low"),
                          F.col("own").alias("high"))
    met = first.join(second, ["customer_id", "low", "high"]).where("low < high OR a < b")
    return met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("common_buyers"))


def listed_items(products: DataFrame) -> DataFrame:
    """Every listed product name with one number, its smallest product id."""
    return products.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(F.min("product_id").alias("item"))


def bought_together(completed: DataFrame, products: DataFrame, k: int = 10, block: int = 200) -> DataFrame:
    """For every product, the ``k`` products whose buyers overlap most with its own.

    ``overlap`` is the share of customers who bought both among those who bought either. Every product
    name is known by one number while pairs are counted.
    """
    names = listed_items(products)
    bought = completed.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("product").alias("product_name"))
    buyers = bought.distinct().join(names, "product_name").select("customer_id", "item")
    pairs = common_buyers(buyers, block)

    sizes = buyers.groupBy("item").agg(F.count("*").alias("size")).join(names, "item")
    sides = [sizes.select(F.col("item").alias(c), F.col("size").alias(f"{c}_size"), F.col("product_name").alias(f"{c}_name")) for c in "ab"]
    rated = pairs.join(sides[0], "a").join(sides[1], "b").withColumn(
        "overlap", F.col("common_buyers") / (F.col("a_size") + F.col("b_size") - F.col("common_buyers"))
    )
    both_ways = F.explode(F.array(*(
        F.struct(F.col(f"{x}_name").alias("product_name"), F.col(f"{y}_name").alias("companion")) for x, y in ("ab", "ba")
    )))
    rows = rated.select("common_buyers", "overlap", both_ways.alias("pair")).select("pair.*", "common_buyers", "overlap")
    best = Window.partitionBy("product_name").orderBy(F.desc("overlap"), "companion")
    return rows.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "product_name", "position", "companion", "common_buyers", "overlap"
    )


@dataclass
class Companions:
    """The products by falling number of buyers, and the most frequent companions of each.

    ``others`` and ``common`` have a row per product: its companions' places from 0 and the buyers that they share.
    Rows with fewer companions are filled with a place after the last product and no buyers.
    """

    size: np.ndarray
    others: np.ndarray
    common: np.ndarray
    customers: int
    prior: float

    @classmethod
    def of(cls, size: np.ndarray, near: pa.Table, customers: int, prior: float) -> "Companions":
        """From the buyers of each product and ``near``, a table of ``place, other, common_buyers``."""
        place, other, common = (near[c].to_numpy() for c in ("place", "other", "common_buyers"))
        order = np.lexsort((other, place))
        place, other, common = place[order], other[order], common[order]
        at = np.arange(len(place)) - np.searchsorted(place, place)
        shape = len(size), int(at.max(initial=-1)) + 1
        others, shared = np.full(shape, len(size), np.int32), np.zeros(shape, np.int32)
        others[place, at], shared[place, at] = other, common
        return cls(size, others, shared, customers, prior)

    def best(self, owner: np.ndarray, owned: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Customer, position and place of the ``k`` best products that each of ``rows`` customers lacks.

        Customer ``owner[i]`` has the product at place ``owned[i]``.
        """
        width = len(self.size) + 1
        drawn = self.size[owned] + self.prior
        score = np.zeros(rows * width)
        step = max(1, SCORES_AT_ONCE // max(1, self.others.shape[1]))
        for i in range(0, len(owned), step):
            some = slice(i, i + step)
            cells = owner[some, None] * width + self.others[owned[some]]
            score += np.bincount(cells.ravel(), (self.common[owned[some]] / drawn[some, None]).ravel(), len(score))
        score = score.reshape(rows, width)[:, :-1]
        score += np.bincount(owner, self.prior / drawn, rows)[:, None] * (self.size / self.customers)
        score[owner, owned] = -1
        least = np.partition(score, -k, axis=1)[:, -k, None] if k < width - 1 else 0
        row, place = np.nonzero((score >= least) & (score >= 0))
        order = np.lexsort((place, -score[row, place], row))
        row, place = row[order], place[order]
        position = np.arange(len(row)) - np.searchsorted(row, row) + 1
        return row[position <= k], position[position <= k], place[position <= k]


def recommend_products(completed: DataFrame, products: DataFrame, before, k: int = 10, companions: int = 200,
                       prior: float = 5.0) -> DataFrame:
    """For every customer with orders before the day ``before``, the ``k`` likeliest products not bought yet.

    A product's score adds up, over the products that the customer has, the share of their other buyers
    who bought it too. Each share is drawn towards the product's share among all customers, as if
    ``prior`` more buyers behaved like the average. Every product passes on its ``companions`` most
    frequent companions; beyond them only the average counts, so the most bought products that the
    customer lacks fill the list.

    Every task gets the companions of all products, at most ``companions`` for each, and scores its customers a
    few at a time. So what is shuffled and stored are purchases and results, never the scores of all products.
    """
    bought = completed.where(F.col("customer_id").isNotNull() & (F.col("order_date") < before))
    bought = bought.select("customer_id", F.col("product").alias("product_name")).distinct()
    names = written_once(listed_items(products), "listed-products")
    buyers = written_once(bought.join(names, "product_name").select("customer_id", "item"), "buyers")
    customers = buyers.select("customer_id").distinct().count()

    sizes = buyers.groupBy("item").agg(F.count("*").alias("size"))
    sizes = global_positions(sizes, [(F.col("size"), False), (F.col("item"), True)])
    places = sizes.select("item", (F.col("position") - 1).cast("int").alias("place"))
    pairs = common_buyers(buyers)
    both_ways = pairs.select("common_buyers", F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")),
                                                                F.struct(F.col("b").alias("item"), F.col("a").alias("other")))).alias("p"))
    closest = Window.partitionBy("item").orderBy(F.desc("common_buyers"), "other")
    near = both_ways.select("p.*", "common_buyers").withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= companions)
    near = near.join(places, "item").join(places.select(F.col("item").alias("_item"), F.col("place").alias("_other")), F.col("other") == F.col("_item"))
    near = near.select("place", F.col("_other").alias("other"), F.col("common_buyers").cast("int").alias("common_buyers"))
    size = np.sort(sizes.select("size").toArrow()["size"].to_numpy())[::-1]
    shared = completed.sparkSession.sparkContext.broadcast(Companions.of(size, near.toArrow(), customers, prior))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy()
            owned, ends = batch.column(1).flatten().to_numpy(), np.append(0, np.cumsum(lengths))
            work = np.cumsum(len(model.size) + lengths * model.others.shape[1]) // SCORES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(lengths)]
            for start, end in zip(cuts, cuts[1:]):
                owner = np.repeat(np.arange(end - start), lengths[start:end])
                row, position, place = model.best(owner, owned[ends[start] : ends[end]], end - start, k)
                columns = [batch.column(0).take(pa.array(row + start)), pa.array(position, pa.int32()), pa.array(place, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["customer_id", "position", "place"])

    owned = buyers.join(places, "item").groupBy("customer_id").agg(F.sort_array(F.collect_list("place")).alias("owned"))
    top = owned.mapInArrow(run, f"customer_id {buyers.schema['customer_id'].dataType.simpleString()}, position int, place int")
    return top.join(places, "place").join(names, "item").select("customer_id", "position", "product_name")

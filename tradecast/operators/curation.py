"""A clean ledger: repeats, empty sales and typing slips are told apart from good sales, and names have one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import col
from tradecast.operators.series import join_keys
from tradecast.operators.stats import find_repeated_sales
from tradecast.operators.suppliers import supplier_key
from tradecast.session import run_folder, write_snapshot

SLIP_FACTOR = 20
BLOCK_BITS = 16
BROADCAST_REPEATS = 4_000_000
"""Up to this many repeated rows, their ids (some 100 MB) are sent to all tasks; more are met by a shuffle."""


def name_key(name):
    """The name trimmed and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(col(name))), F.lit(""))


def group_medians(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Exact medians of money columns (two decimals) for each group, null being a group of its own.

    Values are counted by blocks of 65,536 cents first, and only the blocks that hold a middle rank are sorted. So no
    task orders more than the blocks or one block's values of a group, whatever the group's share of the rows.
    """
    cents = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), (F.col(c) * 100).cast("long").alias("cents"))
                                for c in columns]))
    values = (rows.select(*keys, cents.alias("v")).where("v.cents is not null")
              .groupBy(*keys, "v.column", "v.cents").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("block", F.shiftright("cents", BLOCK_BITS)))
    groups = [*keys, "column"]
    whole = Window.partitionBy(*groups)
    earlier = (Window.unboundedPreceding, -1)
    first, last = F.floor((F.col("size") - 1) / 2), F.floor(F.col("size") / 2)
    blocks = (values.groupBy(*groups, "block").agg(F.sum("n").alias("held"))
              .withColumns({"size": F.sum("held").over(whole),
                            "below": F.coalesce(F.sum("held").over(whole.orderBy("block").rowsBetween(*earlier)), F.lit(0))})
              .where((F.col("below") <= last) & (first < F.col("below") + F.col("held"))))
    inside = Window.partitionBy(*groups, "block").orderBy("cents").rowsBetween(*earlier)
    ranked = join_keys(values, blocks, (*groups, "block")).withColumn(
        "below", F.col("below") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    at = lambda rank: F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("n")), F.col("cents"))
    middle = ranked.groupBy(*groups).agg(((F.max(at(first)) + F.max(at(last))) / F.lit(200).cast("decimal(3,0)")).alias("median"))
    return middle.groupBy(*keys).agg(*[F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"median_{c}") for c in columns])


def judge_sales(sales: DataFrame, slip_factor: int = SLIP_FACTOR) -> DataFrame:
    """Every sale with the names' keys, the typical quantity and price of its market and product, and a verdict.

    The first that holds: ``repeat`` of a row with a smaller id; ``empty`` without a positive quantity and price;
    ``slip`` if either is over ``slip_factor`` times, or under that part of, its typical value; else ``clean``.
    Repeats and typical values are stored first: both are small beside the ledger, and once their size is known
    they go to its rows, not the rows to them.
    """
    folder = run_folder(sales.sparkSession, "judge_sales")
    groups = ["market_key", "product_key"]
    keyed = sales.withColumns({"market_key": name_key("market_location"), "product_key": name_key("product_type"),
                               "season_key": name_key("season"), "supplier_key": supplier_key("supplier_name")})
    repeats = find_repeated_sales(sales).where("not first").select("id")
    repeats = write_snapshot(repeats, f"{folder}/repeats")
    few = repeats.count() <= BROADCAST_REPEATS
    repeats = repeats.withColumn("repeated", F.lit(True))
    repeats = F.broadcast(repeats) if few else repeats
    first = F.when(F.col("repeated"), "repeat").when(~((F.col("quantity_kg") > 0) & (F.col("price_per_kg") > 0)), "empty")
    marked = keyed.join(repeats, "id", "left").withColumn("verdict", first).drop("repeated")
    typical = group_medians(marked.where("verdict is null"), groups, ["quantity_kg", "price_per_kg"])
    typical = write_snapshot(typical, f"{folder}/typical")

    def off(value: str):
        usual = F.col(f"median_{value}")
        return (F.col(value) > slip_factor * usual) | (slip_factor * F.col(value) < usual)

    verdict = F.coalesce("verdict", F.when(off("quantity_kg") | off("price_per_kg"), "slip").otherwise("clean"))
    return join_keys(marked, typical, groups, "left").withColumns({
        "verdict": verdict, "typical_quantity": F.col("median_quantity_kg").cast("double"),
        "typical_price": F.col("median_price_per_kg").cast("double")}).drop("median_quantity_kg", "median_price_per_kg")

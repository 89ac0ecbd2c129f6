"""Token price, on-chain transfer and quest-claim KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import local_day, utc_day
from kpiforge.operators.calendar import day_calendar, with_categories
from kpiforge.operators.dedup import distinct_by_key
from kpiforge.operators.series import carry_forward
from kpiforge.sources.tables import read_table


# ---------------------------------------------------------------- prices

def price_points(responses: DataFrame) -> DataFrame:
    """One row per [epoch ms, price] point of each landed price response.

    Points keep their 0-based position; a NULL or empty list gives no rows and a
    point without a time is dropped. Points are neither sorted nor deduplicated.
    """
    exploded = responses.select("response_id", "asset", F.posexplode("prices").alias("position", "point"))
    return exploded.select(
        "response_id",
        "asset",
        F.col("position").cast("int").alias("position"),
        F.timestamp_millis(F.get(F.col("point"), 0).cast("bigint")).alias("ts"),
        F.get(F.col("point"), 1).alias("price"),
    ).filter(F.col("ts").isNotNull())


def open_prices(ticks: DataFrame, digits: int = 6) -> DataFrame:
    """First price of each asset and UTC day, by time, then response, then position."""
    priced = ticks.filter(F.col("price").isNotNull()).withColumn("day", utc_day(F.col("ts")))
    first = priced.groupBy("asset", "day").agg(
        F.min_by("price", F.struct("ts", "response_id", "position")).alias("open_price")
    )
    return first.withColumn("open_price", F.bround("open_price", digits))


def price_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed token-price responses expanded to one row per price point."""
    return price_points(read_table(spark, tables_dir, "price_feed"))


def daily_open_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening token price of each UTC day, rounded half-even to 6 places."""
    return open_prices(price_points(read_table(spark, tables_dir, "price_feed")))


# ---------------------------------------------------------------- transfers

FLOW_KINDS = {"minted": "mint", "quest_burned": "quest_burn", "dao_burned": "dao_burn"}


def unique_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers with re-delivered copies (same tx_hash and log_index) counted once."""
    return distinct_by_key(transfers, ["tx_hash", "log_index"]).withColumn("day", utc_day(F.col("block_time")))


def unique_transfer_rows(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    """The on-chain transfers of the given kinds, re-delivered copies counted once, with their UTC day.

    Copies agree in every column, so other kinds are left out before copies are looked for.
    """
    columns = ["tx_hash", "log_index", "block_time", "asset", "kind", "quantity", "amount"]
    return unique_transfers(read_table(spark, tables_dir, "chain_transfers").where(F.col("kind").isin(list(kinds))).select(*columns))


def flows(transfers: DataFrame, assets=presets.AGENT_ASSETS) -> DataFrame:
    """Minted, quest-burned and DAO-burned quantity per asset and day."""
    rows = transfers.filter(F.col("asset").isin(list(assets)) & F.col("kind").isin(list(FLOW_KINDS.values())))
    return rows.groupBy("asset", "day").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == F.lit(kind), F.col("quantity"))), F.lit(0)).cast("bigint").alias(name)
            for name, kind in FLOW_KINDS.items()
        ]
    )


def unit_price() -> Column:
    """Sale amount per unit; NULL without amount or quantity, or with quantity 0."""
    usable = F.col("amount").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    return F.when(usable, F.col("amount") / F.col("quantity"))


def high_prices(
    transfers: DataFrame,
    start: dt.date = presets.YEAR_START,
    end: dt.date = presets.YEAR_END,
    assets=presets.TRADED_ASSETS,
) -> DataFrame:
    """Highest unit sale price for every asset and day of the calendar, NULL without a sale."""
    sales = transfers.filter((F.col("kind") == F.lit("sale")) & F.col("asset").isin(list(assets)))
    highs = sales.groupBy("asset", "day").agg(F.max(unit_price()).alias("high_price"))
    calendar = with_categories(day_calendar(transfers.sparkSession, start, end), "asset", list(assets))
    return calendar.join(highs, ["asset", "day"], "left").select("asset", "day", "high_price")


def published_prices(highs: DataFrame) -> DataFrame:
    """The daily price as published: the day's high, else the latest earlier high of the asset."""
    carried = carry_forward(
        highs.withColumn("published_price", F.col("high_price")), ["asset"], "day", ["published_price"], bridge_gaps=True
    )
    return carried.select("asset", "day", "high_price", "published_price")


def pack_quantities(transfers: DataFrame, kind: str, packs) -> DataFrame:
    """Daily quantity per pack type for transfers of ``kind``; NULL where a pack had none."""
    rows = transfers.filter(F.col("kind") == F.lit(kind))
    return rows.groupBy("day").agg(
        *[F.sum(F.when(F.col("asset") == F.lit(p), F.col("quantity"))).cast("bigint").alias(p) for p in packs]
    )


def asset_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent rarity and day: minted, quest-burned and DAO-burned quantities."""
    return flows(unique_transfer_rows(spark, tables_dir, *FLOW_KINDS.values()))


def asset_daily_high_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest unit sale price per day for the eight tradable assets."""
    return high_prices(unique_transfer_rows(spark, tables_dir, "sale"))


def high_price_carried(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily price per tradable asset, carrying the last sale price over quiet days."""
    return published_prices(high_prices(unique_transfer_rows(spark, tables_dir, "sale")))


def pack_contributions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity of each contribution-reward pack type."""
    return pack_quantities(unique_transfer_rows(spark, tables_dir, "contribution"), "contribution", presets.CONTRIBUTION_PACKS)


def pack_airdrops_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity of each airdropped pack type."""
    return pack_quantities(unique_transfer_rows(spark, tables_dir, "airdrop"), "airdrop", presets.AIRDROP_PACKS)


# ---------------------------------------------------------------- quests

def completions_by_day(claims: DataFrame, tz: str = presets.KOREA_TZ) -> DataFrame:
    """Quest completions per quest kind and local day."""
    return claims.groupBy("quest_kind", local_day(F.col("claimed_at"), tz).alias("day")).agg(
        F.count("*").cast("bigint").alias("completions")
    )


def quest_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quest completions per Korean-time day and quest kind, from raw claims."""
    return completions_by_day(read_table(spark, tables_dir, "quest_claims"))


# ---------------------------------------------------------------- sales at the price of their moment

SLOT_SECONDS = 3600


def value_sales(sales: DataFrame, points: DataFrame) -> DataFrame:
    """``sales`` (with ``block_time``) and the ``price`` of the latest of ``points`` that isn't after each; NULL before the first.

    Time is cut into slots. The last price of every slot is carried on to the next, over a row
    per slot; inside a slot, sales and points are read in order of time.
    """
    slot = lambda ts: F.floor(F.unix_micros(ts) / (SLOT_SECONDS * 1_000_000)).alias("slot")
    order = F.struct("ts", "response_id", "position")
    priced = points.where("price IS NOT NULL").select(slot(F.col("ts")), order.alias("order"), "price")
    sold = sales.select(slot(F.col("block_time")), F.struct(F.col("block_time").alias("ts")).alias("at"), F.struct(*sales.columns).alias("sale"))

    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = priced.groupBy("slot").agg(F.max_by("price", "order").alias("last"))
    carried = last.join(sold.select("slot").distinct(), "slot", "full_outer").select("slot", F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    # Of equal times the points come first, so that a sale at a point's own time has its price.
    both = priced.select("slot", F.col("order.ts").alias("ts"), F.lit(0).alias("kind"), "order", "price").unionByName(
        sold.select("slot", F.col("at.ts").alias("ts"), F.lit(1).alias("kind"), "sale"), allowMissingColumns=True
    )
    so_far = Window.partitionBy("slot").orderBy("ts", "kind", "order").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("kind = 1").join(carried, "slot")
    return found.select("sale.*", F.coalesce("price", "carried").alias("price"))


def asset_sales_value(spark: SparkSession, tables_dir: str, token: str = "gem_token") -> DataFrame:
    """Daily sales per asset, in tokens and in US dollars at the token price of each sale's moment."""
    points = price_points(read_table(spark, tables_dir, "price_feed").where(F.col("asset") == token))
    sales = value_sales(unique_transfer_rows(spark, tables_dir, "sale"), points)
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return sales.groupBy("asset", "day").agg(
        F.count("*").alias("sales"),
        total("quantity", "bigint").alias("quantity"),
        total("amount", "double").alias("amount_token"),
        total(F.col("amount") * F.col("price"), "double").alias("amount_usd"),
        F.count_if(F.col("amount").isNotNull() & F.col("price").isNull()).alias("unpriced_sales"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRICE_TICKS_SQL = """
SELECT response_id, asset, CAST(position AS INTEGER) AS position, epoch_ms(CAST(point[1] AS BIGINT)) AS ts, point[2] AS price
FROM (SELECT response_id, asset, generate_subscripts(prices, 1) - 1 AS position, unnest(prices) AS point FROM price_feed)
WHERE point[1] IS NOT NULL"""

DAILY_OPEN_PRICE_SQL = f"""
SELECT asset, CAST(ts AS DATE) AS day, round_even(arg_min(price, (ts, response_id, position)), 6) AS open_price
FROM ({PRICE_TICKS_SQL}) WHERE price IS NOT NULL GROUP BY 1, 2"""

UNIQUE_TRANSFERS_SQL = """t AS (
  SELECT DISTINCT ON (tx_hash, log_index) tx_hash, log_index, asset, kind, quantity, amount,
         block_time, CAST(block_time AS DATE) AS day
  FROM chain_transfers
)"""

ASSET_DAILY_FLOWS_SQL = f"""WITH {UNIQUE_TRANSFERS_SQL}
SELECT asset, day,
  CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'mint'), 0) AS BIGINT) AS minted,
  CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'quest_burn'), 0) AS BIGINT) AS quest_burned,
  CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'dao_burn'), 0) AS BIGINT) AS dao_burned
FROM t
WHERE asset IN ('agent_common', 'agent_uncommon', 'agent_rare', 'agent_epic', 'agent_legend')
  AND kind IN ('mint', 'quest_burn', 'dao_burn')
GROUP BY 1, 2"""

_TRADED_SQL = ", ".join(f"('{a}')" for a in presets.TRADED_ASSETS)

ASSET_DAILY_HIGH_PRICE_SQL = f"""WITH {UNIQUE_TRANSFERS_SQL},
cal AS (
  SELECT a.asset, CAST(d AS DATE) AS day
  FROM (VALUES {_TRADED_SQL}) a(asset), range(DATE '2023-04-01', DATE '2024-04-01', INTERVAL 1 DAY) r(d)
),
highs AS (
  SELECT asset, day, max(CASE WHEN amount IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0
                               THEN amount / quantity END) AS high_price
  FROM t WHERE kind = 'sale' GROUP BY 1, 2
)
SELECT cal.asset, cal.day, highs.high_price FROM cal LEFT JOIN highs USING (asset, day)"""

HIGH_PRICE_CARRIED_SQL = f"""WITH h AS ({ASSET_DAILY_HIGH_PRICE_SQL})
SELECT asset, day, high_price,
  last_value(high_price IGNORE NULLS) OVER (PARTITION BY asset ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS published_price
FROM h"""


def _pack_sql(kind: str, packs) -> str:
    cols = ", ".join(f"CAST(sum(quantity) FILTER (WHERE asset = '{p}') AS BIGINT) AS {p}" for p in packs)
    return f"WITH {UNIQUE_TRANSFERS_SQL}\nSELECT day, {cols} FROM t WHERE kind = '{kind}' GROUP BY day"


PACK_CONTRIBUTIONS_BY_DAY_SQL = _pack_sql("contribution", presets.CONTRIBUTION_PACKS)
PACK_AIRDROPS_BY_DAY_SQL = _pack_sql("airdrop", presets.AIRDROP_PACKS)

QUEST_COMPLETIONS_SQL = """
SELECT quest_kind, CAST(claimed_at AT TIME ZONE 'Asia/Seoul' AS DATE) AS day, CAST(count(*) AS BIGINT) AS completions
FROM quest_claims GROUP BY 1, 2"""

ASSET_SALES_VALUE_SQL = f"""WITH {UNIQUE_TRANSFERS_SQL},
points AS (
  SELECT ts, arg_max(price, (response_id, position)) AS price FROM ({PRICE_TICKS_SQL}) WHERE asset = 'gem_token' AND price IS NOT NULL GROUP BY ts
),
sales AS (SELECT t.asset, t.day, t.quantity, t.amount, p.price FROM t ASOF LEFT JOIN points p ON t.block_time >= p.ts WHERE kind = 'sale')
SELECT asset, day, count(*) AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, coalesce(sum(amount), 0.0) AS amount_token,
  coalesce(sum(amount * price), 0.0) AS amount_usd, count(*) FILTER (WHERE amount IS NOT NULL AND price IS NULL) AS unpriced_sales
FROM sales GROUP BY 1, 2"""

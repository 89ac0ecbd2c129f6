"""Daily activity and economy KPIs from the event log.

All jobs read the staged log (latest versions with parsed time and UTC day). Each
metric is a specification -- selector, optional condition, value and aggregate --
and any number of specifications are computed together by one grouped aggregate
over one scan:

1. rows are filtered to the union of the selectors' routes and collections;
2. every JSON leaf the metrics need is projected once per row as a named column
   (the payload is parsed once per leaf, not once per metric);
3. every metric is a conditional aggregate over those columns.

The partial/final split of that aggregate means the shuffle carries one row per
day and task, not one per event.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.json import json_integer, json_integer_list
from kpiforge.functions.labels import count_in_band, in_band, label_of
from kpiforge.operators.calendar import day_calendar, zero_fill
from kpiforge.operators.merge import report_update
from kpiforge.operators.periods import month_to_date_bounds
from kpiforge.sources.event_log import staged_log
from kpiforge.sources.tables import read_table

Selector = tuple[str, tuple[str, ...]]


def matches(selector: Selector) -> Column:
    """Exact match of an event kind: route and one of its collections."""
    reason, collections = selector
    return (F.col("reason") == F.lit(reason)) & F.col("collectionName").isin(list(collections))


def _payload(path: str) -> Callable[[], Column]:
    return lambda: json_integer(F.col("contents"), path)


# Payload leaves used by the metrics: the event kinds whose payload carries each one,
# and how to read it. A leaf is parsed once per row, and only for rows of its kinds.
LEAVES: dict[str, tuple[tuple[Selector, ...], Callable[[], Column]]] = {
    "reward_quantity_leaf": ((presets.ARENA_REWARD, presets.SHOP_BUY, presets.BREEDING), _payload("$.reward.quantity")),
    "reward_item_leaf": ((presets.ARENA_REWARD, presets.SHOP_BUY, presets.BREEDING), _payload("$.reward.dataId")),
    "before_leaf": ((presets.TICKET_CHARGE,), _payload("$.beforeValue")),
    "after_leaf": ((presets.TICKET_CHARGE,), _payload("$.afterValue")),
    "item_id_leaf": ((presets.TICKET_CHARGE,), _payload("$.id")),
    "first_pack_leaf": ((presets.PACK_REVEAL,), _payload("$.usedGoods[0].id")),
    "used_actor_leaf": ((presets.GRADE_UP_MATERIAL, presets.LEVEL_UP_MATERIAL), _payload("$.usedCharacter.actorId")),
    "created_actors_leaf": (
        (presets.PACK_REVEAL,),
        lambda: json_integer_list(F.col("contents"), "$.createCharacter", "actorId"),
    ),
}


def leaf_column(name: str) -> Column:
    """The named payload leaf, read only on rows of the event kinds that carry it."""
    kinds, read = LEAVES[name]
    return F.when(reduce(lambda a, b: a | b, [matches(k) for k in kinds]), read()).alias(name)


def with_leaves(rows: DataFrame, leaves: Iterable[str]) -> DataFrame:
    """Rows narrowed to the selector columns plus the named payload leaves.

    A leaf is NULL on rows of other event kinds, whose payloads are not parsed for it.
    """
    wanted = list(dict.fromkeys(leaves))
    return rows.select("day", "nid", "reason", "collectionName", *[leaf_column(n) for n in wanted])


@dataclass(frozen=True)
class EventMetric:
    """One daily metric over the staged log.

    ``kind`` is 'rows' (count matching rows), 'distinct' (count distinct non-NULL
    ``value``) or 'sum' (sum of ``value``; NULL when every value is NULL).
    ``value`` and ``condition`` may use the payload leaves named in ``leaves``.
    """

    name: str
    selector: Selector
    kind: str
    value: Callable[[], Column] | None = None
    condition: Callable[[], Column] | None = None
    leaves: tuple[str, ...] = ()

    def routes(self) -> Column:
        return matches(self.selector)

    def selects(self) -> Column:
        base = matches(self.selector)
        return base & self.condition() if self.condition is not None else base

    def aggregate(self) -> Column:
        cond = self.selects()
        if self.kind == "rows":
            agg = F.count_if(cond)
        elif self.kind == "distinct":
            agg = F.count_distinct(F.when(cond, self.value()))
        elif self.kind == "sum":
            agg = F.sum(F.when(cond, self.value()))
        else:
            raise ValueError(f"unknown metric kind {self.kind}")
        return agg.cast("bigint").alias(self.name)


def _leaf(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


NEW_USERS = EventMetric("new_users", presets.NEW_USER, "rows")
ACTIVE_USERS = EventMetric("active_users", presets.LOGIN, "distinct", value=lambda: F.col("nid"))
ARENA_FINISHES = EventMetric("arena_finishes", presets.ARENA_FINISH, "rows")
REWARD_QUANTITY = EventMetric(
    "reward_quantity", presets.ARENA_REWARD, "sum", value=_leaf("reward_quantity_leaf"), leaves=("reward_quantity_leaf",)
)
TICKET_CONSUMPTION = EventMetric(
    "ticket_consumption",
    presets.TICKET_CHARGE,
    "sum",
    value=lambda: F.col("before_leaf") - F.col("after_leaf"),
    condition=lambda: F.col("item_id_leaf") == F.lit(presets.TICKET_ITEM),
    leaves=("before_leaf", "after_leaf", "item_id_leaf"),
)
GRADE_UPS = EventMetric("grade_ups", presets.GRADE_UP, "rows")

DAILY_ACTIVITY = (NEW_USERS, ACTIVE_USERS, ARENA_FINISHES, REWARD_QUANTITY, TICKET_CONSUMPTION, GRADE_UPS)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def select_rows(staged: DataFrame, routes: Sequence[Column], leaves: Iterable[str]) -> DataFrame:
    """Staged rows of the given routes, with the payload leaves projected once."""
    return with_leaves(staged.filter(_any(routes)), leaves)


def daily_metrics(staged: DataFrame, metrics: Sequence[EventMetric]) -> DataFrame:
    """One row per day with any row selected by ``metrics``; one column per metric."""
    rows = select_rows(staged, [m.routes() for m in metrics], [leaf for m in metrics for leaf in m.leaves])
    selected = rows.filter(_any([m.selects() for m in metrics]))
    return selected.groupBy("day").agg(*[m.aggregate() for m in metrics])


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged event log built from the raw event log of a tables folder."""
    return staged_log(read_table(spark, tables_dir, "game_events"))


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-creation events per UTC day (rows, not distinct users)."""
    return daily_metrics(staged_events(spark, tables_dir), [NEW_USERS])


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a login event per UTC day."""
    return daily_metrics(staged_events(spark, tables_dir), [ACTIVE_USERS])


def daily_arena_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished arena matches per UTC day."""
    return daily_metrics(staged_events(spark, tables_dir), [ARENA_FINISHES])


def daily_reward_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arena reward quantity paid out per UTC day, over every reward item."""
    return daily_metrics(staged_events(spark, tables_dir), [REWARD_QUANTITY])


def daily_ticket_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arena tickets consumed per UTC day: balance before minus after, charges negative."""
    return daily_metrics(staged_events(spark, tables_dir), [TICKET_CONSUMPTION])


def daily_grade_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character grade-ups per UTC day."""
    return daily_metrics(staged_events(spark, tables_dir), [GRADE_UPS])


def approx_active_users(staged: DataFrame, relative_error: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Daily distinct logins estimated with a HyperLogLog++ sketch.

    Sketches merge map-side, so the shuffle carries one sketch per day and task.
    Days whose estimate is below ``exact_below`` are recounted exactly over just
    their rows (a broadcast semi-join by day: the day list is bounded by the
    calendar), so small days, where a sketch's error is most visible, are exact.
    """
    logins = staged.filter(ACTIVE_USERS.selects()).select("day", "nid")
    estimate = logins.groupBy("day").agg(F.approx_count_distinct("nid", relative_error).alias("estimate"))
    small_days = estimate.filter(F.col("estimate") < F.lit(exact_below)).select("day")
    exact = (
        logins.join(F.broadcast(small_days), "day", "left_semi")
        .groupBy("day")
        .agg(F.count_distinct("nid").alias("exact"))
    )
    return estimate.join(exact, "day", "left").select(
        "day", F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("active_users")
    )


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users within about 1% (exact on small days), for very large logs."""
    return approx_active_users(staged_events(spark, tables_dir))


# ---------------------------------------------------------------- items and bands

BAND_NAMES = tuple(name for name, _, _ in presets.RARITY_BANDS)
ITEM_LABELS = tuple(label for _, label in presets.SHOP_ITEMS)

SHOP_LEAVES = ("reward_item_leaf", "reward_quantity_leaf")
REVEAL_LEAVES = ("first_pack_leaf", "created_actors_leaf")
BREEDING_LEAVES = ("reward_item_leaf", "reward_quantity_leaf")
MATERIAL_LEAVES = ("used_actor_leaf",)


def _shop_item() -> Column:
    return label_of(F.col("reward_item_leaf"), presets.SHOP_ITEMS, presets.OTHER_ITEM)


def _is_reveal() -> Column:
    """A reveal of a counted pack: only the first used good is tested."""
    low, high = presets.REVEAL_PACKS
    return matches(presets.PACK_REVEAL) & F.col("first_pack_leaf").between(F.lit(low), F.lit(high))


def item_sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop item: the day-sorted series of daily quantities sold, and the total.

    Days are summed first, so each item's series holds one element per sale day.
    """
    rows = select_rows(staged_events(spark, tables_dir), [matches(presets.SHOP_BUY)], SHOP_LEAVES)
    sales = rows.select("day", _shop_item().alias("item"), F.col("reward_quantity_leaf").alias("quantity"))
    daily = sales.groupBy("item", "day").agg(F.sum("quantity").alias("quantity"))
    return daily.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("day", "quantity"))).alias("series"),
        F.sum("quantity").alias("total"),
    )


def _item_columns(selected: Column) -> list[Column]:
    item, qty = _shop_item(), F.col("reward_quantity_leaf")
    return [
        F.coalesce(F.sum(F.when(selected & (item == F.lit(label)), qty)), F.lit(0)).cast("bigint").alias(label)
        for label in ITEM_LABELS
    ]


def _reveal_columns(selected: Column, prefix: str = "") -> list[Column]:
    actors = F.col("created_actors_leaf")
    return [
        F.coalesce(F.sum(F.when(selected, count_in_band(actors, low, high))), F.lit(0))
        .cast("bigint")
        .alias(prefix + name)
        for name, low, high in presets.RARITY_BANDS
    ]


def _breeding_columns(selected: Column, prefix: str = "") -> list[Column]:
    item, qty = F.col("reward_item_leaf"), F.col("reward_quantity_leaf")
    return [
        F.coalesce(F.sum(F.when(selected & in_band(item, low, high), qty)), F.lit(0)).cast("bigint").alias(prefix + name)
        for name, low, high in presets.RARITY_BANDS
    ]


def _material_columns(selected: Column, prefix: str = "") -> list[Column]:
    actor = F.col("used_actor_leaf")
    return [
        F.count_if(selected & F.coalesce(in_band(actor, low, high), F.lit(False))).cast("bigint").alias(prefix + name)
        for name, low, high in presets.RARITY_BANDS
    ]


def item_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily season-shop quantity per known item, 0 for items that sold nothing."""
    rows = select_rows(staged_events(spark, tables_dir), [matches(presets.SHOP_BUY)], SHOP_LEAVES)
    return rows.groupBy("day").agg(*_item_columns(F.lit(True)))


def pack_reveals_by_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters created by revealing hero packs, per UTC day and rarity band."""
    rows = select_rows(staged_events(spark, tables_dir), [matches(presets.PACK_REVEAL)], REVEAL_LEAVES)
    reveals = rows.filter(_is_reveal() & (F.size(F.coalesce("created_actors_leaf", F.array())) > 0))
    return reveals.groupBy("day").agg(*_reveal_columns(F.lit(True)))


def breeding_by_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity of characters obtained by breeding, per UTC day and band of the reward id."""
    rows = select_rows(staged_events(spark, tables_dir), [matches(presets.BREEDING)], BREEDING_LEAVES)
    return rows.groupBy("day").agg(*_breeding_columns(F.lit(True)))


def grade_up_consumption_by_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters consumed as grade-up material, per UTC day and rarity band."""
    rows = select_rows(staged_events(spark, tables_dir), [matches(presets.GRADE_UP_MATERIAL)], MATERIAL_LEAVES)
    return rows.groupBy("day").agg(*_material_columns(F.lit(True)))


def level_up_consumption_by_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters consumed as level-up material, per UTC day and rarity band."""
    rows = select_rows(staged_events(spark, tables_dir), [matches(presets.LEVEL_UP_MATERIAL)], MATERIAL_LEAVES)
    return rows.groupBy("day").agg(*_material_columns(F.lit(True)))


# ---------------------------------------------------------------- window reports

ACTIVITY_COLUMNS = tuple(m.name for m in DAILY_ACTIVITY)

ITEM_RARITY_COLUMNS = (
    ITEM_LABELS
    + tuple(f"reveal_{b}" for b in BAND_NAMES)
    + tuple(f"breeding_{b}" for b in BAND_NAMES)
    + tuple(f"gradeup_used_{b}" for b in BAND_NAMES)
    + tuple(f"levelup_used_{b}" for b in BAND_NAMES)
)

_ITEM_RARITY_ROUTES = (
    presets.SHOP_BUY,
    presets.PACK_REVEAL,
    presets.BREEDING,
    presets.GRADE_UP_MATERIAL,
    presets.LEVEL_UP_MATERIAL,
)


def _item_rarity_aggregates() -> list[Column]:
    return [
        *_item_columns(matches(presets.SHOP_BUY)),
        *_reveal_columns(_is_reveal(), "reveal_"),
        *_breeding_columns(matches(presets.BREEDING), "breeding_"),
        *_material_columns(matches(presets.GRADE_UP_MATERIAL), "gradeup_used_"),
        *_material_columns(matches(presets.LEVEL_UP_MATERIAL), "levelup_used_"),
    ]


def _window(staged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return staged.filter(F.col("day").between(F.lit(start), F.lit(end)))


def activity_report(staged: DataFrame, as_of: dt.date, report: DataFrame | None = None) -> DataFrame:
    """The six activity metrics for each day of the month-to-date window of ``as_of``.

    The staged log is filtered to the window before anything else (with a
    day-partitioned staged table this prunes partitions), all six metrics come
    from one aggregate, and every window day gets a row with 0 for absent metrics.
    If an existing ``report`` is given, its rows for these days are updated and its
    other columns are left alone.
    """
    start, end = month_to_date_bounds(as_of)
    metrics = daily_metrics(_window(staged, start, end), DAILY_ACTIVITY)
    filled = zero_fill(metrics, day_calendar(staged.sparkSession, start, end), ["day"], ACTIVITY_COLUMNS)
    if report is None:
        return filled
    return report_update(report, filled, ["day"], ACTIVITY_COLUMNS)


def daily_event_metrics_report(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """The daily activity job: six metrics for each day from the end of last month to ``as_of``."""
    return activity_report(staged_events(spark, tables_dir), as_of)


def item_rarity_report(staged: DataFrame, as_of: dt.date, report: DataFrame | None = None) -> DataFrame:
    """Shop sales per item and four banded character metrics for each window day.

    One scan and one aggregate: reveal rows contribute per-row band counts of their
    created characters (no explode), the other kinds contribute conditional sums
    and counts.
    """
    start, end = month_to_date_bounds(as_of)
    routes = [matches(r) for r in _ITEM_RARITY_ROUTES]
    leaves = SHOP_LEAVES + REVEAL_LEAVES + BREEDING_LEAVES + MATERIAL_LEAVES
    rows = select_rows(_window(staged, start, end), routes, leaves)
    metrics = rows.groupBy("day").agg(*_item_rarity_aggregates())
    filled = zero_fill(metrics, day_calendar(staged.sparkSession, start, end), ["day"], ITEM_RARITY_COLUMNS)
    if report is None:
        return filled
    return report_update(report, filled, ["day"], ITEM_RARITY_COLUMNS)


def event_item_rarity_report(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """The item and rarity job for the month-to-date window of ``as_of``."""
    return item_rarity_report(staged_events(spark, tables_dir), as_of)


def all_event_kpis(staged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """All activity, item and rarity metrics for each day from ``start`` to ``end``, in one aggregate."""
    routes = [m.routes() for m in DAILY_ACTIVITY] + [matches(r) for r in _ITEM_RARITY_ROUTES]
    leaves = [leaf for m in DAILY_ACTIVITY for leaf in m.leaves]
    leaves += list(SHOP_LEAVES + REVEAL_LEAVES + BREEDING_LEAVES + MATERIAL_LEAVES)
    rows = select_rows(_window(staged, start, end), routes, leaves)
    metrics = rows.groupBy("day").agg(*[m.aggregate() for m in DAILY_ACTIVITY], *_item_rarity_aggregates())
    columns = ACTIVITY_COLUMNS + ITEM_RARITY_COLUMNS
    return zero_fill(metrics, day_calendar(staged.sparkSession, start, end), ["day"], columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(time, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC [0-9]{4}') "
    "THEN try_strptime(substr(time, 5), '%b %d %H:%M:%S UTC %Y') END"
)

STAGED_LOG_SQL = f"""
latest AS (
  SELECT *, max(timestamp) OVER (PARTITION BY _id) AS latest_version FROM game_events
),
parsed AS (
  SELECT _id, timestamp, time, reason, collectionName, nid, contents, {EVENT_TIME_SQL} AS ts
  FROM latest
  WHERE timestamp IS NULL OR _id IS NULL OR latest_version IS NULL OR timestamp = latest_version
),
staged AS (
  SELECT *, CAST(ts AS DATE) AS day FROM parsed WHERE ts IS NOT NULL
)"""


def sql_json_integer(path: str, payload: str = "contents") -> str:
    """DuckDB expression for an integer JSON leaf, NULL for anything else."""
    leaf = f"json_extract_string({payload}, '{path}')"
    return f"(CASE WHEN regexp_full_match({leaf}, '-?[0-9]+') THEN TRY_CAST({leaf} AS BIGINT) END)"


def _sql_count(selector: Selector, name: str, extra: str = "") -> str:
    reason, collections = selector
    cols = ", ".join(f"'{c}'" for c in collections)
    return (
        f"WITH {STAGED_LOG_SQL}\nSELECT day, CAST(count(*) AS BIGINT) AS {name} FROM staged "
        f"WHERE reason = '{reason}' AND collectionName IN ({cols}) {extra} GROUP BY day"
    )


DAILY_NEW_USERS_SQL = _sql_count(presets.NEW_USER, "new_users")
DAILY_ARENA_FINISHES_SQL = _sql_count(presets.ARENA_FINISH, "arena_finishes")
DAILY_GRADE_UPS_SQL = _sql_count(presets.GRADE_UP, "grade_ups")

DAILY_ACTIVE_USERS_SQL = f"""WITH {STAGED_LOG_SQL}
SELECT day, CAST(count(DISTINCT nid) AS BIGINT) AS active_users FROM staged
WHERE reason = '/login' AND collectionName = 'login' GROUP BY day"""

DAILY_REWARD_QUANTITY_SQL = f"""WITH {STAGED_LOG_SQL}
SELECT day, CAST(sum({sql_json_integer('$.reward.quantity')}) AS BIGINT) AS reward_quantity FROM staged
WHERE reason = '/arena/finish' AND collectionName = 'payment_material' GROUP BY day"""

DAILY_TICKET_CONSUMPTION_SQL = f"""WITH {STAGED_LOG_SQL}
SELECT day, CAST(sum({sql_json_integer('$.beforeValue')} - {sql_json_integer('$.afterValue')}) AS BIGINT) AS ticket_consumption
FROM staged
WHERE reason = '/user/arenaTicket/charge' AND collectionName = 'consume_material'
  AND {sql_json_integer('$.id')} = 403000
GROUP BY day"""

_ITEM_CASE_SQL = (
    "CASE "
    + " ".join(f"WHEN item_id = {code} THEN '{label}'" for code, label in presets.SHOP_ITEMS)
    + " ELSE 'other' END"
)

_SHOP_ROWS_SQL = f"""shop AS (
  SELECT day, {_ITEM_CASE_SQL} AS item, quantity FROM (
    SELECT day, {sql_json_integer('$.reward.dataId')} AS item_id, {sql_json_integer('$.reward.quantity')} AS quantity
    FROM staged
    WHERE reason = '/arena/season-shop/buy' AND collectionName IN ('payment_material', 'payment_hero_gacha')
  )
)"""

ITEM_SALES_SERIES_SQL = f"""WITH {STAGED_LOG_SQL},
{_SHOP_ROWS_SQL},
daily AS (SELECT item, day, CAST(sum(quantity) AS BIGINT) AS quantity FROM shop GROUP BY item, day)
SELECT item, list({{'day': day, 'quantity': quantity}} ORDER BY day) AS series, CAST(sum(quantity) AS BIGINT) AS total
FROM daily GROUP BY item"""

ITEM_SALES_BY_DAY_SQL = (
    f"WITH {STAGED_LOG_SQL},\n{_SHOP_ROWS_SQL}\nSELECT day, "
    + ", ".join(
        f"CAST(coalesce(sum(CASE WHEN item = '{label}' THEN quantity END), 0) AS BIGINT) AS {label}"
        for label in ITEM_LABELS
    )
    + " FROM shop GROUP BY day"
)


def _sql_band_counts(value: str, mode: str) -> str:
    parts = []
    for name, low, high in presets.RARITY_BANDS:
        if mode == "count":
            parts.append(f"CAST(count(*) FILTER (WHERE {value} BETWEEN {low} AND {high}) AS BIGINT) AS {name}")
        else:
            parts.append(
                f"CAST(coalesce(sum(CASE WHEN {value} BETWEEN {low} AND {high} THEN quantity END), 0) AS BIGINT) AS {name}"
            )
    return ", ".join(parts)


PACK_REVEALS_BY_RARITY_SQL = f"""WITH {STAGED_LOG_SQL},
reveals AS (
  SELECT day, contents FROM staged
  WHERE reason = '/inventory/pack/reveal' AND collectionName = 'reveal_hero_gacha_pack'
    AND {sql_json_integer('$.usedGoods[0].id')} BETWEEN 3400004 AND 3400008
),
actors AS (
  SELECT day, {sql_json_integer('$.actorId', 'element')} AS actor
  FROM (
    SELECT day, unnest(CASE WHEN json_type(json_extract(contents, '$.createCharacter')) = 'ARRAY'
                            THEN json_extract(contents, '$.createCharacter[*]') END) AS element
    FROM reveals
  )
)
SELECT day, {_sql_band_counts('actor', 'count')} FROM actors GROUP BY day"""

BREEDING_BY_RARITY_SQL = f"""WITH {STAGED_LOG_SQL},
rows AS (
  SELECT day, {sql_json_integer('$.reward.dataId')} AS item_id, {sql_json_integer('$.reward.quantity')} AS quantity
  FROM staged WHERE reason = '/character/breeding' AND collectionName = 'payment_character'
)
SELECT day, {_sql_band_counts('item_id', 'sum')} FROM rows GROUP BY day"""


def _sql_material(selector: Selector) -> str:
    reason, collections = selector
    return f"""WITH {STAGED_LOG_SQL},
rows AS (
  SELECT day, {sql_json_integer('$.usedCharacter.actorId')} AS actor FROM staged
  WHERE reason = '{reason}' AND collectionName = '{collections[0]}'
)
SELECT day, {_sql_band_counts('actor', 'count')} FROM rows GROUP BY day"""


GRADE_UP_CONSUMPTION_BY_RARITY_SQL = _sql_material(presets.GRADE_UP_MATERIAL)
LEVEL_UP_CONSUMPTION_BY_RARITY_SQL = _sql_material(presets.LEVEL_UP_MATERIAL)

DAILY_EVENT_METRICS_REPORT_SQL = f"""WITH {STAGED_LOG_SQL},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-29', DATE '2024-03-16', INTERVAL 1 DAY) t(d)),
m AS (
  SELECT day,
    count(*) FILTER (WHERE reason = '/user/create' AND collectionName = 'create_user_detail') AS new_users,
    count(DISTINCT nid) FILTER (WHERE reason = '/login' AND collectionName = 'login') AS active_users,
    count(*) FILTER (WHERE reason = '/arena/finish' AND collectionName = 'finish_arena') AS arena_finishes,
    sum({sql_json_integer('$.reward.quantity')}) FILTER (WHERE reason = '/arena/finish' AND collectionName = 'payment_material') AS reward_quantity,
    sum({sql_json_integer('$.beforeValue')} - {sql_json_integer('$.afterValue')})
      FILTER (WHERE reason = '/user/arenaTicket/charge' AND collectionName = 'consume_material'
              AND {sql_json_integer('$.id')} = 403000) AS ticket_consumption,
    count(*) FILTER (WHERE reason = '/character/gradeup' AND collectionName = 'grade_up_character') AS grade_ups
  FROM staged WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-03-15' GROUP BY day
)
SELECT cal.day,
  CAST(coalesce(new_users, 0) AS BIGINT) AS new_users, CAST(coalesce(active_users, 0) AS BIGINT) AS active_users,
  CAST(coalesce(arena_finishes, 0) AS BIGINT) AS arena_finishes, CAST(coalesce(reward_quantity, 0) AS BIGINT) AS reward_quantity,
  CAST(coalesce(ticket_consumption, 0) AS BIGINT) AS ticket_consumption, CAST(coalesce(grade_ups, 0) AS BIGINT) AS grade_ups
FROM cal LEFT JOIN m USING (day)"""


def _windowed(sql: str, columns: Sequence[str], prefix: str = "") -> str:
    picked = ", ".join(f"{c} AS {prefix}{c}" for c in columns)
    return f"(SELECT day, {picked} FROM ({sql}) WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-03-15')"


EVENT_ITEM_RARITY_REPORT_SQL = (
    "SELECT cal.day, "
    + ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ITEM_RARITY_COLUMNS)
    + "\nFROM (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-29', DATE '2024-03-16', INTERVAL 1 DAY) t(d)) cal"
    + f"\nLEFT JOIN {_windowed(ITEM_SALES_BY_DAY_SQL, ITEM_LABELS)} i USING (day)"
    + f"\nLEFT JOIN {_windowed(PACK_REVEALS_BY_RARITY_SQL, BAND_NAMES, 'reveal_')} r USING (day)"
    + f"\nLEFT JOIN {_windowed(BREEDING_BY_RARITY_SQL, BAND_NAMES, 'breeding_')} b USING (day)"
    + f"\nLEFT JOIN {_windowed(GRADE_UP_CONSUMPTION_BY_RARITY_SQL, BAND_NAMES, 'gradeup_used_')} g USING (day)"
    + f"\nLEFT JOIN {_windowed(LEVEL_UP_CONSUMPTION_BY_RARITY_SQL, BAND_NAMES, 'levelup_used_')} l USING (day)"
)

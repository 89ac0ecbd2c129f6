"""How users stay with the game, and how far published figures are off.

Active users in sliding windows, the onboarding funnel of new accounts, and the drift of the
published daily metrics after late loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import utc_day
from kpiforge.plans import events
from kpiforge.session import new_work_dir
from kpiforge.sources.event_log import EVENT_LOG_COLUMNS, with_event_time
from kpiforge.sources.tables import read_table

WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

#: The stages of the funnel in order.
FUNNEL = {"logged_in": presets.LOGIN, "played_arena": presets.ARENA_FINISH, "bought_item": presets.SHOP_BUY}

#: Hour of the next UTC day at which the daily metrics are published.
PUBLISHING_HOUR = 1


# ---------------------------------------------------------------- active users in sliding windows


def users_in_windows(logins: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Distinct users with a login in the last days, for each day of ``logins`` (day, nid).

    A login makes its user count from its day on, and no longer once the window's length has
    passed; of logins that follow each other within it, only the first adds and the last takes
    back. A running sum over the days then gives each count, and no login is copied.
    """
    days = logins.distinct()
    user = Window.partitionBy("nid").orderBy("day")
    gaps = days.where("nid IS NOT NULL").select(
        "day", F.date_diff("day", F.lag("day").over(user)).alias("since"), F.date_diff(F.lead("day").over(user), "day").alias("until")
    )
    steps = []
    for name, length in windows.items():
        lone = lambda gap: F.col(gap).isNull() | (F.col(gap) >= length)
        steps.append(F.struct("day", F.lit(name).alias("window"), lone("since").cast("bigint").alias("change")))
        steps.append(F.struct(F.date_add("day", length).alias("day"), F.lit(name).alias("window"), (-lone("until").cast("bigint")).alias("change")))
    changes = gaps.select(F.inline(F.array(*steps))).where("change != 0")
    by_day = changes.groupBy("day").agg(*[F.sum(F.when(F.col("window") == name, F.col("change"))).alias(name) for name in windows])
    with_login = days.select("day").distinct().withColumn("login", F.lit(True))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # over a row per day
    totals = by_day.join(with_login, "day", "full_outer").select(
        "day", "login", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in windows]
    )
    return totals.where("login").drop("login")


def active_user_stickiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, and the share of the month's users that came on the day."""
    logins = events.staged_events(spark, tables_dir).where(events.ACTIVE_USERS.selects()).select("day", "nid")
    ratio = F.try_divide(F.col("daily_users").cast("double"), F.col("monthly_users"))
    return users_in_windows(logins, WINDOWS).withColumn("stickiness", ratio)


# ---------------------------------------------------------------- onboarding funnel


def follow_accounts(accounts: DataFrame, steps: DataFrame, stages: Sequence[str]) -> DataFrame:
    """When each account (nid, created_at) reached each stage, NULL if never.

    ``steps`` (nid, ts, stage) are events. A stage is reached at the earliest of its events
    that isn't before the stage before. Each stage is one join and one minimum, so the events
    of a busy user are never gathered. Accounts are counted in ``accounts`` if they repeat.
    """
    account = ["nid", "created_at"]
    found = accounts.groupBy(*account).agg(F.count("*").alias("accounts"))
    reached = found.select(*account, F.col("created_at").alias("since"))
    for stage in stages:
        events_of_stage = steps.where(F.col("stage") == stage).select("nid", "ts")
        reached = (
            events_of_stage.join(reached, "nid").where("ts >= since").groupBy(*account).agg(F.min("ts").alias("since"))
        )
        found = found.join(reached.withColumnRenamed("since", stage), account, "left")
    return found


def onboarding_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sign-up day, the accounts created and those that logged in, then finished a match, then bought an item."""
    stage = F.coalesce(*[F.when(events.matches(selector), F.lit(name)) for name, selector in FUNNEL.items()])
    path = new_work_dir(spark, "funnel")
    staged = events.staged_events(spark, tables_dir).select("nid", "ts", stage.alias("stage"))
    staged.where("stage IS NOT NULL AND nid IS NOT NULL").write.parquet(path)
    accounts = read_table(spark, tables_dir, "game_users").select("nid", "created_at")
    found = follow_accounts(accounts, spark.read.parquet(path), list(FUNNEL))
    reached = [F.coalesce(F.sum(F.when(F.col(name).isNotNull(), F.col("accounts"))), F.lit(0)).alias(name) for name in FUNNEL]
    return found.groupBy(utc_day(F.col("created_at")).alias("day")).agg(F.sum("accounts").alias("signups"), *reached)


# ---------------------------------------------------------------- drift of published metrics


def with_next_version(log: DataFrame) -> DataFrame:
    """The event log with ``replaced_at``, the load of the next newer version of each row's document.

    Rows with a NULL stamp are never replaced and replace none.
    """
    version = Window.partitionBy("_id").orderBy("timestamp")
    loads = log.where("_id IS NOT NULL AND timestamp IS NOT NULL").select("_id", "timestamp").distinct()
    following = loads.withColumn("replaced_at", F.lead("timestamp").over(version)).where("replaced_at IS NOT NULL")
    return log.join(following, ["_id", "timestamp"], "left")


def drift(log: DataFrame, publishing_hour: int = PUBLISHING_HOUR) -> DataFrame:
    """Per day and metric, the value ``published`` the next day, the present one and what was ``missed``.

    A day's published value counts the versions that were the newest when it was published.
    """
    rows = with_event_time(with_next_version(log.select(*EVENT_LOG_COLUMNS))).where("ts IS NOT NULL")
    published_at = F.timestamp_seconds(((F.unix_date("day") + 1) * 24 + publishing_hour).cast("bigint") * 3600)
    in_time = F.coalesce(F.col("timestamp") <= published_at, F.lit(True)) & F.coalesce(F.col("replaced_at") > published_at, F.lit(True))

    def values(rows: DataFrame, name: str) -> DataFrame:
        metrics = events.daily_metrics(rows, events.DAILY_ACTIVITY)
        return metrics.select("day", F.struct(*events.ACTIVITY_COLUMNS).alias(name))

    both = values(rows.where(in_time), "published").join(values(rows.where("replaced_at IS NULL"), "restated"), "day", "full_outer")
    value = lambda side, metric: F.coalesce(F.col(f"{side}.{metric}"), F.lit(0)).alias(side)
    cells = [F.struct(F.lit(m).alias("metric"), value("published", m), value("restated", m)) for m in events.ACTIVITY_COLUMNS]
    return both.select("day", F.inline(F.array(*cells))).withColumn("missed", F.col("restated") - F.col("published"))


def published_metric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six daily metrics as published at 01:00 UTC of the next day, beside their values after all loads."""
    return drift(read_table(spark, tables_dir, "game_events"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTIVE_USER_STICKINESS_SQL = f"""WITH {events.STAGED_LOG_SQL},
logins AS (SELECT DISTINCT day, nid FROM staged WHERE reason = '/login' AND collectionName = 'login'),
days AS (SELECT DISTINCT day FROM logins),
counts AS (
  SELECT d.day,
    count(DISTINCT l.nid) FILTER (WHERE l.day = d.day) AS daily_users,
    count(DISTINCT l.nid) FILTER (WHERE l.day > d.day - 7) AS weekly_users,
    count(DISTINCT l.nid) AS monthly_users
  FROM days d JOIN logins l ON l.day <= d.day AND l.day > d.day - 30 GROUP BY 1
)
SELECT *, CASE WHEN monthly_users > 0 THEN daily_users / monthly_users END AS stickiness FROM counts"""

ONBOARDING_FUNNEL_SQL = f"""WITH {events.STAGED_LOG_SQL},
accounts AS (SELECT row_number() OVER () AS account, nid, created_at, epoch_us(created_at) AS us FROM game_users),
steps AS (SELECT nid, epoch_us(ts) AS us, reason, collectionName AS kind FROM staged),
s1 AS (SELECT account, any_value(a.nid) AS nid, min(e.us) AS us FROM accounts a JOIN steps e ON e.nid = a.nid AND e.us >= a.us
       WHERE reason = '/login' AND kind = 'login' GROUP BY 1),
s2 AS (SELECT account, any_value(a.nid) AS nid, min(e.us) AS us FROM s1 a JOIN steps e ON e.nid = a.nid AND e.us >= a.us
       WHERE reason = '/arena/finish' AND kind = 'finish_arena' GROUP BY 1),
s3 AS (SELECT account, min(e.us) AS us FROM s2 a JOIN steps e ON e.nid = a.nid AND e.us >= a.us
       WHERE reason = '/arena/season-shop/buy' AND kind IN ('payment_material', 'payment_hero_gacha') GROUP BY 1)
SELECT CAST(created_at AS DATE) AS day, count(*) AS signups, count(s1.us) AS logged_in, count(s2.us) AS played_arena, count(s3.us) AS bought_item
FROM accounts LEFT JOIN s1 USING (account) LEFT JOIN s2 USING (account) LEFT JOIN s3 USING (account) GROUP BY 1"""

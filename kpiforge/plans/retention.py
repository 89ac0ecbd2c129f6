"""Cohort retention from the login log.

A user's cohort is their first login day after the cutoff. The cutoff is applied
before the minimum, so logins before it never make a user older; any trailing-day
report window is applied only after cohorts are known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.labels import normalized
from kpiforge.functions.times import utc_day, utc_timestamp
from kpiforge.operators.periods import window_trailing_days
from kpiforge.sources.tables import read_table


def logins(game_log: DataFrame, since: dt.datetime = presets.RETENTION_CUTOFF) -> DataFrame:
    """(user, day) of every login row strictly after ``since``.

    The row type is compared case-insensitively without trailing spaces; user ids
    are kept exactly and rows without a user are dropped.
    """
    return game_log.filter(
        (normalized(F.col("type")) == F.lit(presets.LOGIN_TYPE))
        & (F.col("created_at") > utc_timestamp(since))
        & F.col("param2").isNotNull()
    ).select(F.col("param2").alias("user"), utc_day(F.col("created_at")).alias("day"))


def first_seen_days(login_days: DataFrame) -> DataFrame:
    """Each user's cohort: their earliest login day."""
    return login_days.groupBy("user").agg(F.min("day").alias("cohort"))


def active_user_days(login_days: DataFrame) -> DataFrame:
    """Distinct (user, day) pairs; repeated logins in a day collapse map-side."""
    return login_days.distinct()


def cohort_counts(login_days: DataFrame) -> DataFrame:
    """Users per (cohort, offset) active on exactly that day; offset 0 is the cohort size.

    Both join sides are already reduced -- one row per user, and one per user and
    active day -- so even a user with most of the login rows adds at most one row
    per day to the join.
    """
    active = active_user_days(login_days)
    cohorts = first_seen_days(login_days)
    return (
        active.join(cohorts, "user")
        .select("cohort", F.datediff("day", "cohort").alias("offset"))
        .groupBy("cohort", "offset")
        .agg(F.count("*").cast("bigint").alias("users"))
    )


def rates(counts: DataFrame, horizon: int = presets.RETENTION_HORIZON) -> DataFrame:
    """Retained users over cohort size for offsets 1 to ``horizon``."""
    size = F.max(F.when(F.col("offset") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return (
        counts.withColumn("_size", size)
        .filter(F.col("offset").between(1, horizon))
        .select("cohort", "offset", "users", (F.col("users") / F.col("_size")).alias("rate"))
    )


def matrix(counts: DataFrame, horizon: int = presets.RETENTION_HORIZON) -> DataFrame:
    """One row per cohort with its size and columns d1 .. d<horizon>; empty cells are NULL.

    The pivot runs on already-reduced (cohort, offset) counts with an explicit list
    of offsets, so no extra pass discovers the pivot values.
    """
    sizes = counts.filter(F.col("offset") == 0).select("cohort", F.col("users").alias("cohort_size"))
    returning = (
        counts.filter(F.col("offset").between(1, horizon))
        .groupBy("cohort")
        .pivot("offset", list(range(1, horizon + 1)))
        .agg(F.first("users"))
    )
    renamed = returning.select("cohort", *[F.col(str(i)).alias(f"d{i}") for i in range(1, horizon + 1)])
    return sizes.join(renamed, "cohort", "left")


def _logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logins(read_table(spark, tables_dir, "game_log"))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First login day of every user after the retention cutoff."""
    return first_seen_days(_logins(spark, tables_dir))


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct login days of every user after the retention cutoff."""
    return active_user_days(_logins(spark, tables_dir))


def retention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per cohort and day offset who logged in on exactly that day."""
    return cohort_counts(_logins(spark, tables_dir))


def retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention rate per cohort and offset 1..180."""
    return rates(cohort_counts(_logins(spark, tables_dir)))


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort matrix over all cohorts: cohort size and D+1..D+180 counts, NULL where empty."""
    return matrix(cohort_counts(_logins(spark, tables_dir)))


def retention_report(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 31), recent_days: int = 60) -> DataFrame:
    """The retention sheet: the D+1..D+180 matrix of cohorts from the last ``recent_days`` days.

    Cohorts come from all history; only the recent ones are published, since older
    rows are frozen.
    """
    full = matrix(cohort_counts(_logins(spark, tables_dir)))
    return window_trailing_days(full, as_of, recent_days, day="cohort")


def monthly_lifecycle(login_days: DataFrame) -> DataFrame:
    """Per month, its active users split into new, retained and returning ones, and those lost since the month before.

    Every active month of a user counts once for itself and, if the user then stays away, once
    for the month after as lost. Months without users have zeros.
    """
    months = login_days.select("user", F.trunc("day", "month").alias("month")).distinct()
    user = Window.partitionBy("user").orderBy("month")
    before, after = F.lag("month").over(user), F.lead("month").over(user)
    next_month = F.add_months("month", 1)
    kind = F.when(before.isNull(), "new_users").when(F.add_months(before, 1) == F.col("month"), "retained_users").otherwise("returning_users")
    lost = F.when(after.isNull() | (after > next_month), next_month)
    steps = months.select("month", kind.alias("kind"), lost.alias("lost")).select(
        F.inline(F.array(F.struct("month", "kind"), F.struct(F.col("lost").alias("month"), F.lit("lost_users").alias("kind"))))
    )
    kinds = ["new_users", "retained_users", "returning_users", "lost_users"]
    counts = steps.where("month IS NOT NULL").groupBy("month").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in kinds])
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = calendar.join(counts, "month", "left").na.fill(0)
    return filled.select("month", (F.col("new_users") + F.col("retained_users") + F.col("returning_users")).alias("active_users"), *kinds)


def player_lifecycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active players: new, retained, returning, and lost since the month before."""
    return monthly_lifecycle(logins(read_table(spark, tables_dir, "game_log")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOGINS_SQL = """logins AS (
  SELECT param2 AS user, CAST(created_at AS DATE) AS day FROM game_log
  WHERE lower(rtrim(type)) = 'login_user' AND created_at > TIMESTAMPTZ '2023-05-25 12:46:00+00' AND param2 IS NOT NULL
)"""

FIRST_SEEN_SQL = f"WITH {LOGINS_SQL} SELECT user, min(day) AS cohort FROM logins GROUP BY user"

ACTIVE_DAYS_SQL = f"WITH {LOGINS_SQL} SELECT DISTINCT user, day FROM logins"

RETENTION_COUNTS_SQL = f"""WITH {LOGINS_SQL},
f AS (SELECT user, min(day) AS cohort FROM logins GROUP BY user),
a AS (SELECT DISTINCT user, day FROM logins)
SELECT f.cohort, CAST(a.day - f.cohort AS INTEGER) AS "offset", CAST(count(DISTINCT a.user) AS BIGINT) AS users
FROM a JOIN f USING (user) GROUP BY 1, 2"""

RETENTION_RATES_SQL = f"""WITH c AS ({RETENTION_COUNTS_SQL}),
s AS (SELECT cohort, users AS size FROM c WHERE "offset" = 0)
SELECT c.cohort, c."offset", c.users, c.users / s.size AS rate
FROM c JOIN s USING (cohort) WHERE c."offset" BETWEEN 1 AND 180"""

PLAYER_LIFECYCLE_REPORT_SQL = f"""WITH {LOGINS_SQL},
m AS (SELECT DISTINCT user, CAST(date_trunc('month', day) AS DATE) AS month FROM logins),
f AS (SELECT user, min(month) AS first FROM m GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
a AS (
  SELECT m.month, count(*) AS active_users, count(*) FILTER (WHERE f.first = m.month) AS new_users,
    count(*) FILTER (WHERE p.user IS NOT NULL) AS retained_users, count(*) FILTER (WHERE f.first < m.month AND p.user IS NULL) AS returning_users
  FROM m JOIN f USING (user) LEFT JOIN m p ON p.user = m.user AND p.month = m.month - INTERVAL 1 MONTH GROUP BY 1
),
l AS (
  SELECT CAST(m.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lost_users
  FROM m LEFT JOIN m n ON n.user = m.user AND n.month = m.month + INTERVAL 1 MONTH WHERE n.user IS NULL GROUP BY 1
)
SELECT month, coalesce(active_users, 0) AS active_users, coalesce(new_users, 0) AS new_users, coalesce(retained_users, 0) AS retained_users,
  coalesce(returning_users, 0) AS returning_users, coalesce(lost_users, 0) AS lost_users
FROM cal LEFT JOIN a USING (month) LEFT JOIN l USING (month)"""

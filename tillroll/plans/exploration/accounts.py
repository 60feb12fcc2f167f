"""Drill-downs into accounts and their activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tillroll.functions.dates import latest, months_before
from tillroll.functions.numbers import sum_or_zero
from tillroll.model import MONEY_TOTAL
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import top_k
from tillroll.plans.reports.new_users import NEW_USER_MONTHS, new_users
from tillroll.sources.warehouse import read_table, read_tables

__all__ = [
    "users_by_state_and_source",
    "account_activity",
    "new_user_spend_by_source",
    "latest_scan_by_user",
    "top_spenders",
    "dormant_accounts",
]


def users_by_state_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows by state and sign-up source to show where missing values are concentrated."""
    users = read_table(spark, data_dir, "users")
    return users.groupBy("state", "sign_up_source").agg(count("*").alias("n_rows"))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, receipt count and total spend for each user row that has receipts."""
    users, receipts = read_tables(spark, data_dir, "users", "receipts")
    return salted_join(
        users.select("user_id", "role"), _aggregate_spend_per_user(receipts), "user_id"
    )


def new_user_spend_by_source(
    spark: SparkSession, data_dir: str, *, months: int = NEW_USER_MONTHS
) -> DataFrame:
    """Aggregate account count, receipt count and spend for new users by sign-up source.

    An account with conflicting rows is counted once, under its maximum ``sign_up_source``.
    """
    users, receipts = read_tables(spark, data_dir, "users", "receipts")
    source = F.max("sign_up_source").alias("sign_up_source")
    accounts = new_users(users, months).groupBy("user_id").agg(source)
    activity = accounts.join(_aggregate_spend_per_user(receipts), "user_id", "left")
    return activity.groupBy("sign_up_source").agg(
        count("user_id").alias("n_accounts"),
        sum_or_zero("n_receipts").alias("n_receipts"),
        F.sum("total_spend").cast(MONEY_TOTAL).alias("total_spend"),
    )


def latest_scan_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scan date and latest purchase date for each user id."""
    receipts = read_table(spark, data_dir, "receipts")
    return receipts.groupBy("user_id").agg(
        F.max("date_scanned").alias("last_scan"),
        F.max("purchase_date").alias("last_purchase"),
    )


def top_spenders(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by total spend, who can dominate spend-based rankings."""
    spend = _aggregate_spend_per_user(read_table(spark, data_dir, "receipts"))
    return top_k(spend, "total_spend", k, "user_id")


def dormant_accounts(
    spark: SparkSession, data_dir: str, *, months: int = 6
) -> DataFrame:
    """Return accounts with no login for more than ``months`` calendar months.

    The cutoff is relative to the latest login across all users.
    """
    users = read_table(spark, data_dir, "users")
    logins = users.groupBy("user_id").agg(F.max("last_login").alias("last_login"))
    cutoff = months_before(latest(users, "last_login"), months)
    return logins.where(isnotnull("user_id") & (col("last_login") < cutoff))


def _aggregate_spend_per_user(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("n_receipts"), F.sum("total_spent").alias("total_spend"))
    )

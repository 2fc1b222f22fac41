"""Auth queries over ``users`` and ``auth_log``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import users as us
from tavola.sources.tables import Tables


class AccessRun:
    def __init__(self, spark: SparkSession, folder: str):
        t = Tables(spark, folder)
        self.users, self.log = t.users, t.auth_log
        self.outcomes = us.code_attempt_outcomes(self.log)
        self.accounts = us.upsert_users(self.users, self.outcomes)
        self.judged = us.login_outcomes(self.outcomes, self.accounts)


def code_attempt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return AccessRun(spark, folder).outcomes


def login_events(spark: SparkSession, folder: str) -> DataFrame:
    return us.login_events(AccessRun(spark, folder).judged)


def login_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return AccessRun(spark, folder).judged.select("seq", "email", "outcome", "user_id")


def inactive_users(spark: SparkSession, folder: str, as_of: datetime | str, hours: int = us.INACTIVE_HOURS) -> DataFrame:
    return us.inactive_users(Tables(spark, folder).users, as_of, hours)


def session_validity(spark: SparkSession, folder: str) -> DataFrame:
    return us.session_validity(Tables(spark, folder).auth_log)

"""Load user profiles into the users table."""

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators.users import geocode_users, filter_invalid_profiles
from dealmill.session import run_concurrently
from dealmill.sources.files import AppendLog, read_locations_csv
from dealmill.sources.keyed_table import KeyedTable


def open_users_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the users table, keyed by ``user_id``."""
    return KeyedTable(spark, path, ["user_id"])


def load_user_profiles(
    profiles: DataFrame, locations_csv: str, users_path: str, quarantine: AppendLog
) -> DataFrame:
    """Geocode valid profiles by zip code, upsert them, and return the users table.

    Invalid profiles are quarantined.
    """
    spark = profiles.sparkSession
    table = open_users_table(spark, users_path)
    run_concurrently(
        spark,
        lambda: table.upsert(
            geocode_users(profiles, read_locations_csv(spark, locations_csv))
        ),
        lambda: quarantine.append(filter_invalid_profiles(profiles)),
    )
    return table.read()

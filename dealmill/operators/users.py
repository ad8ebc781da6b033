"""User profile validation, sign-up time extraction and geocoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealmill.functions.geo import is_valid_coordinate
from dealmill.functions.times import uuid_time
from dealmill.operators.groups import join_lookup_table
from dealmill.operators.ranking import deduplicate_by_key, top_n_rows

MAX_MAP_USERS = 100

_VALID_PROFILE_CONDITION = "coalesce(full_name != '' and joined is not null, false)"


def with_join_time(profiles: DataFrame) -> DataFrame:
    """Add ``joined``, the timestamp of the account's UUID, or null if it is not a time-based UUID."""
    return profiles.withColumn("joined", uuid_time(col("time_of_creation")))


def filter_invalid_profiles(profiles: DataFrame) -> DataFrame:
    """Return the profiles with a missing name or an unparseable creation UUID."""
    return (
        with_join_time(profiles)
        .filter(f"not {_VALID_PROFILE_CONDITION}")
        .drop("joined")
    )


def deduplicate_zip_locations(locations: DataFrame) -> DataFrame:
    """Deduplicate locations by ``zip_code``, keeping the first line with valid coordinates."""
    valid_locations = locations.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).dropna(subset="zipcodes")
    deduplicated = deduplicate_by_key(valid_locations, ["zipcodes"], ["line_no"])
    return deduplicated.selectExpr(
        "zipcodes as zip_code", "latitude", "longitude", "state"
    )


def geocode_users(profiles: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the users table from valid profiles, marking geocoded users as ``active``."""
    users = with_join_time(profiles).filter(_VALID_PROFILE_CONDITION)
    geocoded = join_lookup_table(
        users, deduplicate_zip_locations(locations), ["zip_code"], ["user_id"]
    )
    is_active = col("latitude").isNotNull().alias("active")
    return geocoded.select(*users.columns, "latitude", "longitude", "state", is_active)


def get_map_users(users: DataFrame, limit: int = MAX_MAP_USERS) -> DataFrame:
    """Return the first ``limit`` active users by name, with sign-up time and coordinates."""
    active_users = users.filter("active").select(
        "user_id", "full_name", "joined", "latitude", "longitude"
    )
    return top_n_rows(active_users, ["full_name", "joined", "user_id"], limit)

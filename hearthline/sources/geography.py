"""Lookup table mapping states to the nine Census divisions."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.io.tables import read_table, create_local_dataframe
from hearthline.operators.layout import broadcast_if_small
from hearthline.schema import TABLE_SCHEMAS

# The 50 states and DC in FIPS order: postal code, FIPS code, name and Census division.
STANDARD_STATES = (
    ("AL", "01", "Alabama", "East South Central"),
    ("AK", "02", "Alaska", "Pacific"),
    ("AZ", "04", "Arizona", "Mountain"),
    ("AR", "05", "Arkansas", "West South Central"),
    ("CA", "06", "California", "Pacific"),
    ("CO", "08", "Colorado", "Mountain"),
    ("CT", "09", "Connecticut", "New England"),
    ("DE", "10", "Delaware", "South Atlantic"),
    ("DC", "11", "District of Columbia", "South Atlantic"),
    ("FL", "12", "Florida", "South Atlantic"),
    ("GA", "13", "Georgia", "South Atlantic"),
    ("HI", "15", "Hawaii", "Pacific"),
    ("ID", "16", "Idaho", "Mountain"),
    ("IL", "17", "Illinois", "East North Central"),
    ("IN", "18", "Indiana", "East North Central"),
    ("IA", "19", "Iowa", "West North Central"),
    ("KS", "20", "Kansas", "West North Central"),
    ("KY", "21", "Kentucky", "East South Central"),
    ("LA", "22", "Louisiana", "West South Central"),
    ("ME", "23", "Maine", "New England"),
    ("MD", "24", "Maryland", "South Atlantic"),
    ("MA", "25", "Massachusetts", "New England"),
    ("MI", "26", "Michigan", "East North Central"),
    ("MN", "27", "Minnesota", "West North Central"),
    ("MS", "28", "Mississippi", "East South Central"),
    ("MO", "29", "Missouri", "West North Central"),
    ("MT", "30", "Montana", "Mountain"),
    ("NE", "31", "Nebraska", "West North Central"),
    ("NV", "32", "Nevada", "Mountain"),
    ("NH", "33", "New Hampshire", "New England"),
    ("NJ", "34", "New Jersey", "Middle Atlantic"),
    ("NM", "35", "New Mexico", "Mountain"),
    ("NY", "36", "New York", "Middle Atlantic"),
    ("NC", "37", "North Carolina", "South Atlantic"),
    ("ND", "38", "North Dakota", "West North Central"),
    ("OH", "39", "Ohio", "East North Central"),
    ("OK", "40", "Oklahoma", "West South Central"),
    ("OR", "41", "Oregon", "Pacific"),
    ("PA", "42", "Pennsylvania", "Middle Atlantic"),
    ("RI", "44", "Rhode Island", "New England"),
    ("SC", "45", "South Carolina", "South Atlantic"),
    ("SD", "46", "South Dakota", "West North Central"),
    ("TN", "47", "Tennessee", "East South Central"),
    ("TX", "48", "Texas", "West South Central"),
    ("UT", "49", "Utah", "Mountain"),
    ("VT", "50", "Vermont", "New England"),
    ("VA", "51", "Virginia", "South Atlantic"),
    ("WA", "53", "Washington", "Pacific"),
    ("WV", "54", "West Virginia", "South Atlantic"),
    ("WI", "55", "Wisconsin", "East North Central"),
    ("WY", "56", "Wyoming", "Mountain"),
)


def build_standard_states(spark: SparkSession) -> DataFrame:
    """Build the default state lookup table, for data directories that do not provide one."""
    schema = "state_abbr string, state_fips string, state_name string, division string"
    return create_local_dataframe(spark, STANDARD_STATES, schema)


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state lookup table, with a broadcast hint if it is small enough.

    A few states account for most rows in every source, so a shuffle join on state would be skewed.
    """
    states = read_table(spark, data_dir, "state_divisions")
    return broadcast_if_small(states.select(*TABLE_SCHEMAS["state_divisions"]))

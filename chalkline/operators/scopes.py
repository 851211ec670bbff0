"""Row expansion for rollups from school level to district and state level."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import explode_records
from chalkline.operators.frames import project

SCOPE_KEYS = ("scope", "system")


def expand_to_district_and_state(df: DataFrame) -> DataFrame:
    """Emit each row twice: with `scope` "district", and with `scope` "state" and a null `system`."""
    scopes = [
        {"scope": "'district'", "system": "system"},
        {"scope": "'state'", "system": "NULL"},
    ]
    return project(df, "* EXCEPT (system)", explode_records(scopes))


def expand_to_school_district_and_state(df: DataFrame) -> DataFrame:
    """Emit each row three times, once per `scope`. District and state rows have a null `school`."""
    scopes = [
        {"scope": "'school'", "system": "system", "school": "school"},
        {"scope": "'district'", "system": "system", "school": "NULL"},
        {"scope": "'state'", "system": "NULL", "school": "NULL"},
    ]
    return project(df, "* EXCEPT (system, school)", explode_records(scopes))

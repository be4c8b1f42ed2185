"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, code-generated)."""

from lakeward.functions.hashing import hashdiff, stable_id
from lakeward.functions.text import first_token, name_similarity, normalize_text
from lakeward.functions.temporal import epoch_seconds, minutes_between, seconds_between, utc_date, utc_hour

__all__ = [
    "epoch_seconds",
    "first_token",
    "hashdiff",
    "minutes_between",
    "name_similarity",
    "normalize_text",
    "seconds_between",
    "stable_id",
    "utc_date",
    "utc_hour",
]

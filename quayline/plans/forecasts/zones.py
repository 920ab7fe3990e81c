"""Resolve the time zone used for each location's forecast dates."""

import zoneinfo
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quayline.functions.dates import epoch_to_local_date
from quayline.operators.hot_keys import find_hot_keys
from quayline.operators.joins import salted_join

# IANA aliases missing from the JVM, mapped to their canonical time zones.
_TIME_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@dataclass(frozen=True)
class Zones:
    """Look up ``time_zone`` in ``locations``, falling back to ``default`` unless it is an exact IANA name."""

    default: str = "UTC"
    locations: DataFrame | None = None

    def add_to(self, df: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Add ``zone_used`` to ``df``. Hot keys are detected in its source, ``raw_df``, which is cheaper to scan."""
        supported_zones = _get_supported_time_zones(df.sparkSession)
        if self.default not in supported_zones:
            raise ValueError(f"{self.default!r} is not an IANA time zone")
        if self.locations is None:
            return df.withColumn("zone_used", lit(self.default))
        zones = self.locations.filter(f"time_zone IN {supported_zones}").selectExpr(
            "location_id", "time_zone AS zone_used"
        )
        joined = salted_join(
            df, zones, "location_id", "left", hot=find_hot_keys(raw_df, "location_id")
        )
        return joined.fillna({"zone_used": self.default})


UTC = Zones()


def to_local_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a date in the ``zone_used`` time zone."""
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{zone}'" for alias, zone in _TIME_ZONE_ALIASES.items()
    )
    return epoch_to_local_date(
        epoch_seconds, expr(f"CASE zone_used {alias_cases} ELSE zone_used END")
    )


def _get_supported_time_zones(spark: SparkSession) -> tuple[str, ...]:
    """Return the IANA names this JVM can convert. Any unsupported name would fail the job."""
    jvm_zones = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return tuple(
        sorted(_get_iana_time_zones().intersection([*jvm_zones, *_TIME_ZONE_ALIASES]))
    )


@cache
def _get_iana_time_zones() -> set[str]:
    return zoneinfo.available_timezones()

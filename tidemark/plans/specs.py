"""The two dataset presets: required source columns, lake names and staging schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

TEMPERATURE = "temperature"
SEA_LEVEL = "sea_level"
DATASETS = [TEMPERATURE, SEA_LEVEL]


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    # Header names every source file must carry, in report order.
    required: list[str]
    # Source name -> lake/staging name.
    renames: dict[str, str]
    # Names of the lake CSV and staging table, in order.
    staging_schema: StructType
    period: str
    measures: list[str] = field(default_factory=list)

    @property
    def lake_columns(self) -> list[str]:
        return [f.name for f in self.staging_schema.fields]



TEMPERATURE_SPEC = DatasetSpec(
    name=TEMPERATURE,
    required=["entity", "code", "year", "near_surface_temperature_anomaly"],
    renames={"near_surface_temperature_anomaly": "global_temperature_anomaly"},
    staging_schema=StructType(
        [
            StructField("entity", StringType(), True),
            StructField("code", StringType(), True),
            StructField("year", LongType(), True),
            StructField("global_temperature_anomaly", DoubleType(), True),
        ]
    ),
    period="year",
    measures=["global_temperature_anomaly"],
)

SEA_LEVEL_SPEC = DatasetSpec(
    name=SEA_LEVEL,
    required=[
        "entity",
        "code",
        "day",
        "sea_level_church_and_white_2011",
        "sea_level_uhslc",
        "sea_level_average",
    ],
    renames={"sea_level_average": "sea_level_change"},
    staging_schema=StructType(
        [
            StructField("entity", StringType(), True),
            StructField("code", StringType(), True),
            StructField("day", DateType(), True),
            StructField("sea_level_church_and_white_2011", DoubleType(), True),
            StructField("sea_level_uhslc", DoubleType(), True),
            StructField("sea_level_change", DoubleType(), True),
        ]
    ),
    period="day",
    measures=["sea_level_church_and_white_2011", "sea_level_uhslc", "sea_level_change"],
)

SPECS = {TEMPERATURE: TEMPERATURE_SPEC, SEA_LEVEL: SEA_LEVEL_SPEC}

FACT_COLUMNS = {
    TEMPERATURE: ["year", "entity", "temperature_anomaly", "anomaly_5yr_avg"],
    SEA_LEVEL: ["year", "entity", "sea_level_change", "yoy_change_mm"],
}

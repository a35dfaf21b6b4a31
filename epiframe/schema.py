"""Column lists, scored columns and run parameters of the two report tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Key of both panels after cleaning.
KEY = ("location", "date")

# Text columns kept verbatim by cleaning.
LABEL_COLUMNS = ("iso_code", "continent", "location")

# Cases table: measures in schema order, split by clean type.
CASE_COUNT_COLUMNS = (
    "population",
    "total_cases",
    "total_deaths",
    "new_cases",
    "new_deaths",
)
CASE_DOUBLE_COLUMNS = (
    "new_cases_smoothed",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "new_cases_smoothed_per_million",
    "new_deaths_smoothed_per_million",
    "reproduction_rate",
)
CASE_MEASURES = CASE_COUNT_COLUMNS + CASE_DOUBLE_COLUMNS
# Columns whose raw presence decides which repeated report is kept.
CASE_SCORED = (
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "new_cases_smoothed",
    "new_deaths_smoothed",
)

# Vaccinations table.
VAX_COUNT_COLUMNS = (
    "new_vaccinations",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
)
VAX_DOUBLE_COLUMNS = ("positive_rate",)
VAX_MEASURES = VAX_COUNT_COLUMNS + VAX_DOUBLE_COLUMNS
VAX_SCORED = (
    "new_vaccinations",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
)

CASE_RAW_COLUMNS = LABEL_COLUMNS + ("date",) + CASE_MEASURES
VAX_RAW_COLUMNS = LABEL_COLUMNS + ("date",) + VAX_MEASURES


@dataclass(frozen=True)
class PanelSpec:
    """Describes one report table: its measures, their clean types and its score."""

    name: str
    counts: tuple[str, ...]
    doubles: tuple[str, ...]
    scored: tuple[str, ...]

    @property
    def measures(self) -> tuple[str, ...]:
        """Measures in clean schema order: counts first, then doubles."""
        return self.counts + self.doubles

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return LABEL_COLUMNS + ("date",) + self.measures

    @property
    def clean_columns(self) -> tuple[str, ...]:
        return self.raw_columns

    def clean_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in LABEL_COLUMNS]
        fields.append(T.StructField("date", T.DateType()))
        for c in self.measures:
            dtype = T.LongType() if c in self.counts else T.DoubleType()
            fields.append(T.StructField(c, dtype))
        return T.StructType(fields)

    def raw_schema(self, with_release: bool = True) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.raw_columns]
        if with_release:
            fields.append(T.StructField("release_ts", T.TimestampType()))
        return T.StructType(fields)


CASES = PanelSpec("cases", CASE_COUNT_COLUMNS, CASE_DOUBLE_COLUMNS, CASE_SCORED)
VACCINATIONS = PanelSpec("vaccinations", VAX_COUNT_COLUMNS, VAX_DOUBLE_COLUMNS, VAX_SCORED)


@dataclass(frozen=True)
class RunParams:
    """Parameters shared by the single-location reports and the rankings."""

    focus_country: str = "India"
    min_population: int = 1_000_000

    @classmethod
    def from_table(cls, params: DataFrame) -> "RunParams":
        """Read the one-row parameter table (a tiny, fixed-size table)."""
        rows = params.select("focus_country", "min_population").limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"run_params must hold exactly one row, found {len(rows)}")
        row = rows[0]
        return cls(focus_country=row["focus_country"], min_population=int(row["min_population"]))

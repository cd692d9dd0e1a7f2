"""Passenger manifests: column roles, current records, validation and cleaning.

The labelled manifest repeats passengers (re-sent and corrected records), so
most jobs start from the latest record of each passenger. Cleaning is a fitted
step: edges and fill values learnt on labelled rows are applied unchanged to the
passengers awaiting prediction.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col, nan_to_null, valid_age
from foldwise.operators.cleaning import (BinEdges, donor_fill, fit_equal_width, fit_modes,
                                         hot_deck_fill, recode)
from foldwise.sources.tables import FILE_ROWS, StoredTable, read_table

# Integer codes of the two recoded categorical columns (exact, case-sensitive).
SEX_CODES = {"female": 0, "male": 1}
PORT_CODES = {"C": 0, "Q": 1, "S": 2}

# Column roles of the labelled manifest.
ROLES = {
    "categorical": ["pclass", "sex", "sibsp", "parch", "embarked"],
    "numeric": ["age", "fare"],
    "label": ["survived"],
    "discarded": ["passenger_id", "voyage_id", "name", "ticket", "cabin", "departs_at",
                  "recorded_at"],
}

# The seven model features of a cleaned table, in order.
CLEAN_FEATURES = ["pclass", "sex_code", "age_bin", "sibsp", "parch", "fare", "embarked_code"]
# The manifest columns that they are made of.
CLEANED_COLUMNS = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]


def latest_records(df: DataFrame, key: str = "passenger_id",
                   order: str = "recorded_at") -> DataFrame:
    """One row per ``key``: the record with the greatest ``order``.

    Ties are broken by comparing whole rows column by column in table order
    (NULL lowest, NaN above every number, text by code point), so exact repeats
    collapse and the result does not depend on input order. It is a plain
    grouped max over a struct, which Spark combines map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in (key,)]
    packed = F.struct(col(order).alias("_o"), *[col(c) for c in df.columns])
    best = df.groupBy(col(key).alias("_k")).agg(F.max(packed).alias("_r"))
    return best.select(*[F.col(f"_r.`{c}`").alias(c) for c in df.columns]) if others else best


def recode_categories(df: DataFrame) -> DataFrame:
    """Adds ``sex_code`` and ``embarked_code``; any other value gives NULL."""
    return df.withColumns({
        "sex_code": recode(col("sex"), SEX_CODES),
        "embarked_code": recode(col("embarked"), PORT_CODES),
    })


def distinct_scoring(df: DataFrame) -> DataFrame:
    """Rows of the scoring manifest that repeat a passenger_id are identical
    copies; keep one."""
    return df.dropDuplicates(["passenger_id"])


def check_roles(df: DataFrame, roles: dict[str, list[str]] = ROLES) -> None:
    """Fails when a table column has no role or a role names an absent column."""
    declared = [c for names in roles.values() for c in names]
    unassigned = [c for c in df.columns if c not in declared]
    absent = [c for c in declared if c not in df.columns]
    if unassigned or absent:
        raise ValueError(f"roles and schema disagree: no role for {unassigned}, "
                         f"absent from the table {absent}")


def select_roles(df: DataFrame, roles: dict[str, list[str]] = ROLES,
                 row_id: str = "passenger_id") -> DataFrame:
    """Checks the roles, keeps the row identity, the features and the label."""
    check_roles(df, roles)
    keep = roles["categorical"] + roles["numeric"] + roles["label"]
    return df.select(col(row_id).alias("row_id"), *[col(c) for c in keep])


@dataclass
class CleanModel:
    """What the training clean learnt: age edges, fill values and age-bin donors."""

    edges: BinEdges | None
    fills: dict[str, object] = field(default_factory=dict)
    age_donors: DataFrame | None = None

    def transform(self, scoring: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """Cleans passengers awaiting prediction with the training values only. Columns named
        in ``carry`` stay as they are."""
        rows = recode_categories(scoring).withColumn("_age", valid_age(col("age")))
        rows = rows.withColumn("age_bin", self.edges.code(F.col("_age"), guard=True)
                               if self.edges else F.lit(None).cast("int"))
        rows = donor_fill(rows, self.age_donors, "age_bin", "pclass", "passenger_id", "_bin")
        out = rows.select(
            "passenger_id", *carry, "pclass",
            F.coalesce("sex_code", F.lit(self.fills["sex_code"])).cast("int").alias("sex_code"),
            F.col("_bin").cast("int").alias("age_bin"),
            F.coalesce("sibsp", F.lit(self.fills["sibsp"])).cast("int").alias("sibsp"),
            F.coalesce("parch", F.lit(self.fills["parch"])).cast("int").alias("parch"),
            F.coalesce(nan_to_null(col("fare")), F.lit(self.fills["fare"])).alias("fare"),
            F.coalesce("embarked_code", F.lit(self.fills["embarked_code"])).cast("int")
            .alias("embarked_code"))
        return out


def labelled_rows(passengers: DataFrame) -> DataFrame:
    """Latest record of each passenger, kept when its label is known."""
    return latest_records(passengers).filter(col("survived").isNotNull())


def fit_clean(passengers: DataFrame) -> tuple[DataFrame, CleanModel]:
    """The cleaned seven-feature training table and the fitted clean.

    Recode sex and port, cut valid ages into five right-closed equal-width bins,
    fill missing bins by hot-deck in passenger_id order, then fill any other
    missing value with the column's most frequent value (lowest on ties)."""
    current = labelled_rows(passengers).select("passenger_id", "survived", *CLEANED_COLUMNS)
    return fit_clean_current(StoredTable(current, "latest-records").rows)


def fit_clean_current(current: DataFrame) -> tuple[DataFrame, CleanModel]:
    """``fit_clean`` for rows that already are the latest of each passenger, with a known
    label. They are read several times, so they should come from a table."""
    rows = recode_categories(current).select(
        "passenger_id", "survived", "pclass", "sex_code", "sibsp", "parch", "embarked_code",
        nan_to_null(col("fare")).alias("fare"), valid_age(col("age")).alias("_age"))
    edges = fit_equal_width(rows, "_age", 5)
    rows = rows.withColumn("age_bin", edges.code(F.col("_age")) if edges
                           else F.lit(None).cast("int"))
    fills = fit_modes(rows, ["sex_code", "sibsp", "parch", "fare", "embarked_code"])
    rows = hot_deck_fill(rows, "age_bin", ["passenger_id"], "_bin")
    clean = rows.select(
        "passenger_id", "survived", "pclass",
        F.coalesce("sex_code", F.lit(fills["sex_code"])).cast("int").alias("sex_code"),
        F.col("_bin").cast("int").alias("age_bin"),
        F.coalesce("sibsp", F.lit(fills["sibsp"])).cast("int").alias("sibsp"),
        F.coalesce("parch", F.lit(fills["parch"])).cast("int").alias("parch"),
        F.coalesce("fare", F.lit(fills["fare"])).cast("double").alias("fare"),
        F.coalesce("embarked_code", F.lit(fills["embarked_code"])).cast("int")
        .alias("embarked_code"))
    clean = StoredTable(clean, "cleaned", FILE_ROWS).rows
    donors = clean.select("passenger_id", "pclass", "age_bin")
    return clean, CleanModel(edges, fills, donors)


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def new_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "new_passengers")

"""Standardize city names against the city list so spelling variants share one history."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    when,
)

from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.sources.workspace import checkpoint


def match_names(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each distinct ``city_name`` with its ``name_match`` and ``listed_name``, if any.

    A name found in the city list is ``exact``. Other names are compared after normalizing case,
    surrounding spaces and Unicode form: ``respelled`` if one listed name matches, ``ambiguous`` if
    several do, and ``unlisted`` if none does.
    """

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name.strip(" ").lower())
        )

    name = col("city_name")
    spelling_count = col("spellings")
    lookup_df = (
        cities.select(name, normalize_names(name).alias("folded"))
        .groupBy("folded")
        .agg(F.min(name).alias("spelling"), count_distinct(name).alias("spellings"))
    )
    is_exact = isnotnull("is_listed")
    match_type = when(is_exact, "exact").when(spelling_count == 1, "respelled")
    return checkpoint(
        silver.select(name)
        .distinct()
        .join(
            cities.select(name, lit(True).alias("is_listed")).distinct(),
            "city_name",
            "left",
        )
        .withColumn("folded", normalize_names(name))
        .join(lookup_df, "folded", "left")
        .select(
            name,
            match_type.when(spelling_count > 1, "ambiguous")
            .otherwise("unlisted")
            .alias("name_match"),
            when(is_exact, name)
            .when(spelling_count == 1, col("spelling"))
            .alias("listed_name"),
        )
    )


def standardize_names(silver: DataFrame, matches: DataFrame) -> DataFrame:
    """Apply canonical city names, adding ``name_match`` and the original as ``polled_name``."""
    original_name_col = (
        "polled_name" if "polled_name" in silver.columns else "city_name"
    )
    matched_df = broadcast_or_salted_join(
        silver.drop("name_match"), matches, ["city_name"]
    ).withColumns(
        {
            "polled_name": col(original_name_col),
            "city_name": coalesce("listed_name", "city_name"),
        }
    )
    audit_cols = ("polled_name", "name_match")
    return matched_df.select(*silver.drop(*audit_cols).columns, *audit_cols)


def names_to_review(matches: DataFrame) -> DataFrame:
    """Return the unlisted and ambiguous names."""
    return matches.where(isnull("listed_name")).drop("listed_name")

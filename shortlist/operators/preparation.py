"""Stateless preprocessing shared by training and scoring. Nothing is fitted; each row is transformed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import MISSING_NUMBER, MISSING_TEXT
from shortlist.functions.similarity import area_similarity
from shortlist.functions.text import clean_area
from shortlist.operators.joins import map_with_lookup

# Maps each level column of the merged table to its ordinal scale.
ORDINAL_SCALES = {
    "nivel_profissional": "profissional",
    "nivel_profissional_vaga": "profissional",
    "nivel_academico": "academico",
    "nivel_ingles": "ingles",
    "nivel_ingles_vaga": "ingles",
}
CATEGORICAL_FEATURES = ("cliente", "recrutador", "vaga_areas_atuacao_clean")
PASSTHROUGH_FEATURES = ("vaga_sap", "area_similarity")


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null strings and null or NaN numbers. Empty strings and other types are left unchanged."""
    return df.fillna(MISSING_NUMBER).fillna(MISSING_TEXT)


def add_area_features(merged: DataFrame) -> DataFrame:
    """Clean the candidate's area in place, then add its similarity to the job's raw area and the cleaned job area."""
    cleaned = merged.withColumns(
        {
            "candidato_area_atuacao": clean_area("candidato_area_atuacao"),
            "vaga_areas_atuacao_clean": clean_area("vaga_areas_atuacao"),
        }
    )
    return cleaned.withColumn(
        "area_similarity",
        area_similarity("candidato_area_atuacao", "vaga_areas_atuacao"),
    )


def encode_levels(merged: DataFrame, level_orders: DataFrame) -> DataFrame:
    """Ordinal-encode each level column using its own scale. Unknown levels map to -1."""
    for column, scale in ORDINAL_SCALES.items():
        lookup = level_orders.filter(F.col("ladder") == scale).select(
            "nivel", "ordinal"
        )
        merged = map_with_lookup(merged, column, lookup, default=-1)
    return merged


def prepare(merged: DataFrame, level_orders: DataFrame) -> DataFrame:
    """Fill missing values, add the work area features, and ordinal-encode the level columns."""
    return encode_levels(add_area_features(fill_missing(merged)), level_orders)

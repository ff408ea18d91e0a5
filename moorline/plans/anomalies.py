"""Rank the outlier records within each family for manual review.

Each record is described by a few categorical features derived from its dates, position and equipment.
The model is the frequency of each feature value per family, and a record's score sums the rarity of
its values: a histogram-based outlier score (Goldstein and Dengel, 2012). The method is unsupervised,
so it also detects data quality issues that no validation rule covers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.families import EQUIPMENT_KINDS
from moorline.functions.geo import distance_m, position, is_valid_position
from moorline.functions.rules import bin_values
from moorline.functions.text import equipment_code
from moorline.operators.joins import null_safe_join
from moorline.operators.sequence import with_sequence_number
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    RECORD_KEY,
    deduplicate_records,
    read_records,
)
from moorline.plans.history import get_modal_positions
from moorline.plans.quality import LOGGER_COUNT_EXPR, LOGGERS_PER_ARRAY
from moorline.sources.scratch import materialize

FEATURES = (
    "reported",
    "activated",
    "position",
    "offset",
    "loggers",
    "codes",
    "code_lengths",
)

_PROFILE_COLUMNS = ["family", *FEATURES]


def _day_gap_label(end_col: str, start_col: str) -> Column:
    days = F.datediff(end_col, start_col)
    gap_bin = bin_values(F.abs(days), (31, 365), ("within a month", "months", "years"))
    suffix = F.when(days < -1, " the wrong way").when(days > 31, " apart").otherwise("")
    return F.coalesce(F.concat(gap_bin, suffix), F.lit("undated"))


def _with_record_features(records_df: DataFrame) -> DataFrame:
    """Add the row-level features. Each has a small, fixed set of values."""
    with_codes_df = records_df.withColumn(
        "valid_codes", F.array_compact(F.array(*map(equipment_code, EQUIPMENT_KINDS)))
    )
    non_null_count_sql = " + ".join(
        f"int({col_name} IS NOT NULL)" for col_name in EQUIPMENT_KINDS
    )
    array_type_sql = (
        f"if(array_type IN {tuple(LOGGERS_PER_ARRAY)}, array_type, 'other')"
    )
    code_lengths_sql = "transform(valid_codes, code -> least(length(code), 20))"
    position_issue_sql = """CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'missing'
                      WHEN latitude IS NULL OR longitude IS NULL THEN 'half given'
                      WHEN latitude = 0 AND longitude = 0 THEN 'zero' ELSE 'out of range' END"""
    return with_codes_df.withColumns(
        {
            "reported": _day_gap_label("creationdate", "deployment_date"),
            "activated": _day_gap_label("deployment_date", "activation_date"),
            "position": F.when(is_valid_position(), "usable").otherwise(
                F.expr(position_issue_sql)
            ),
            "loggers": F.expr(f"({LOGGER_COUNT_EXPR}) || ' on ' || {array_type_sql}"),
            "codes": F.expr(
                f"""CASE WHEN size(array_distinct(valid_codes)) < size(valid_codes) THEN 'repeated'
                         WHEN size(valid_codes) < {non_null_count_sql} THEN 'placeholder'
                         WHEN size(valid_codes) = 0 THEN 'none' ELSE 'readable' END"""
            ),
            "code_lengths": F.expr(
                f"array_min({code_lengths_sql}) || ' to ' || array_max({code_lengths_sql})"
            ),
        }
    )


def extract_record_features(records_df: DataFrame) -> DataFrame:
    """Return one row per linked record, with a column for each of ``FEATURES`` (null where not applicable).

    ``offset`` is the binned distance from the record to its deployment's modal position.
    """
    row_features = [feature for feature in FEATURES if feature != "offset"]
    features_df = materialize(
        deduplicate_records(
            _with_record_features(records_df),
            "unique_id",
            "site",
            "latitude",
            "longitude",
            *row_features,
        )
    )
    joined_df = null_safe_join(
        features_df, get_modal_positions(features_df), DEPLOYMENT_KEY, "left"
    )
    with_offset_df = joined_df.withColumn(
        "offset", F.when(is_valid_position(), distance_m(F.col("usual"), position()))
    )
    offset_bin = bin_values(
        "offset", (3_000, 100_000), ("in place", "over 3 km", "over 100 km")
    )
    return with_offset_df.withColumn("offset", offset_bin).drop(
        "usual", "latitude", "longitude"
    )


def score_profiles(features_df: DataFrame, rare_share: float) -> DataFrame:
    """Compute value frequencies and score each observed combination of family and feature values.

    ``score`` is the sum over features of log2(count of the family's most frequent value / count of this value).
    ``reasons`` lists the values, rarest first, whose relative frequency in the family is below ``rare_share``.
    The windows run over distinct combinations, whose cardinality is bounded, rather than over records.
    """
    map_entries_sql = ", ".join(f"'{feature}', {feature}" for feature in FEATURES)
    profiles_df = features_df.groupBy(*_PROFILE_COLUMNS).count()
    unpivoted_df = profiles_df.selectExpr(
        "*", f"explode(map({map_entries_sql})) AS (trait, value)"
    ).filter("value IS NOT NULL")
    frequencies_df = unpivoted_df.withColumn(
        "seen", F.sum("count").over(Window.partitionBy("family", "trait", "value"))
    )
    feature_window = Window.partitionBy("family", "trait")
    is_rare = F.col("seen") < F.sum("count").over(feature_window) * rare_share
    feature_score = F.struct(
        F.log2(F.max("seen").over(feature_window) / F.col("seen")).alias("bits"),
        F.when(is_rare, F.concat_ws(": ", "trait", "value")).alias("reason"),
    )
    return (
        frequencies_df.withColumn("finding", feature_score)
        .groupBy(*_PROFILE_COLUMNS)
        .agg(F.expr("sort_array(collect_list(finding), false) AS findings"))
        .selectExpr(
            *_PROFILE_COLUMNS,
            "aggregate(findings.bits, 0D, (total, bits) -> total + bits) AS score",
            "array_compact(findings.reason) AS reasons",
        )
    )


def unusual_records(
    spark: SparkSession, source: str, rare_share: float = 0.01
) -> DataFrame:
    """Rank records with a feature value that is rare for their family, highest score first, with the reasons."""
    features_df = materialize(extract_record_features(read_records(spark, source)))
    rare_profiles_df = score_profiles(features_df, rare_share).filter(
        "size(reasons) > 0"
    )
    scored_df = null_safe_join(features_df, rare_profiles_df, _PROFILE_COLUMNS).select(
        *RECORD_KEY, "unique_id", "site", "score", "reasons"
    )
    return with_sequence_number(
        scored_df, [], [-F.col("score"), *RECORD_KEY]
    ).selectExpr("number AS rank", *scored_df.columns)

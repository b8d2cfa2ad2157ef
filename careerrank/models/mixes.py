"""Weight mixes: the four weights that readers share as a link such as ``peak=35&win=30&era=20&long=15``."""

from pyspark.sql import DataFrame

from careerrank.config import Weights
from careerrank.functions.literals import literal
from careerrank.functions.scores import weighted_mean
from careerrank.functions.text import parse_double, trim_whitespace, url_decode
from careerrank.operators.joins import lookup

# Map each score to the URL query parameter and the column that hold its weight.
LINK_PARAMETERS = {
    "peak_z": "peak",
    "winning_z": "win",
    "era_score": "era",
    "longevity_z": "long",
}
WEIGHT_COLUMN_BY_SCORE = {
    "peak_z": "peak_weight",
    "winning_z": "winning_weight",
    "era_score": "era_weight",
    "longevity_z": "longevity_weight",
}
WEIGHT_COLUMNS = tuple(WEIGHT_COLUMN_BY_SCORE.values())
MAX_WEIGHT = 100.0


def row_composite(prefix: str = "") -> str:
    """Return SQL for the weighted mean of the score columns starting with ``prefix``, using per-row weights."""
    return weighted_mean(
        {f"{prefix}{score}": weight for score, weight in WEIGHT_COLUMN_BY_SCORE.items()}
    )


def parse_weight_mixes(links: DataFrame, defaults: Weights) -> DataFrame:
    """Parse each ``query_string`` into four valid weights.

    Only a parameter's first occurrence is used. Empty values become 0, numbers are clamped to the
    allowed range, and missing or invalid values fall back to the default.
    """
    name_expr = url_decode("substring_index(piece, '=', 1)")
    value_expr = trim_whitespace(url_decode("regexp_extract(piece, '(?s)=(.*)')"))
    parsed = links.selectExpr(
        "mix_id",
        f"transform(split(query_string, '&'), piece -> struct({name_expr} AS name, {value_expr} AS value)) AS pieces",
    )
    first_value_exprs = [
        f"get(filter(pieces, piece -> piece.name = {literal(parameter)}), 0).value AS {WEIGHT_COLUMN_BY_SCORE[score]}"
        for score, parameter in LINK_PARAMETERS.items()
    ]
    weight_exprs = [
        f"{_parse_weight(WEIGHT_COLUMN_BY_SCORE[score], default)} AS {WEIGHT_COLUMN_BY_SCORE[score]}"
        for score, default in defaults.by_score().items()
    ]
    return parsed.selectExpr("mix_id", *first_value_exprs).selectExpr(
        "mix_id", *weight_exprs
    )


def with_weights(requests: DataFrame, mixes: DataFrame, defaults: Weights) -> DataFrame:
    """Replace ``mix_id`` with the weights of that mix, or with the defaults if it is null or unknown."""
    weighted = lookup(requests, mixes, ["mix_id"]).drop("mix_id")
    return weighted.fillna(
        {
            WEIGHT_COLUMN_BY_SCORE[score]: default
            for score, default in defaults.by_score().items()
        }
    )


def _parse_weight(column: str, default: float) -> str:
    number_expr = parse_double(column)
    return (
        f"CASE WHEN {column} = '' OR {number_expr} <= 0 THEN {literal(0.0)} "
        f"WHEN {number_expr} > 0 THEN least({number_expr}, {literal(MAX_WEIGHT)}) "
        f"ELSE {literal(default)} END"
    )

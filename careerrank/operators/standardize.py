"""Z-scores without window functions: moments are aggregated map-side to avoid shuffling the scored rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from careerrank.functions.literals import literal
from careerrank.functions.scores import sample_stddev, z_score
from careerrank.operators.joins import aggregate, lookup

BROADCAST_GROUPS = 1000


def moments(
    rows: DataFrame,
    values: Mapping[str, str],
    by: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute ``<name>_mean`` and ``<name>_sd`` for each named value, ignoring NULLs, plus any ``extra_aggs``."""
    agg_exprs = dict(extra_aggs)
    for name, expr in values.items():
        agg_exprs[f"{name}_mean"] = f"avg(double({expr}))"
        agg_exprs[f"{name}_sd"] = sample_stddev(expr)
    return aggregate(rows, by, **agg_exprs)


class Scale:
    """Means and standard deviations of named values, fitted once on a population, globally or ``by`` group.

    NULL values are ignored when fitting and score as NULL. Groups with fewer than two distinct values also score NULL.
    """

    def __init__(
        self, population: DataFrame, values: Mapping[str, str], by: Sequence[str] = ()
    ):
        self._adopt(moments(population, values, by), values, by)

    @classmethod
    def of_moments(
        cls, stats: DataFrame, values: Mapping[str, str], by: Sequence[str] = ()
    ) -> "Scale":
        """Create a scale from precomputed ``stats`` in the ``moments`` schema, without scanning the population."""
        scale = cls.__new__(cls)
        scale._adopt(stats, values, by)
        return scale

    def _adopt(
        self, stats: DataFrame, values: Mapping[str, str], by: Sequence[str]
    ) -> None:
        self._values, self._by = values, by
        if by:
            self._groups = _broadcast_if_small(stats)
            self._moment = {column: column for column in stats.columns}
        else:
            self._moment = {
                column: literal(value)
                for column, value in stats.first().asDict().items()
            }

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a z-score column for each named value."""
        score_exprs = [
            f"{z_score(expr, self._moment[f'{name}_mean'], self._moment[f'{name}_sd'])} AS {name}"
            for name, expr in self._values.items()
        ]
        input_df = lookup(rows, self._groups, self._by) if self._by else rows
        return input_df.selectExpr(*rows.columns, *score_exprs)


def standardize(
    rows: DataFrame, values: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add z-scores using ``rows`` as the population. The input is read twice."""
    return Scale(rows, values, by).score(rows)


def _broadcast_if_small(stats: DataFrame) -> DataFrame:
    """Collect and broadcast the stats if there are few groups, such as seasons; otherwise leave them to a shuffle join."""
    head = stats.limit(BROADCAST_GROUPS + 1).toArrow()
    if head.num_rows > BROADCAST_GROUPS:
        return stats
    return stats.sparkSession.createDataFrame(head, stats.schema).hint("broadcast")

"""Aggregate scored seasons into careers: identity resolution, prime seasons, longevity and serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from careerrank.config import SEASON_SCORES
from careerrank.functions.literals import literal
from careerrank.operators.bitmaps import prefilter_by_keys, sparse_lookup
from careerrank.operators.joins import TILE_ROWS, aggregate, lookup
from careerrank.operators.standardize import standardize
from careerrank.sources.schemas import SEASON_FACT
from careerrank.sources.scratch import materialize


def canonical_links(crosswalk: DataFrame) -> DataFrame:
    """Each legacy ``player_id`` with every modern id that it is linked to, as ``canonical_player_id``."""
    links = crosswalk.selectExpr(
        "old_player_id AS player_id", "string(modern_player_id) AS canonical_player_id"
    )
    return links.distinct()


class Identity:
    """Maps player ids to canonical career ids. Links are followed one hop; an unlinked id maps to itself.

    Links are stored by pool rather than as explicit pairs. ``entries`` link a ``player_id`` to every member
    of a ``pool``, except its ``rejected`` ids and those already covered by its ``earlier_pools``. ``members``
    assign each ``canonical_player_id`` to a ``pool`` and list all its ``pools``. Pairs are therefore only
    generated for the rows passed to ``attach``.
    """

    def __init__(self, entries: DataFrame, members: DataFrame):
        pool_sizes = aggregate(
            members, ["pool"], size="count(*)", tiles=f"ceil(count(*) / {TILE_ROWS})"
        )
        combined = lookup(
            entries.unionByName(members, allowMissingColumns=True),
            pool_sizes,
            ["pool"],
            "inner",
        )
        combined = materialize(
            combined.where("size > coalesce(array_size(rejected), 0)")
        )
        self._entries = combined.where("player_id IS NOT NULL").select(
            *entries.columns, "tiles"
        )
        self._members = combined.where("player_id IS NULL").selectExpr(
            *members.columns, "pmod(xxhash64(canonical_player_id), tiles) AS tile"
        )

    @classmethod
    def of_links(cls, links: DataFrame) -> "Identity":
        """Build an ``Identity`` from ``canonical_links`` output, with one pool of linked ids per ``player_id``."""
        null_array = "CAST(NULL AS array<string>)"
        ids = links.select("player_id").distinct()
        entries = ids.selectExpr(
            "*",
            "player_id AS pool",
            f"{null_array} AS earlier_pools",
            f"{null_array} AS rejected",
        )
        return cls(
            entries,
            links.selectExpr(
                "player_id AS pool", "canonical_player_id", f"{null_array} AS pools"
            ),
        )

    def linked_ids(self) -> DataFrame:
        """Return each linked ``player_id``, once per pool it links to."""
        return self._entries.select("player_id")

    def attach(self, df: DataFrame) -> DataFrame:
        """Each row once for every ``canonical_player_id`` of its ``player_id``. A large pool is met tile by tile."""
        tile_expr = "explode(IF(pool IS NULL, array(xxhash64(player_id)), sequence(0, tiles - 1))) AS tile"
        salted = lookup(df, self._entries, ["player_id"]).selectExpr("*", tile_expr)
        is_excluded = "array_contains(rejected, canonical_player_id) OR arrays_overlap(earlier_pools, pools)"
        joined = lookup(salted, self._members, ["pool", "tile"]).where(
            f"({is_excluded}) IS NOT TRUE"
        )
        return joined.selectExpr(
            *df.columns,
            "coalesce(canonical_player_id, player_id) AS canonical_player_id",
        )


def is_prime(threshold: float, peak_col: str = "peak_z") -> str:
    """Return the SQL predicate for a prime season, which depends only on the peak score."""
    return f"{peak_col} >= {literal(float(threshold))}"


def canonical_names(seasons: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Return the latest non-null name of each id across all seasons, used to name the career with that id.

    If ``wanted`` provides materialized rows of the required careers, most other ids are dropped before the shuffle.
    """
    named = seasons.where("player_name IS NOT NULL").withColumnRenamed(
        "player_id", "canonical_player_id"
    )
    if wanted is not None:
        named = prefilter_by_keys(named, wanted.select("canonical_player_id"))
    return aggregate(
        named, ["canonical_player_id"], player_name="max_by(player_name, season)"
    )


def career_rollup(
    prime_seasons: DataFrame, names: DataFrame, variant_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Compute the count, span and mean scores of prime seasons, grouped by career and ``variant_cols``."""
    careers = aggregate(
        prime_seasons,
        ["canonical_player_id", *variant_cols],
        prime_season_count="count(*)",
        prime_span_start="min(season)",
        prime_span_end="max(season)",
        **{f"career_{score}": f"avg({score})" for score in SEASON_SCORES},
    )
    named = careers.join(names, "canonical_player_id", "left")
    return named.selectExpr("canonical_player_id", "player_name", *careers.columns[1:])


def with_longevity(careers: DataFrame, variant_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``longevity_z``, the z-score of the prime season count among careers with at least one prime season."""
    return standardize(careers, {"longevity_z": "prime_season_count"}, by=variant_cols)


def career_profiles(
    careers_with_longevity: DataFrame, variant_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Select the columns used to rank and display a career: id, name, prime span and four scores."""
    return careers_with_longevity.selectExpr(
        *variant_cols,
        "canonical_player_id AS player_id",
        *("player_name", "prime_span_start", "prime_span_end", "prime_season_count"),
        *(f"career_{score} AS {score}" for score in SEASON_SCORES),
        "longevity_z",
    )


def profile_changes(profiles: DataFrame, previous_profiles: DataFrame) -> DataFrame:
    """Add each profile's previous longevity and a ``status`` of ``new``, ``extended`` or ``carried``."""
    previous = previous_profiles.selectExpr(
        "player_id",
        "longevity_z AS previous_longevity_z",
        "prime_season_count AS previous_count",
    )
    return profiles.join(previous, "player_id", "left").selectExpr(
        "* EXCEPT (previous_count)",
        """CASE WHEN previous_count IS NULL THEN 'new' WHEN prime_season_count > previous_count THEN 'extended'
                ELSE 'carried' END AS status""",
    )


def season_fact(career_seasons: DataFrame, longevity: DataFrame) -> DataFrame:
    """Join each career's longevity onto all of its scored seasons, including non-prime ones."""
    by_career = longevity.selectExpr("canonical_player_id", "longevity_z")
    return lookup(career_seasons, by_career, ["canonical_player_id"]).selectExpr(
        *SEASON_FACT.columns
    )


def build_season_fact(
    seasons: DataFrame, identity: Identity, longevity: DataFrame
) -> DataFrame:
    """Build the ``season_fact`` output from scored seasons that have no ``canonical_player_id`` yet.

    Canonical ids and longevity are resolved per player id first, so only the seasons of ids with a link
    or a longevity score are shuffled, and only once.
    """
    by_career = longevity.selectExpr("canonical_player_id", "longevity_z")
    ids = (
        identity.linked_ids().union(by_career.select("canonical_player_id")).distinct()
    )
    by_id = materialize(
        lookup(identity.attach(ids), by_career, ["canonical_player_id"])
    )
    canonical_id = coalesce("canonical_player_id", "player_id")
    joined = sparse_lookup(seasons, by_id, ["player_id"])
    return joined.withColumn("canonical_player_id", canonical_id).select(
        *SEASON_FACT.columns
    )

"""Read and write the site folder, which holds the JSON files that serve the ranking."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careerrank.functions.numbers import finite_or_null
from careerrank.session import run_concurrently
from careerrank.sources import files, json_files, scratch
from careerrank.sources.in_memory import create_empty_df
from careerrank.sources.schemas import CAREER_EXPORT, SAVED_DESCRIPTIONS, Table


def load_scores_json(
    spark: SparkSession, path: str, table: Table, whole_files: bool = False
) -> DataFrame:
    """Read JSON Lines or, with ``whole_files``, one JSON array per file. Both formats are read in parallel."""
    if whole_files:
        return json_files.read_array(spark, path, table)
    return spark.read.schema(table.schema).json(path, mode="FAILFAST")


def load_descriptions_json(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Read JSON objects mapping player id to description, one per line or, with ``whole_files``, one per file.

    Descriptions are optional, so a missing path returns an empty DataFrame. Malformed input raises an error.
    """
    if not files.exists(spark, path):
        return create_empty_df(spark, SAVED_DESCRIPTIONS)
    if whole_files:
        return json_files.read_object(spark, path, SAVED_DESCRIPTIONS)
    parsed_expr = "from_json(value, 'map<string, string>', map('mode', 'FAILFAST'))"
    entries_expr = f"coalesce({parsed_expr}, raise_error('MALFORMED descriptions: no JSON object'))"
    return spark.read.text(path).selectExpr(
        f"explode({entries_expr}) AS (player_id, description)"
    )


@dataclass(frozen=True)
class Site:
    """Site exports, each stored as JSON Lines in a subfolder of ``root``, plus two JSON files for the static page.

    A failed export leaves the previous one in place.
    """

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Site":
        """Create an empty site on shared storage, scoped to the lifetime of the application."""
        return cls(spark, scratch.new_scratch_path(spark, "site"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    @property
    def descriptions_path(self) -> str:
        return f"{self.root}/player_descriptions"

    @property
    def career_file(self) -> str:
        return f"{self.path(CAREER_EXPORT)}.json"

    @property
    def description_file(self) -> str:
        return f"{self.descriptions_path}.json"

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an export and read it back. Missing and non-finite values are written as explicit nulls."""
        with files.replacing_folder(self.spark, self.path(table)) as staging_path:
            _prepare_for_export(table, df).write.json(
                staging_path, ignoreNullFields=False
            )
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        return load_scores_json(self.spark, self.path(table), table)

    def publish_descriptions(self, descriptions: DataFrame) -> DataFrame:
        """Replace the published descriptions, each an object from id to text, and read them back."""
        with files.replacing_folder(self.spark, self.descriptions_path) as staging_path:
            descriptions.selectExpr("to_json(map(player_id, description))").write.text(
                staging_path
            )
        return self.read_descriptions()

    def read_descriptions(self) -> DataFrame:
        return load_descriptions_json(self.spark, self.descriptions_path)

    def publish_page_files(
        self, careers: DataFrame, descriptions: DataFrame
    ) -> tuple[int, int]:
        """Overwrite the careers array (preserving row order) and the descriptions object. Return their entry counts.

        Both files are fully staged before either is published, and each is then replaced atomically.
        """
        career_elements = json_files.serialize_array_members(
            _prepare_for_export(CAREER_EXPORT, careers)
        )
        description_entries = json_files.serialize_object_members(
            descriptions.select(*SAVED_DESCRIPTIONS.columns)
        )
        with (
            json_files.drafted(
                description_entries, "{}", self.description_file
            ) as staged_descriptions,
            json_files.drafted(
                career_elements, "[]", self.career_file
            ) as staged_careers,
        ):
            staged_descriptions.publish()
            staged_careers.publish()
        return staged_careers.members, staged_descriptions.members

    def read_page_files(self) -> DataFrame:
        """Read the page files, returning each career with its array ``list_position`` and its description or NULL."""
        careers, descriptions = run_concurrently(
            self.spark,
            lambda: json_files.read_array(
                self.spark, self.career_file, CAREER_EXPORT, "list_position"
            ),
            lambda: load_descriptions_json(
                self.spark, self.description_file, whole_files=True
            ),
        )
        return careers.join(descriptions, "player_id", "left").select(
            *careers.columns, "description"
        )


def _prepare_for_export(table: Table, df: DataFrame) -> DataFrame:
    exprs = [
        f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in table.types.items()
    ]
    return df.selectExpr(*exprs)

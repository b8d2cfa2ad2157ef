"""Score, link and rank basketball careers."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS, Calendar, Settings, Weights
from careerrank.jobs import catalog, ingest, publish, score, search
from careerrank.jobs.pacing import Pacing
from careerrank.jobs.refresh import JOBS, Refresh
from careerrank.jobs.writers import ChatWriter, TemplateWriter
from careerrank.models import mixes, ranking, requests
from careerrank.plans.build import StoredBuild
from careerrank.queries.catalogue import all_queries
from careerrank.session import create_session
from careerrank.sources import schemas
from careerrank.sources.csv_files import read_lines
from careerrank.sources.description_store import DescriptionStore
from careerrank.sources.in_memory import create_small_df
from careerrank.sources.files import list_backups_and_drafts
from careerrank.sources.inputs import Inputs
from careerrank.sources.landing import Landing
from careerrank.sources.site import Site
from careerrank.sources.warehouse import Warehouse
from careerrank.streaming import feeds
from careerrank.streaming.requests import answer_detail_requests
from careerrank.streaming.runner import run_available_now, read_file_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

FOLDER_ARGUMENTS = {
    "inputs": "folder with the input tables",
    "warehouse": "folder for the tables that jobs keep",
    "site": "folder for the published JSON",
}
STREAM_SOURCES = {
    "modern-totals": schemas.MODERN_PLAYER_FEED,
    "legacy-totals": schemas.LEGACY_STINT_FEED,
    "peak-scores": schemas.ADVANCED_FEED,
    "feed-arrivals": schemas.ADVANCED_FEED,
    "detail-answers": schemas.SITE_REQUESTS,
}


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all jobs from the feeds to the site folder, or just one of them."""
    run = Refresh(
        Inputs(spark, args.inputs),
        Warehouse(spark, args.warehouse),
        Site(spark, args.site),
        _build_settings(args),
        ChatWriter(*args.chat) if args.chat else TemplateWriter(),
        Landing(spark, args.landing) if args.landing else None,
        Pacing(calls=args.calls),
        args.stale_beyond,
    )
    if args.only:
        getattr(run, args.only)()
    else:
        run.run(args.run_id)


def adopt_descriptions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take over the texts of a single JSON file, so that no refresh writes them again."""
    DescriptionStore(Warehouse(spark, args.warehouse)).adopt_file(args.file)


def add_season(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the season that starts in --last-year to the raw tables, the fact table and the career profiles."""
    settings = _build_settings(args)
    inputs = Inputs(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    score.add_season(inputs, warehouse, settings.calendar.last_season, settings)


def merge_pulls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert late or corrected pulls of the modern player feed into the raw totals."""
    pulls = spark.read.schema(schemas.MODERN_PLAYER_FEED.schema).parquet(args.pulls)
    ingest.merge_modern_pulls(
        pulls, Warehouse(spark, args.warehouse), _build_settings(args).calendar
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload the two legacy raw tables and leave the others alone."""
    return ingest.restore_tables(
        Inputs(spark, args.inputs),
        Warehouse(spark, args.warehouse),
        _build_settings(args).calendar,
    )


def reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the five raw tables one after the other, and show their control totals. After a failure, run it again."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest.reload_in_order(
        Inputs(spark, args.inputs), warehouse, _build_settings(args).calendar
    )
    return ingest.compute_control_totals(warehouse).orderBy("table_name", "season")


def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that earlier runs left and that nothing reads any more. None is deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    exports = [
        folder
        for root in {args.warehouse, args.site} - {None}
        for folder in list_backups_and_drafts(spark, root)
    ]
    for folder in (
        warehouse.unused_folders()
        + DescriptionStore(warehouse).folded_journals()
        + sorted(exports)
    ):
        print(folder)


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load hand-kept CSV files of season totals and quarantine their malformed lines."""
    ingest.load_fallback_csv(
        read_lines(spark, args.files), Warehouse(spark, args.warehouse)
    )


def export_seasons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the scored player seasons of the stored fact table."""
    publish.export_season_scores(
        Warehouse(spark, args.warehouse).read(schemas.SEASON_FACT),
        Site(spark, args.site),
    )


def publish_page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored careers and descriptions as the two single JSON files that the static page loads."""
    warehouse = Warehouse(spark, args.warehouse)
    profiles = warehouse.read(schemas.CAREER_PROFILES)
    texts = DescriptionStore(warehouse).texts()
    publish.publish_page_files(profiles, texts, Site(spark, args.site))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder, going on from the last run."""
    settings = _build_settings(args)
    warehouse = Warehouse(spark, args.warehouse)
    build = StoredBuild(Inputs(spark, args.inputs), warehouse, settings)
    rows = read_file_stream(
        spark, args.arrivals, STREAM_SOURCES[args.table], args.files_per_batch
    )
    match args.table:
        case "modern-totals":
            job = feeds.maintain_modern_totals(rows, warehouse, settings.calendar)
        case "legacy-totals":
            job = feeds.maintain_legacy_totals(rows, warehouse, settings.calendar)
        case "peak-scores":
            job = feeds.maintain_peak_scores(rows, build.totals, warehouse, settings)
        case "feed-arrivals":
            job = feeds.count_arrivals(rows, warehouse)
        case _:
            profiles = warehouse.read(schemas.CAREER_PROFILES)
            texts = DescriptionStore(warehouse).texts()
            job = answer_detail_requests(
                rows, profiles, texts, build.weight_mixes, warehouse, settings.weights
            )
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(job)


def leaderboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the published careers under a weight mix, without scoring anything again."""
    link = create_small_df(spark, mix_id=[0], query_string=[args.mix])
    weights = Weights(
        *mixes.parse_weight_mixes(link, DEFAULTS.weights).drop("mix_id").first()
    )
    return ranking.leaderboard(
        Site(spark, args.site).read(schemas.CAREER_EXPORT),
        weights,
        args.search,
        args.size,
    )


def index_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index the names of the stored careers. Later refreshes and added seasons keep the index current."""
    warehouse = Warehouse(spark, args.warehouse)
    search.index_names(warehouse.read(schemas.CAREER_PROFILES), warehouse)


def find(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look up the careers whose names contain each term in the name index, highest peak first."""
    terms = (
        create_small_df(spark, search_term=args.terms)
        .selectExpr(requests.TERM_EXPR)
        .distinct()
    )
    found = search.open_name_index(Warehouse(spark, args.warehouse)).matches(terms)
    return found.drop(requests.SEARCH_TEXT).orderBy(
        "term", ranking.descending("peak_z"), "player_id"
    )


def publish_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the fact table and record all models in the warehouse, so that "sql" needs nothing else."""
    name_fixes = Inputs(spark, args.inputs).read(schemas.NAME_FIXES)
    catalog.publish_catalog(
        Warehouse(spark, args.warehouse), name_fixes, _build_settings(args)
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over a warehouse's published models or, with --inputs, over models under the given settings."""
    if not args.inputs:
        return catalog.Catalog(spark, args.warehouse).sql(args.statement)
    build = StoredBuild(
        Inputs(spark, args.inputs),
        Warehouse(spark, args.warehouse),
        _build_settings(args),
    )
    catalog.publish_models(build, catalog.find_referenced_models(args.statement))
    return spark.sql(args.statement)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on the input tables."""
    return all_queries()[args.name](spark, args.inputs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="careerrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *folders: str, scores: bool = False, shows: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=FOLDER_ARGUMENTS[folder]
            )
        if scores:
            options.add_argument(
                "--last-year", type=int, default=DEFAULTS.calendar.last_year
            )
            options.add_argument(
                "--minutes-floor", type=int, default=DEFAULTS.minutes_floor
            )
            options.add_argument(
                "--prime-threshold", type=float, default=DEFAULTS.prime_threshold
            )
        if shows:
            options.add_argument(
                "--output", help="new folder for the whole result as Parquet"
            )
            options.add_argument(
                "--show", type=int, default=100, help="rows to print without --output"
            )
        return options

    options = add(refresh, "inputs", "warehouse", "site", scores=True)
    options.add_argument(
        "--run-id",
        default=f"{datetime.now(UTC):%Y%m%d-%H%M%S}",
        help="repeat it to resume a run",
    )
    options.add_argument(
        "--landing", help="read the feeds from LANDING/<feed>/season=<season> instead"
    )
    options.add_argument("--only", choices=JOBS, help="run this job alone")
    options.add_argument(
        "--chat",
        nargs=2,
        metavar=("URL", "MODEL"),
        help="let a language model write descriptions",
    )
    options.add_argument(
        "--calls",
        type=int,
        help="calls to the model at once, in all; by default one per core",
    )
    options.add_argument(
        "--stale-beyond",
        type=float,
        help="rewrite texts whose careers changed or moved this far",
    )
    add(adopt_descriptions, "warehouse").add_argument(
        "file", help="one JSON object from player id to text"
    )
    add(add_season, "inputs", "warehouse", scores=True)
    add(merge_pulls, "warehouse", scores=True).add_argument(
        "pulls", help="Parquet files with the new pulls"
    )
    add(restore, "inputs", "warehouse", scores=True, shows=True)
    add(reload, "inputs", "warehouse", scores=True, shows=True)
    add(unused_folders, "warehouse").add_argument(
        "--site", help="also list this site folder's replaced exports"
    )
    add(load_csv, "warehouse").add_argument(
        "files", help="a CSV file or a folder of them"
    )
    add(export_seasons, "warehouse", "site")
    add(publish_page, "warehouse", "site")
    options = add(stream, "inputs", "warehouse", scores=True)
    options.add_argument("table", choices=STREAM_SOURCES)
    options.add_argument("arrivals", help="folder that the files arrive in")
    options.add_argument("--files-per-batch", type=int, default=1000)
    options.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    options = add(leaderboard, "site", shows=True)
    options.add_argument(
        "--mix",
        default="",
        help="weights as in a shared link: peak=35&win=30&era=20&long=15",
    )
    options.add_argument(
        "--search", default="", help="rank only names that contain this"
    )
    options.add_argument("--size", type=int, default=ranking.BOARD_SIZE)
    add(index_names, "warehouse")
    add(find, "warehouse", shows=True).add_argument(
        "terms", nargs="+", help="parts of names"
    )
    add(publish_catalog, "inputs", "warehouse", scores=True)
    options = add(sql, "warehouse", scores=True, shows=True)
    options.add_argument("--inputs", help=FOLDER_ARGUMENTS["inputs"])
    options.add_argument("statement")
    options = add(query, "inputs", shows=True)
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careerrank").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or create_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        Calendar(last_year=args.last_year),
        minutes_floor=args.minutes_floor,
        prime_threshold=args.prime_threshold,
    )

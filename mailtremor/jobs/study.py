"""Resumable end-to-end pipeline for the mail study, from the raw dump to the negative sentiment report.

The checkpoint file `_progress.json` in the study folder records the inputs, the settings and the
completed stages. A stage is marked incomplete before it starts and complete after its last write,
so partial output from an interrupted stage is rewritten rather than read.
"""

import json
import logging
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailtremor.jobs import stages
from mailtremor.operators.charts import build_chart_data
from mailtremor.operators.word_lists import build_lexicon, build_stop_list
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources import filesystem
from mailtremor.sources.dumps import read_dump
from mailtremor.sources.study_folder import StudyFolder, build_report_name
from mailtremor.sources.tables import Tables

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to the settings that it is the first to depend on.
STAGES = {
    "extract": ("legacy",),
    "clean": ("first_year", "last_year"),
    "trends": ("trends_per_year",),
    "score": ("keyword_threshold", "non_keywords"),
    "report": ("report_year", "min_keywords", "max_sentiment"),
}

_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class Progress:
    """Study checkpoint: inputs, settings, completed stages in order, and the years already cleaned (`cleaning`)."""

    dump: str
    word_lists: str
    settings: Settings
    complete: tuple[str, ...] = ()
    cleaning: stages.CleaningResult | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Progress":
        progress_json = filesystem.read_small_file(spark, f"{path}/{_PROGRESS_FILE}")
        if progress_json is None:
            raise FileNotFoundError(f"No study has been started in {path}")
        saved = json.loads(progress_json)
        settings = Settings(**saved["settings"])
        cleaning = (
            stages.CleaningResult(**saved["cleaning"])
            if saved.get("cleaning")
            else None
        )
        return cls(
            saved["dump"],
            saved["word_lists"],
            settings,
            tuple(saved["complete"]),
            cleaning,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_small_file(
            spark, f"{path}/{_PROGRESS_FILE}", json.dumps(asdict(self), indent=2)
        )


def run_study(
    spark: SparkSession,
    dump_path: str,
    word_lists_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    until: str = "report",
) -> StudyFolder:
    """Run the study from its first stage.

    Args:
        spark: The Spark session.
        dump_path: Path to the CSV mail dump, either a file or a directory.
        word_lists_dir: Directory containing the tables stop_words, first_names, sentiment_lexicon and
            sentiment_modifiers.
        output_dir: Directory for the output of every stage.
        settings: Year range and thresholds.
        until: The last of `STAGES` to run.
    """
    progress = Progress(
        filesystem.to_absolute_path(spark, dump_path),
        filesystem.to_absolute_path(spark, word_lists_dir),
        settings,
    )
    return _run_pending_stages(StudyFolder(spark, output_dir), progress, until)


def resume_study(
    spark: SparkSession,
    output_dir: str,
    settings: Settings | None = None,
    *,
    redo: str | None = None,
    until: str = "report",
) -> StudyFolder:
    """Resume the study in `output_dir` from its checkpoint, skipping completed stages.

    Execution restarts at the earliest stage that is named in `redo`, is affected by new `settings`, or has
    missing output. A year's cleaned bodies do not depend on which other years are in the study, so
    cleaning is incremental: only missing years are processed. After changing the stop list, pass `redo="clean"`.
    """
    _validate_stage(redo or until)
    saved = Progress.load(spark, output_dir)
    settings = settings or saved.settings
    folder = StudyFolder(spark, output_dir)
    valid_stages = []
    for stage in saved.complete:
        settings_changed = any(
            getattr(settings, name) != getattr(saved.settings, name)
            for name in STAGES[stage]
        )
        if (
            stage == redo
            or settings_changed
            or not _has_stage_output(stage, folder, settings)
        ):
            break
        valid_stages.append(stage)
    cleaning = None
    if saved.cleaning and "extract" in valid_stages and redo != "clean":
        existing_years = [
            year
            for year in saved.cleaning.years_after
            if folder.holds("clean_bodies", [year])
        ]
        cleaning = replace(saved.cleaning, years_after=existing_years)
    return _run_pending_stages(
        folder,
        replace(
            saved, settings=settings, complete=tuple(valid_stages), cleaning=cleaning
        ),
        until,
    )


def report_every_year(
    spark: SparkSession, output_dir: str, settings: Settings
) -> DataFrame:
    """Resume the study with `settings`, write a report per year, and return their union with a `year` column."""
    reports = []
    for year_settings in (
        replace(settings, report_year=year) for year in settings.years
    ):
        report_df = resume_study(spark, output_dir, year_settings).read_report(
            year_settings
        )
        reports.append(
            report_df.select(lit(year_settings.report_year).alias("year"), "*")
        )
    return reduce(DataFrame.union, reports)


def chart_study(
    spark: SparkSession, output_dir: str, year: int | None = None
) -> DataFrame:
    """Return the `build_chart_data` result for one year of the study in `output_dir`, by default its report year.

    Only that year's stored trends are read.
    """
    saved = Progress.load(spark, output_dir)
    folder = StudyFolder(spark, output_dir)
    year = saved.settings.report_year if year is None else year
    if (
        "trends" not in saved.complete
        or year not in saved.settings.years
        or not folder.holds("trends", [year])
    ):
        raise ValueError(f"The study in {output_dir} has no finished trends for {year}")
    return build_chart_data(folder.read_trends([year])).select(
        lit(year).alias("year"), "*"
    )


def _has_stage_output(stage: str, folder: StudyFolder, settings: Settings) -> bool:
    if stage == "extract":
        return folder.holds("emails") and folder.holds("month_bodies")
    if stage == "report":
        return folder.holds(build_report_name(settings))
    table_by_stage = {
        "clean": "clean_bodies",
        "trends": "trends",
        "score": "scored_sentences",
    }
    return folder.holds(table_by_stage[stage], settings.years)


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose one of {', '.join(STAGES)}")


def _run_pending_stages(
    folder: StudyFolder, progress: Progress, until: str
) -> StudyFolder:
    _validate_stage(until)
    if (
        until == "report"
        and progress.settings.report_year not in progress.settings.years
    ):
        raise ValueError(
            f"The report year {progress.settings.report_year} is not among the study's years"
        )
    stage_order = list(STAGES)
    progress.save(folder.spark, folder.path)
    for stage in stage_order[len(progress.complete) : stage_order.index(until) + 1]:
        log.info("Running stage %s in %s", stage, folder.path)
        progress = replace(
            _run_stage(stage, folder, progress), complete=(*progress.complete, stage)
        )
        progress.save(folder.spark, folder.path)
    return folder


def _run_stage(stage: str, folder: StudyFolder, progress: Progress) -> Progress:
    word_lists = Tables(folder.spark, progress.word_lists)
    settings = progress.settings
    match stage:
        case "extract":
            stages.extract(folder, read_dump(folder.spark, progress.dump), settings)
        case "clean":
            stop_list = build_stop_list(
                word_lists.read("stop_words"), word_lists.read("first_names")
            )
            cleaning = stages.clean(
                folder, folder.read_emails(), stop_list, settings, progress.cleaning
            )
            progress = replace(progress, cleaning=cleaning)
        case "trends":
            stages.trends(folder, settings)
        case "score":
            lexicon = build_lexicon(
                word_lists.read("sentiment_lexicon"),
                word_lists.read("sentiment_modifiers"),
            )
            stages.score(folder, lexicon, settings)
        case "report":
            stages.report(folder, settings)
    return progress

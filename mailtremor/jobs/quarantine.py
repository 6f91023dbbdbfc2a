"""Validate a raw dump and quarantine its invalid messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct, when

from mailtremor.operators.extraction import find_dump_problems
from mailtremor.operators.joins import skew_join_summary
from mailtremor.settings import STUDY_YEARS
from mailtremor.sources import filesystem
from mailtremor.sources.csv_files import write_partitions
from mailtremor.sources.dumps import require_dump_columns
from mailtremor.sources.scratch import materialize

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def quarantine_dump(
    dump: DataFrame, output_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Split a dump into accepted and quarantined partitions, and return its problems (see `find_dump_problems`).

    All rows of a file with a problem are written to `verdict=quarantine` with comma-separated `reasons`;
    all other rows are written to `verdict=accepted`. Both partitions can be read back as dumps.
    If the dump has a `damaged` column, rows where it is not null are quarantined with its value as the message.
    """
    require_dump_columns(dump.columns)
    if filesystem.find(dump.sparkSession, f"{output_dir}/verdict=*"):
        raise FileExistsError(f"{output_dir} already holds a checked dump")
    dump = (
        dump
        if "damaged" in dump.columns
        else dump.withColumn("damaged", lit(None).cast("string"))
    )
    well_formed = dump.filter("damaged IS NULL")
    malformed = dump.filter("damaged IS NOT NULL")
    malformed_counts = malformed.groupBy(
        "file", lit("damaged").alias("problem")
    ).count()
    problems = materialize(
        find_dump_problems(well_formed, years).union(malformed_counts)
    )
    # Wrap the join key in a struct so that rows with a null file still match.
    reasons = (
        problems.filter("problem <> 'damaged'")
        .groupBy(struct("file").alias("key"))
        .agg(
            expr("array_join(sort_array(collect_list(problem)), ',') AS reasons"),
            F.max("raw_rows").alias("count"),
        )
    )
    messages = well_formed.select(struct("file").alias("key"), "message")
    annotated = skew_join_summary(
        messages, reasons, "key", spread_by=None, how="left"
    ).select("key.file", "message", "reasons")
    annotated = annotated.union(malformed.select("file", "damaged", lit("damaged")))
    verdict = when(isnull("reasons"), ACCEPTED).otherwise(QUARANTINE)
    write_partitions(
        annotated.withColumn("verdict", verdict),
        output_dir,
        "verdict",
        (ACCEPTED, QUARANTINE),
    )
    return problems

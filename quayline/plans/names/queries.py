"""Name list jobs and reports that run on the raw datasets in the source directory ``sf_dir``.

Jobs write to their own tables in the work directory and never modify the raw datasets.
"""

from pyspark.sql import DataFrame, SparkSession

from quayline.plans.names import feeds, files, genders, loads
from quayline.sources.datasets import dataset_path, read_dataset, read_documents
from quayline.sources.folders import new_work_folder
from quayline.sources.landing import LandingFolder
from quayline.sources.tables import Table, create_work_table


def create_seeded_name_table(spark: SparkSession, sf_dir: str) -> Table:
    """Create a target table seeded with the stored name lists."""
    table = loads.name_table(spark, new_work_folder(spark, "names"))
    return table.adopt(dataset_path(sf_dir, "name_gender"))


def name_gender_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each feed's stored list with its latest valid download."""
    rejects = create_work_table(spark, "rejects")
    return loads.refresh_feeds(
        _read_downloads(spark, sf_dir), create_seeded_name_table(spark, sf_dir), rejects
    )


def name_refresh_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that a refresh would add or remove (dry run)."""
    return feeds.preview_refresh(
        _read_downloads(spark, sf_dir), _read_name_lists(spark, sf_dir)
    )


def name_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each download's validation errors and whether it can be loaded."""
    return files.validate_files(
        _read_downloads(spark, sf_dir).select("file_id", "body")
    ).drop("body")


def name_feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which feeds deliver valid files and which are stale."""
    return feeds.check_feed_freshness(
        _read_downloads(spark, sf_dir), _read_name_lists(spark, sf_dir)
    )


def name_list_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines that each valid download adds to and drops from its feed's list."""
    return feeds.summarize_list_changes(_read_downloads(spark, sf_dir))


def name_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the downloads to a landing folder, load the well-formed lines and quarantine the rest."""
    landing = LandingFolder(spark, new_work_folder(spark, "name-files"), ".csv")
    landing.land(_read_downloads(spark, sf_dir), "file_id")
    return loads.ingest_lines(
        landing.read("file_id"),
        create_work_table(spark, "name-lines"),
        create_work_table(spark, "quarantine"),
    )


def name_gender_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the majority gender and vote counts for each stored name."""
    return genders.build_gender_profile(_read_name_lists(spark, sf_dir))


def name_gender_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a gender for each downloaded name that is missing from the stored lists."""
    return genders.predict_gender(
        _read_name_lists(spark, sf_dir), _read_downloads(spark, sf_dir)
    )


def _read_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir, "name_files")


def _read_name_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "name_gender")

"""Readers for the input tables, stored as ``<name>.parquet`` files or directories under one path."""

from pyspark.sql import Column, DataFrame, SparkSession

from rooftally import schemas
from rooftally.sources.files import is_directory, estimate_size_bytes

_SMALL_CAPTURE_BYTES = 1 << 30

# Input file metadata, with a file ID that any scan can compute. Rewriting a file changes its ID.
FILE_METADATA_FIELDS = {
    "file_id": "bigint",
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}
FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def repartition_pages(pages_df: DataFrame) -> DataFrame:
    """Repartition a small scan of pages so that parsing uses every core.

    HTML compresses so well that a small capture can have far fewer row groups than there are
    cores. Only small captures are shuffled; large ones are parsed in their input partitions.
    """
    if estimate_size_bytes(pages_df) > _SMALL_CAPTURE_BYTES:
        return pages_df
    return pages_df.repartition(pages_df.sparkSession.sparkContext.defaultParallelism)


def _table(name: str, description: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=description)


class Inputs:
    """Reads input tables with their declared schemas. Each table is loaded lazily on first use."""

    listings = _table("listings", "Stored snapshots: a row per listing and day.")
    runs = _table("runs", "A marker for each city and day whose run finished.")
    districts = _table("districts", "Each stored day's catalogue of districts.")
    district_deals = _table(
        "district_deals", "The previous day's deals, as the site reported."
    )
    market_counters = _table("market_counters", "The site's own activity counters.")
    stats_sheets = _table(
        "stats_sheets", "Statistics from before the stored snapshots, as text."
    )
    rerun_rows = _table("rerun_rows", "Whole snapshots from later reruns, as text.")
    overview_pages = _table("overview_pages", "Captured index and market pages.")
    geocode_replies = _table("geocode_replies", "Stored answers of the geocoder.")
    cities = _table("cities", "City codes and names.")

    def __init__(
        self, spark: SparkSession, data_dir: str, exclude_pages: Column | None = None
    ):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._withheld_pages = exclude_pages
        self._opened: dict[str, DataFrame] = {}

    @property
    def listing_pages(self) -> DataFrame:
        """Captured result and detail pages, partitioned for parallel parsing."""
        return repartition_pages(self.read("listing_pages"))

    @property
    def is_whole(self) -> bool:
        """Whether tables are read in full, with no page exclusion filter."""
        return self._withheld_pages is None

    def reopened(self) -> "Inputs":
        """Return a new reader for the same tables that picks up newly arrived files."""
        return Inputs(self.spark, self.folder, self._withheld_pages)

    def without_pages(self, condition: Column) -> "Inputs":
        """Return a reader that excludes pages matching ``condition``, as if they had not arrived yet."""
        return Inputs(self.spark, self.folder, condition)

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning, applying any exclusion filter to page tables."""
        if name not in self._opened:
            df = self.spark.read.schema(
                schemas.to_ddl(schemas.INPUT_SCHEMAS[name])
            ).parquet(f"{self.folder}/{name}.parquet")
            is_filtered = (
                schemas.INPUT_SCHEMAS[name] is schemas.PAGES and not self.is_whole
            )
            self._opened[name] = df.filter(~self._withheld_pages) if is_filtered else df
        return self._opened[name]

    def files(self, name: str) -> DataFrame:
        """List a table's current files as :data:`FILE_METADATA_FIELDS` rows, without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.folder}/{name}.parquet"
        )
        return files_df.selectExpr(
            f"{FILE_ID_EXPR} AS file_id",
            *[f"_metadata.{column}" for column in list(FILE_METADATA_FIELDS)[1:]],
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        path = f"{self.folder}/{name}.parquet"
        if not is_directory(self.spark, path):
            # The file source accepts directories and glob patterns, but not a plain path to a single file.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(
            schemas.to_ddl(schemas.INPUT_SCHEMAS[name])
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

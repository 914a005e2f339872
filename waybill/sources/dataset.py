"""A dataset is a directory with one `<table>.parquet` file or subdirectory per carrier table."""

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas


class Dataset:
    """The tables in a dataset directory, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path_of(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(schemas.TABLES[name]).parquet(self.path_of(name))

    @property
    def history(self) -> DataFrame:
        return self.table("shipping_history")

    @property
    def scans(self) -> DataFrame:
        return self.table("parcel_scans")

    @property
    def corrections(self) -> DataFrame:
        return self.table("shipping_corrections")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("shipping_csv")

    @property
    def intake(self) -> DataFrame:
        return self.table("parcel_intake")

    @property
    def legacy(self) -> DataFrame:
        return self.table("legacy_shipments")

    @property
    def cities(self) -> DataFrame:
        return self.table("city_list")

    @property
    def region_members(self) -> DataFrame:
        return self.table("region_members")

    @property
    def fuel_index(self) -> DataFrame:
        return self.table("fuel_index")

    @property
    def surcharge_changes(self) -> DataFrame:
        return self.table("surcharge_changes")

"""Run the end-to-end pipeline on a dataset folder, writing outputs to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from waybill.sources.catalog import Lakehouse
from waybill.sources.dataset import Dataset
from waybill.sources.storage import create_scratch_folder

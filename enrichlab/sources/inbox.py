"""Request inputs read straight from folders of workbooks.

The inbox holds one .xlsx per request (cells of the id column) and the form
tool exports responses as workbooks too.  Both are read with Spark's
`binaryFile` source and parsed per file inside tasks; the manifest needs only
file metadata, so it never reads file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.functions.text import request_id_from_name
from enrichlab.sources import workbooks

REQUEST_HEADERS = {"raw_id": "cnpj"}
RESPONSE_HEADERS = {
    "request_id": "id",
    "email": "Email",
    "selection": "Selecione os campos para enriquecimento dos CNPJs",
}


def _files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def inbox_manifest(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """File name, modification time and request id of every workbook in the inbox."""
    files = _files(spark, folder, glob).select("path", "modificationTime")
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(
        name.alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        request_id_from_name(name).alias("request_id"),
    )


def named_files(files: DataFrame) -> DataFrame:
    """file_name, modified_at and content of `binaryFile` rows."""
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def scan_requests(files: DataFrame, mark_empty: bool = False) -> DataFrame:
    """Submitted ids of request workbooks: file_name, modified_at, row_no, raw_id, error."""
    return workbooks.scan_workbooks(files, REQUEST_HEADERS, "no_id_column", mark_empty)


def scan_responses(files: DataFrame) -> DataFrame:
    """Form answers of exported workbooks: file_name, row_no, request_id, email, selection, error."""
    found = workbooks.scan_workbooks(files, RESPONSE_HEADERS, missing="missing_column")
    selection = F.translate("selection", "[]", "").alias("selection")
    return found.select("file_name", "row_no", "request_id", "email", selection, "error")


def request_rows_of(files: DataFrame) -> DataFrame:
    """Request workbooks shaped like `request_rows`, plus `error`.

    A workbook that can't be read gives one row with its error and no sheet index,
    and one without ids a row of nulls.
    """
    sheet = F.when(F.col("row_no").isNotNull(), 0).cast("int").alias("sheet_index")
    return scan_requests(files, mark_empty=True).select("file_name", "modified_at", sheet, "row_no", "raw_id", "error")


def read_request_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Submitted ids of every request workbook in a folder (see `request_rows_of`).

    Spark's file sources pass over files of zero bytes.
    """
    return request_rows_of(named_files(_files(spark, folder, glob)))


def read_response_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Form answers exported as workbooks, shaped like `responses`.

    An answer's id is a hash of its content, so repeated exports repeat it.
    Exports that can't be read are listed by `scan_responses`.
    """
    return responses_of(named_files(_files(spark, folder, glob)))


def responses_of(files: DataFrame) -> DataFrame:
    """The answers in exported workbooks, shaped like `responses`."""
    answers = scan_responses(files).where("error IS NULL").join(files.select("file_name", "modified_at"), "file_name")
    return answers.select(
        F.xxhash64("request_id", "email", "selection").alias("response_id"),
        F.col("modified_at").alias("submitted_at"), "request_id", "email", "selection",
    )


def register_views(frames: dict[str, DataFrame]) -> None:
    """Publish DataFrames as temporary views, so analysts can query them in SQL."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def drop_views(spark: SparkSession, names) -> None:
    for name in names:
        spark.catalog.dropTempView(name)

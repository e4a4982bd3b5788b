"""Read and write the manually maintained brand alias CSV."""

from pyspark.sql import DataFrame, SparkSession

from carparc.schemas import INPUT_SCHEMAS
from carparc.sources.files import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_alias_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the alias CSV verbatim. Fail on a mismatched header or a row without exactly two fields."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"alias list not found: {path}")
    # Use a null marker that never occurs, so a missing value is null while "" stays an empty string.
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return (
        spark.read.schema(INPUT_SCHEMAS["brand_aliases"])
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(str(path))
    )


def write_alias_csv(aliases: DataFrame, path: str) -> None:
    """Write rows in the alias CSV format to a new folder at ``path``."""
    aliases.select("marca_bruta", "marca_padrao").hint("rebalance").write.options(
        **_CSV_OPTIONS
    ).csv(str(path))
